"""Near-duplicate detection with SimHash fingerprints and a Gray-order index.

When split into bit blocks, fingerprints within Hamming distance ``d`` differ in at most ``d``
blocks. Spark therefore buckets the distinct fingerprints once per combination of all but ``d``
blocks, and each task searches its buckets with a :class:`~rosterlake.llm.gray_index.GrayIndex`.
No match is missed. Tasks emit only the edges needed to connect their matches, rather than all pairs.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.llm.arrays import (
    HASH_SEED,
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    split_words,
)
from rosterlake.llm.gray_index import GrayIndex, gray_rank, union_groups
from rosterlake.llm.survivors import ROW_KEY, apply_dedup_decisions
from rosterlake.llm.workers import map_texts, prepare_workers
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import (
    broadcast_if_small,
    hint_shuffle_join,
    salted_left_join,
)
from rosterlake.session import get_shuffle_partitions
from rosterlake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 20_000

_BITS = 64
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and exactly one row with that id
    is kept, even if rows are duplicated. Null or blank texts have fingerprint zero and are matched
    like any other text. ``component_id`` is null only if every id in the component is null. Empty
    input produces empty output, and other columns are ignored.
    """
    return _mark_duplicates(docs, shingle_words, max_distance).selectExpr(
        "row_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, preserving all columns."""
    return apply_dedup_decisions(
        docs, _mark_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return map_texts(spark, partial(_fingerprints, shingle_words=shingle_words), "long")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each connected component of distinct ``fingerprint`` values.

    Buckets larger than ``bucket_rows`` are split into slices, and each pair of slices is compared
    in a separate cell. This bounds task size without missing matches. The input is read three
    times.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    num_fingerprints = fingerprints.count()
    masks = _build_bucket_masks(num_fingerprints, max_distance, bucket_rows)
    key_exprs = ", ".join(f"fingerprint & {mask}L" for mask in masks)
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({key_exprs})) AS (mask, key)"
    )
    skewed_buckets = materialize(
        bucketed.groupBy("mask", "key")
        .agg(*aliased_columns(slices=f"int(ceil(count(*) / {bucket_rows}))"))
        .filter("slices > 1")
    )
    sliced = bucketed.join(
        broadcast_if_small(skewed_buckets), ["mask", "key"], "left"
    ).selectExpr(
        "* EXCEPT (slices)",
        "int(pmod(xxhash64(fingerprint), coalesce(slices, 1))) AS own",
        "explode(sequence(0, coalesce(slices, 1) - 1)) AS other",
    )
    cells = sliced.selectExpr(
        "* EXCEPT (other)", "least(own, other) AS low", "greatest(own, other) AS high"
    )
    num_batches = max(
        get_shuffle_partitions(spark),
        math.ceil(num_fingerprints * len(masks) / bucket_rows),
    )
    batch_expr = f"if(high = 0, pmod(xxhash64(mask, key), {num_batches}), xxhash64(mask, key, low, high))"

    def find_edges(table: pa.Table) -> pa.Table:
        return _find_edges_in_cells(table, max_distance)

    return cells.groupBy(F.expr(batch_expr).alias("batch")).applyInArrow(
        find_edges, "a long, b long"
    )


def _mark_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed = docs.select(
        *aliased_columns(row_key=ROW_KEY),
        fingerprint(docs.sparkSession, shingle_words).alias("fingerprint"),
    )
    sort_key_expr = """struct(
        row_key.doc_id IS NULL AS has_no_id, row_key.doc_id, row_key.text_hash,
        monotonically_increasing_id() AS row)"""
    rows = materialize(hashed.selectExpr("*", f"{sort_key_expr} AS claim"))
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(*aliased_columns(claim="min(claim)"))
    )

    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    members = materialize(
        components.withColumnRenamed("node", "fingerprint").join(
            hint_shuffle_join(distinct_fingerprints), "fingerprint"
        )
    )
    canonical_by_component = members.groupBy("component").agg(
        *aliased_columns(winner="min(claim)")
    )
    canonical_by_fingerprint = (
        salted_left_join(
            members, canonical_by_component, "component", spread_by="fingerprint"
        )
        .select("fingerprint", "winner")
        .union(distinct_fingerprints)
        .groupBy("fingerprint")
        .agg(*aliased_columns(winner="min(winner)"))
    )
    return salted_left_join(
        rows, canonical_by_fingerprint, "fingerprint", spread_by="claim"
    ).selectExpr(
        "row_key",
        "fingerprint",
        "winner.doc_id AS component_id",
        "winner.row = claim.row AS kept",
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    text_ids = offsets_to_run_ids(shingle_offsets)
    shingle_starts = (
        np.arange(len(text_ids)) + (word_offsets - shingle_offsets)[text_ids]
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, word_offsets[text_ids + 1]
    )

    # Append a space to every word so that each shingle is a slice of one contiguous buffer.
    word_bytes, byte_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast("string"), "", " ")
    )
    buffer = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
    )
    hashes = np.fromiter(
        (digest(buffer[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(text_ids),
    )

    majority_bits = []
    for byte_column in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            text_ids * 256 + byte_column, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits.append(2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None])
    return pa.array(
        np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")
    )


def _build_bucket_masks(
    num_fingerprints: int, max_distance: int, bucket_rows: int
) -> list[int]:
    """Build signed bitmasks such that fingerprints within ``max_distance`` match on at least one.

    Using more blocks produces more masks, but also longer keys and therefore smaller buckets.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"The distance must be from 0 to {_BITS // 2 - 1} bits")
    # Keep the average bucket well below the threshold for splitting.
    key_bits = min(math.log2(max(1, 4 * num_fingerprints / bucket_rows)), _BITS // 2)
    num_blocks = max(
        max_distance + 1, math.ceil(max_distance * _BITS / (_BITS - key_bits))
    )
    blocks = [
        sum(1 << bit for bit in range(n, _BITS, num_blocks)) for n in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges_in_cells(table: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the root of its connected component within its cell."""
    columns = {name: table[name].to_numpy() for name in table.column_names}
    codes = columns["fingerprint"].view(np.uint64)
    cell_keys = [columns[name] for name in ("high", "low", "key", "mask")]
    is_high = columns["own"] == columns["high"]
    order = np.lexsort([gray_rank(codes), is_high, *cell_keys])
    codes, is_high = codes[order], is_high[order]

    is_new_cell = np.any(
        [key[order][1:] != key[order][:-1] for key in cell_keys], axis=0
    )
    cell_offsets = np.flatnonzero(np.concatenate([[True], is_new_cell, [True]]))
    high_start = cell_offsets[1:] - np.add.reduceat(
        is_high, cell_offsets[:-1], dtype=np.int64
    )
    # In a single-slice cell, each row probes later rows. Otherwise the low slice probes the high one.
    is_single_slice = (columns["low"] == columns["high"])[order]
    cell_ids = offsets_to_run_ids(cell_offsets)
    ends = cell_offsets[1:][cell_ids]
    starts = np.select(
        [is_single_slice, is_high],
        [np.arange(len(codes)) + 1, ends],
        high_start[cell_ids],
    )

    roots = np.arange(len(codes))
    for query, match in GrayIndex(codes).neighbours(max_distance, starts, ends):
        roots = union_groups(roots, query, match)
    members = np.flatnonzero(roots != np.arange(len(codes)))
    signed_codes = codes.view(np.int64)
    return pa.table({"a": signed_codes[members], "b": signed_codes[roots[members]]})
