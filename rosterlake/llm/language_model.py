"""Score documents with an unpruned n-gram model trained on the same corpus.

The model grows with the corpus, so it stays distributed. Documents are batched into blocks of a few
megabytes. Each block sends its distinct n-grams and local training counts to shards partitioned by
n-gram hash. Each shard sums the counts and responds with the totals that each block requested. The
block then builds the states and arcs reachable from its texts, and traverses them once. A block
sends each n-gram only once, regardless of its frequency.

N-grams are identified by a 63-bit hash, and batched into one message per block and shard.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from rosterlake.llm.arrays import (
    lengths_to_offsets,
    pack_runs,
    pack_varints,
    serialize_table,
    unpack_runs,
    unpack_varints,
)
from rosterlake.llm.backoff_automaton import BackoffAutomaton, NGramTrie, Smoothing
from rosterlake.llm.workers import bounded_slices, prepare_workers, to_valid_utf8
from rosterlake.session import get_shuffle_partitions
from rosterlake.sources.scratch import materialize

ORDER = 2
BLOCK_BYTES = 6 * 2**20

_COUNT_REQUEST_SCHEMA = (
    "shard long, block long, size long, key_gaps binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "shard long, block long, counts binary, tokens long, types long"
)
_SCORE_SCHEMA = """is_training boolean, n_tokens long, n_known long, train_tokens long,
    unigram_score double, score double"""


def score_documents(
    docs: DataFrame,
    is_training: str = "true",
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that match the SQL predicate ``is_training``, and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability without context (``unigram_score``) and under
    the full model (``score``). Each additional order shuffles about six more bytes per token.

    A null or empty text has only the end token, and a null predicate is treated as false. Duplicate
    rows are each counted and scored. With no training data, every token is unknown and every score
    is 0. Empty input gives empty output, and other columns are ignored.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.selectExpr(
        "doc_id",
        f"({is_training}) IS TRUE AS is_training",
        f"{to_valid_utf8('text')} AS text",
    )
    blocks = materialize(
        texts.mapInArrow(
            partial(_serialize_blocks, block_bytes=block_bytes),
            "n long, bytes long, rows binary",
        ).selectExpr("spark_partition_id() AS part", "*")
    )
    corpus_bytes, blocks_per_partition = blocks.selectExpr(
        "nvl(sum(bytes), 0)", "nvl(max(n), 0) + 1"
    ).first()
    blocks = blocks.selectExpr(f"part * {blocks_per_partition}L + n AS block", "rows")
    shards = max(
        2,
        get_shuffle_partitions(spark),
        math.ceil(corpus_bytes * order / 2 / block_bytes),
    )

    requests = blocks.mapInArrow(
        partial(_build_count_requests, order=order, shards=shards),
        _COUNT_REQUEST_SCHEMA,
    )
    responses = materialize(
        _group_round_robin(requests, "shard").applyInArrow(
            _build_count_responses, _COUNT_RESPONSE_SCHEMA
        )
    )
    tokens, types = responses.selectExpr("sum(tokens)", "sum(types)").first()

    def score_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        rows = _deserialize_block(block["rows"][0])
        counts = _decode_counts(block_responses.sort_by("shard"))
        return _score_block(rows, counts, order, tokens, types, smoothing)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    cogrouped = _group_round_robin(blocks, "block").cogroup(
        _group_round_robin(responses, "block")
    )
    return cogrouped.applyInArrow(score_cogroup, f"doc_id {id_type}, {_SCORE_SCHEMA}")


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by an integer id, assigning the groups to partitions round-robin.

    The groups are few and large, so hash partitioning would cause skew.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    partitioned = df.selectExpr(
        "*", f"int({id_col} % {num_tasks}) AS task"
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", id_col)


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count()
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], block_bytes):
            serialized = serialize_table(
                batch[row_slice], pa.Codec("zstd", compression_level=3)
            )
            block = {
                "n": next(block_ids),
                "bytes": batch[row_slice].nbytes,
                "rows": serialized,
            }
            yield pa.RecordBatch.from_pylist([block])


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_file(serialized.as_buffer()).get_batch(0)


def _decode_counts(messages: pa.Table) -> np.ndarray:
    return unpack_varints(messages["counts"].combine_chunks())


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's count requests. Shards own key ranges, so sorted keys are delta-encoded."""
    # An even width preserves the lowest bit of each key, which flags unigrams.
    shard_width = np.uint64(2 * (2**63 // shards + 1))
    for batch in batches:
        for block, serialized in zip(batch["block"], batch["rows"]):
            rows = _deserialize_block(serialized)
            trie = NGramTrie(rows["text"], order)
            keys = trie.keys()
            counts = trie.counts(np.asarray(rows["is_training"]))
            sort_idx = np.argsort(keys)
            shard_ids, local_keys = np.divmod(keys[sort_idx], shard_width)
            target_shards, sizes = np.unique(shard_ids, return_counts=True)
            offsets = lengths_to_offsets(sizes)
            deltas = np.diff(local_keys, prepend=np.uint64(0))
            deltas[offsets[:-1]] = local_keys[offsets[:-1]]
            yield pa.record_batch(
                {
                    "shard": target_shards.astype(np.int64),
                    "block": pa.repeat(block, len(target_shards)),
                    "size": sizes,
                    "key_gaps": pack_runs(deltas, offsets).cast(pa.binary()),
                    "counts": pack_varints(counts[sort_idx], offsets).cast(pa.binary()),
                }
            )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return the corpus-wide counts for each request, preserving its key order.

    The first row also carries the shard's total and distinct token counts.
    """
    sizes = questions["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    deltas = unpack_runs(questions["key_gaps"].combine_chunks(), sizes)
    prefix_sums = np.cumsum(deltas)
    keys = prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], sizes)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, _decode_counts(questions)).astype(np.int64)
    unigram_totals = totals[unique_keys % 2 == 1]
    is_first = np.arange(len(questions)) == 0
    return (
        questions.select(["shard", "block"])
        .append_column(
            "counts", pack_varints(totals[inverse], offsets).cast(pa.binary())
        )
        .append_column("tokens", pa.array(is_first * unigram_totals.sum()))
        .append_column("types", pa.array(is_first * np.count_nonzero(unigram_totals)))
    )


def _score_block(
    rows: pa.RecordBatch,
    counts_by_key: np.ndarray,
    order: int,
    tokens: int,
    types: int,
    smoothing: Smoothing,
) -> pa.Table:
    trie = NGramTrie(rows["text"], order)
    counts = np.empty_like(counts_by_key)
    counts[np.argsort(trie.keys())] = counts_by_key
    automaton = BackoffAutomaton(trie, counts, tokens, types, smoothing)
    starts = trie.text_offsets[:-1]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "is_training": rows["is_training"],
            "n_tokens": np.diff(trie.text_offsets),
            "n_known": np.add.reduceat(counts[trie.tokens] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(rows), tokens),
            "unigram_score": np.add.reduceat(automaton.root_weights(), starts),
            "score": np.add.reduceat(automaton.traverse(), starts),
        }
    )
