"""Exact deduplication by tree-merging sorted runs of digests, using only Spark SQL expressions.

Each input partition starts as one run of digests. Each round merges ``fan_in`` runs into the first
of them, as in a binomial tree, and aggregates equal digests into one entry with the preferred id
and a count. Even a text with a billion duplicates therefore has one entry per run at every level.
All runs are split at the same digest boundaries, so even the root merge is distributed across tasks
in bounded slices. Texts are excluded from the merge, and compared once at the end to detect hash
collisions.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from rosterlake.functions.sql import aliased_columns
from rosterlake.llm.survivors import ROW_KEY, apply_dedup_decisions
from rosterlake.operators.joins import broadcast_if_small, salted_left_join
from rosterlake.sources.scratch import materialize

FAN_IN = 8
ENTRIES_PER_SLICE = 1024
# Hex digest expressions for ``text``. Each fallback is used only if the previous digest collides.
DIGESTS = ("sha2(text, 256)", "sha2(text, 512)")

Keep = Literal["smallest", "largest"]

# The merge keeps the smallest rank. Bitwise NOT reverses the id order without overflow.
_RANKS = {"smallest": "doc_id", "largest": "~doc_id"}


def find_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fan_in: int = FAN_IN,
    entries_per_slice: int = ENTRIES_PER_SLICE,
    digests: Sequence[str] = DIGESTS,
) -> DataFrame:
    """Group identical texts, and mark the row with the smallest or largest id in each as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.
    A null text is treated as empty. A null id is chosen only if the group has no non-null id.
    Duplicate rows count towards ``group_size``, and only one of them is kept. Empty input gives
    empty output, and other columns are ignored.
    """
    decisions = _resolve_duplicates(docs, keep, fan_in, entries_per_slice, digests)
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the rows that :func:`find_duplicates` marks as kept, with all their columns."""
    return apply_dedup_decisions(
        docs, _resolve_duplicates(docs, keep, FAN_IN, ENTRIES_PER_SLICE, DIGESTS)
    )


def _resolve_duplicates(
    docs: DataFrame,
    keep: Keep,
    fan_in: int,
    entries_per_slice: int,
    digests: Sequence[str],
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A round must merge at least two runs")
    texts = docs.selectExpr(
        "doc_id", f"{ROW_KEY} AS row_key", "coalesce(text, '') AS text"
    )
    for digest in digests:
        hashed = materialize(_compute_digests(texts, digest, _RANKS[keep]))
        duplicate_groups = _merge_runs(hashed, fan_in, entries_per_slice).filter(
            "copies > 1"
        )
        decisions = materialize(
            salted_left_join(
                hashed, duplicate_groups, "key", spread_by="claim"
            ).selectExpr(
                "row_key.doc_id",
                "coalesce(winner, claim).doc_id AS keep_id",
                "coalesce(copies, 1) AS group_size",
                "coalesce(winner, claim).row = claim.row AS kept",
                "text_sha256",
                "row_key",
                "winner.row AS group",
            )
        )
        if _is_collision_free(texts, decisions):
            return decisions
    raise RuntimeError("Different texts collide under every one of the digests")


def _compute_digests(texts: DataFrame, digest: str, rank: str) -> DataFrame:
    """Compute each row's ``run``, sort ``key`` and retention priority (``claim``, lowest first)."""
    return texts.selectExpr(
        "row_key",
        "sha2(text, 256) AS text_sha256",
        "spark_partition_id() AS run",
        f"struct(unhex({digest}) AS digest, octet_length(text) AS bytes) AS key",
        f"""struct(
            doc_id IS NULL AS has_no_id, {rank} AS rank, monotonically_increasing_id() AS row,
            doc_id) AS claim""",
    )


def _merge_runs(hashed: DataFrame, fan_in: int, entries_per_slice: int) -> DataFrame:
    """Aggregate by ``key``, with the minimum ``claim`` as ``winner`` and the count as ``copies``."""
    num_rows, num_runs = hashed.selectExpr(
        "count(*)", "coalesce(max(run), 0) + 1"
    ).first()
    num_slices = max(1, math.ceil(num_rows / entries_per_slice))
    digest_prefix = "bigint(conv(hex(substring(key.digest, 1, 7)), 16, 10))"
    merged = _merge_and_collapse(
        hashed.groupBy("run", "key")
        .agg(*aliased_columns(winner="min(claim)", copies="count(*)"))
        .selectExpr(
            "run",
            f"{digest_prefix} DIV {math.ceil(256**7 / num_slices)} AS slice",
            "array(struct(key, winner, copies)) AS entries",
        )
    )
    stride = 1
    while stride < num_runs:
        stride *= fan_in
        merged = _merge_and_collapse(
            merged.selectExpr(f"run - run % {stride} AS run", "slice", "entries")
        )
    # With plain inline, Spark would infer a filter that re-evaluates the last merge for every entry.
    return merged.selectExpr("inline_outer(entries)")


def _merge_and_collapse(runs: DataFrame) -> DataFrame:
    """Merge runs by ``run`` and ``slice``, and aggregate entries with the same digest and length.

    Spark sorts arrays with TimSort, which acts as a multiway merge on concatenated sorted runs.
    After sorting, the first entry for each key has the minimum ``claim``.
    """
    group_starts = """filter(
        sequence(0, size(entries)), i -> NOT get(entries, i).key <=> get(entries, i - 1).key)"""
    aggregated = """transform(slice(starts, 1, size(starts) - 1), (start, n) -> struct(
        entries[start].key AS key,
        entries[start].winner AS winner,
        aggregate(
            slice(entries, start + 1, starts[n + 1] - start), 0L, (sum, e) -> sum + e.copies
        ) AS copies))"""
    return (
        runs.groupBy("run", "slice")
        .agg(*aliased_columns(entries="sort_array(flatten(collect_list(entries)))"))
        .selectExpr("*", f"{group_starts} AS starts")
        .selectExpr("run", "slice", f"{aggregated} AS entries")
    )


def _is_collision_free(texts: DataFrame, decisions: DataFrame) -> bool:
    """Return whether each group's texts are byte-identical, deduplicating before the shuffle."""
    members = decisions.filter("group_size > 1").select("row_key", "group").distinct()
    distinct_texts = (
        texts.join(broadcast_if_small(members), "row_key")
        .select("group", "text")
        .distinct()
    )
    return distinct_texts.groupBy("group").count().filter("count > 1").isEmpty()
