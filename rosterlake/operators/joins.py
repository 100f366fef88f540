"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import identifier, is_in, aliased_columns
from rosterlake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_LISTED_KEYS = 1000

# The Bloom filter is stored as a table of at most 2**20 words, so it can always be broadcast.
# A key's ``_hash`` selects one ``_word`` and three of its ``_bits``.
SIEVE_WORD = "shiftrightunsigned(_hash, 44)"
BLOOM_FILTER_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {at}) & 63))" for at in (0, 6, 12)
)
IN_BLOOM_FILTER = f"coalesce((({BLOOM_FILTER_BITS}) & ~_bits) = 0, false)"

_BYTES_PER_FIELD = 16


def estimate_size_in_memory(rows: DataFrame) -> str:
    """Return a SQL aggregate that estimates the size of ``rows`` as a join hash table, in bytes."""
    length_exprs = (
        f"coalesce(octet_length(string({identifier(name)})), 0)"
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    )
    row_size_expr = " + ".join(
        [f"{_BYTES_PER_FIELD * len(rows.columns)}L", *length_exprs]
    )
    return f"coalesce(sum({row_size_expr}), 0)"


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Spark's size estimates ignore how ``explode`` multiplies rows, and checkpoints inherit them.
    """
    return rows.hint("merge")


def can_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` to check whether it is small enough to broadcast."""
    (size_bytes,) = rows.selectExpr(estimate_size_in_memory(rows)).first()
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure ``rows`` and hint a broadcast join if it fits, or a sort-merge join otherwise."""
    return F.broadcast(rows) if can_broadcast(rows) else hint_shuffle_join(rows)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches in ``lookup_df`` and non-matches.

    Rows with the same key go to the same output. The false positive rate rises once ``lookup_df``
    exceeds about ten million keys. The join key must have the same types on both sides.
    """
    hash_expr = f"xxhash64({', '.join(map(identifier, key))}) AS _hash"
    hashes_by_word = lookup_df.selectExpr(hash_expr).groupBy(
        *aliased_columns(_word=SIEVE_WORD)
    )
    bloom_filter = F.broadcast(
        hashes_by_word.agg(*aliased_columns(_bits=f"bit_or({BLOOM_FILTER_BITS})"))
    )
    probed_df = rows.selectExpr("*", hash_expr).join(
        bloom_filter, F.expr(f"{SIEVE_WORD} = _word"), "left"
    )
    temp_cols = "_hash", "_word", "_bits"
    return probed_df.filter(IN_BLOOM_FILTER).drop(*temp_cols), probed_df.filter(
        f"NOT {IN_BLOOM_FILTER}"
    ).drop(*temp_cols)


def sparse_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that matches few rows, avoiding a shuffle of the unmatched rows."""
    if can_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(key), "left")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, key)
    joined_df = candidates_df.join(hint_shuffle_join(lookup_df), list(key), "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the key to handle skew in ``rows``.

    The salt is a hash of ``spread_by`` and distributes each key's rows across partitions. Lookup
    rows are replicated only for salts that occur with their key, so rare keys add no overhead.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {num_salts}) AS _salt"
    )
    replicated_df = (
        salted_df.select(key, "_salt")
        .distinct()
        .join(hint_shuffle_join(lookup_df), key)
    )
    return salted_df.join(
        hint_shuffle_join(replicated_df), [key, "_salt"], "left"
    ).drop("_salt")


def prefilter_by_join_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``rows`` to the join keys of a small ``lookup_df`` ahead of an inner join.

    Unlike the join, an IN predicate is pushed down to the scan, even through aggregates. If
    ``lookup_df`` is too large, ``rows`` is returned unchanged and the join does the filtering.
    """
    key_values = [value for (value,) in lookup_df.select(key).take(MAX_LISTED_KEYS + 1)]
    return (
        rows.filter(is_in(key, key_values))
        if len(key_values) <= MAX_LISTED_KEYS
        else rows
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` no later than ``at``.

    Rows with no matching version get nulls. Both sides are unioned and sorted by time within each
    key, so the cost grows with the sum of their sizes rather than the product.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, valid_from)]
    events = versions.selectExpr(
        *keys, f"{valid_from} AS _time", f"struct({', '.join(value_cols)}) AS _version"
    ).unionByName(rows.selectExpr("*", f"{at} AS _time"), allowMissingColumns=True)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _time, _version IS NULL ROWS UNBOUNDED PRECEDING"
    return (
        events.selectExpr("*", f"last(_version, true) OVER ({window_spec}) AS _current")
        .filter("_version IS NULL")
        .selectExpr(*rows.columns, "_current.*")
    )
