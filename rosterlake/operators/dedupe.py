"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.functions.sql import identifier, aliased_columns


def build_ordering_struct(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> str:
    """Build a SQL struct of all non-key columns that sorts by ``order`` first, then by the rest."""
    tiebreakers = [name for name in columns if name not in (*keys, *order)]
    return f"struct({', '.join(map(identifier, [*order, *tiebreakers]))})"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order. Partial
    aggregation means each task shuffles at most one row per key, no matter how many duplicates
    there are. Also supports streaming DataFrames.
    """
    deduplicated_df = df.groupBy(*keys).agg(
        *aliased_columns(
            winner=f"max({build_ordering_struct(df.columns, keys, order)})"
        )
    )
    return deduplicated_df.selectExpr(*keys, "winner.*")
