"""Exact ranks and medians without shuffling all of a group's rows to one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.sql import aliased_columns


def cumulative_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null ``value_col`` value.

    ``rows_at_most`` counts the group's rows up to and including the value, ``group_rows`` is the
    group total, and ``median`` is the group median (the mean of the middle two for an even count).

    Rows are counted per value first, and only those counts are sorted. This suits rounded metrics:
    hours per resident at two decimals has a few thousand distinct values regardless of group size.
    """
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(*aliased_columns(n="count(*)"))
    )
    cumulative_counts = value_counts.selectExpr(
        "*",
        f"sum(n) OVER ({group_window} ORDER BY {value_col}) AS rows_at_most",
        f"sum(n) OVER ({group_window}) AS group_rows",
    ).selectExpr(
        "*",
        f"min(if(2 * rows_at_most >= group_rows, {value_col}, NULL)) OVER ({group_window}) AS low",
        f"min(if(2 * rows_at_most > group_rows, {value_col}, NULL)) OVER ({group_window}) AS high",
    )
    return cumulative_counts.selectExpr(
        *group_cols,
        value_col,
        "rows_at_most",
        "group_rows",
        f"{exact.add('low', 'high')} / 2 AS median",
    )
