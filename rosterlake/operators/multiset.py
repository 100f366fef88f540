"""Multiset union and difference of DataFrames, preserving duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from rosterlake.functions.sql import identifier, aliased_columns

COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the rows of ``source_df`` that are missing from ``target_df``, counting duplicates.

    Equivalent to ``source_df.exceptAll(target_df)``, but ``exceptAll`` builds all copies of a row
    in one task's memory. A corrupt export can contain any number of duplicates, so large counts
    are split into chunks and repartitioned across the cluster before they are exploded.
    """
    columns = [identifier(name) for name in source_df.columns]
    missing_counts = (
        source_df.selectExpr(*columns, "1 AS _sign")
        .union(target_df.selectExpr(*columns, "-1 AS _sign"))
        .groupBy(*columns)
        .agg(*aliased_columns(_copies="sum(_sign)"))
        .filter("_copies > 0")
    )
    full_chunks = (
        missing_counts.filter(f"_copies >= {chunk_size}")
        .selectExpr(
            *columns, f"explode(sequence(1, _copies div {chunk_size})) AS _chunk"
        )
        .repartition(
            source_df.sparkSession.sparkContext.defaultParallelism, *columns, "_chunk"
        )
        .selectExpr(*columns, f"{chunk_size} AS _copies")
    )
    remainders = missing_counts.selectExpr(
        *columns, f"int(_copies % {chunk_size}) AS _copies"
    )
    return (
        remainders.union(full_chunks)
        .selectExpr(*columns, "explode(array_repeat(true, _copies)) AS _copy")
        .drop("_copy")
    )
