"""Run ad hoc SQL queries against the registered tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.sql import identifier
from rosterlake.sources import catalog
from rosterlake.sources.lake import Lake


def run_sql(
    spark: SparkSession,
    lake: Lake,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single query, which may reference lake tables by unqualified name.

    Parameters such as ``:state`` are bound, never interpolated. The statement is wrapped in
    parentheses, where Spark accepts only a query, so an accidental ``DROP`` or ``INSERT`` is a
    syntax error. This guards against mistakes but is no substitute for storage permissions.
    """
    ctes = {
        name: f"{identifier(name)} AS (TABLE {identifier(database)}.{identifier(name)})"
        for database in map(lake.database, ("quarantine", "silver", "gold"))
        if spark.catalog.databaseExists(database)
        for name in catalog.list_tables(spark, database)
        if name in statement.lower()
    }
    with_clause = f"WITH {', '.join(ctes.values())} " if ctes else ""
    query = statement.strip().removesuffix(";")
    return spark.sql(f"{with_clause}(\n{query}\n)", args=dict(parameters or {}))
