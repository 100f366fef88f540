"""Keep catalog entries in sync with Parquet folders. No data is copied or deleted."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.functions.sql import ddl, identifier, literal
from rosterlake.session import map_concurrently
from rosterlake.sources import files
from rosterlake.sources.changes import (
    IS_ROW,
    REPLACES,
    VERSION,
    build_merge_on_read_query,
)
from rosterlake.sources.tables import Table

STATUS_PROPERTY = "rosterlake.status"
ACTIVE = "ACTIVE"
DEPRECATED = "DEPRECATED"
FILES_SUFFIX = "_files"


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a table or view."""

    types: dict[str, str]
    partition_by: tuple[str, ...]
    location: str
    is_external: bool
    is_view: bool


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """Create the database if missing, in a dedicated folder so dropping it deletes no table data."""
    location = literal(
        files.qualify_path(spark, files.join(root, "_database", database))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
    )


def publish(table: Table, df: DataFrame) -> None:
    """Overwrite the table and register it in the catalog."""
    table.overwrite(df)
    register(df.sparkSession, table, df.schema)


def register(
    spark: SparkSession, table: Table, schema: StructType | None = None
) -> None:
    """Create or update the table's catalog entry and sync its partitions with storage.

    Pass ``schema`` to skip schema inference. A table with uncompacted changes is registered as a
    merge-on-read view. Its base and change log folders are then registered as backing tables in a
    separate database with the suffix ``_files``.
    """
    schema = schema or table.read(spark, extras=True).schema
    types = {field.name: field.dataType.simpleString() for field in schema}
    changes = table.changes(spark)
    if not changes.count:
        _register_folder(spark, table, table.path, types)
        return

    key = table.key or changes.read(spark).schema[REPLACES].dataType.names
    key_type = StructType([schema[name] for name in key]).simpleString()
    base_table = _get_backing_table(table)
    changes_table = replace(
        base_table, name=f"{table.name}__changes", partition_by=(VERSION,)
    )
    change_types = types | {REPLACES: key_type, IS_ROW: "boolean", VERSION: "int"}
    _register_folder(spark, base_table, table.path, types)
    _register_folder(spark, changes_table, changes.path, change_types)

    entry = _get_replaceable_entry(spark, table)
    if entry and not entry.is_view:
        spark.sql(f"DROP TABLE {table.catalog_name}")
    committed_sql = f"(SELECT * FROM {changes_table.catalog_name} WHERE {VERSION} <= {changes.count})"
    columns = sorted(types, key=table.partition_by.__contains__)
    query = build_merge_on_read_query(
        base_table.catalog_name, committed_sql, columns, key, changes.is_large(spark)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {table.catalog_name}"
        f" TBLPROPERTIES ('{STATUS_PROPERTY}' = '{ACTIVE}')"
        f" AS {query}"
    )


def refresh(spark: SparkSession, table: Table) -> None:
    """Refresh the table's catalog entry, if registered, so queries see its current data."""
    if not spark.catalog.tableExists(table.catalog_name):
        return
    if (
        table.changes(spark).count
        or folder_entry_name(spark, table) != table.catalog_name
    ):
        register(spark, table)
    else:
        _sync_partitions(spark, table)


def folder_entry_name(spark: SparkSession, table: Table) -> str:
    """Return the table's catalog name, or its backing table's if it is a merge-on-read view."""
    backing_name = _get_backing_table(table).catalog_name
    entry = spark.catalog.tableExists(backing_name) and describe(
        spark, table.catalog_name
    )
    return backing_name if entry and entry.is_view else table.catalog_name


def describe(spark: SparkSession, name: str) -> CatalogEntry | None:
    """Return the table's catalog entry, or None. Works even if its folder has been deleted."""
    if not spark.catalog.tableExists(name):
        return None
    details = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    column_rows = spark.sql(f"DESCRIBE {name}").collect()[: len(details["columns"])]
    return CatalogEntry(
        types={row.col_name: row.data_type for row in column_rows},
        partition_by=tuple(details.get("partition_columns", ())),
        location=details.get("location", ""),
        is_external=details["type"] == "EXTERNAL",
        is_view=details["type"] == "VIEW",
    )


def list_partitions(spark: SparkSession, name: str) -> set[str]:
    """Return the registered partitions of a partitioned table, such as ``state=QV``."""
    return {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the table names in a database, excluding temporary views."""
    table_rows = spark.sql(f"SHOW TABLES IN {identifier(database)}").collect()
    return [row.tableName for row in table_rows if not row.isTemporary]


def status(spark: SparkSession, name: str) -> str | None:
    """Return ``ACTIVE`` or ``DEPRECATED``, or None for a table not registered by rosterlake."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(STATUS_PROPERTY)


def set_status(spark: SparkSession, name: str, value: str) -> None:
    """Record the table's status as a table property."""
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{STATUS_PROPERTY}' = {literal(value)})"
    )


def count_table_rows(spark: SparkSession, tables: Iterable[Table]) -> list[int]:
    """Return the row count of each table, queried through the catalog."""
    return map_concurrently(
        spark, lambda table: spark.table(table.catalog_name).count(), tables
    )


def _get_backing_table(table: Table) -> Table:
    return replace(table, database=table.database + FILES_SUFFIX)


def _get_replaceable_entry(spark: SparkSession, table: Table) -> CatalogEntry | None:
    """Return the table's catalog entry, or None. Raise if the entry is unsafe to replace."""
    create_database(spark, table.database, table.root)
    name = table.catalog_name
    entry = describe(spark, name)
    if entry and not (entry.is_external or (entry.is_view and status(spark, name))):
        raise ValueError(
            f"{name} is not an external table, so replacing it would lose its data"
        )
    return entry


def _register_folder(
    spark: SparkSession, table: Table, path: str, types: dict[str, str]
) -> None:
    """Register a folder as an external table.

    New columns are added in place. For any other change, Spark requires recreating the entry.
    """
    name = table.catalog_name
    location = files.qualify_path(spark, path)
    entry = _get_replaceable_entry(spark, table)
    layout_matches = entry and (entry.partition_by, entry.location) == (
        table.partition_by,
        location,
    )
    if layout_matches and entry.types.items() <= types.items():
        new_columns = {
            column: dtype
            for column, dtype in types.items()
            if column not in entry.types
        }
        if new_columns:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl(new_columns)})")
        set_status(spark, name, ACTIVE)
    else:
        if entry:
            spark.sql(f"DROP {'VIEW' if entry.is_view else 'TABLE'} {name}")
        files.make_folder(spark, location)
        columns = ", ".join(map(identifier, table.partition_by))
        spark.sql(
            f"CREATE TABLE {name} ({ddl(types)}) USING parquet"
            f" {f'PARTITIONED BY ({columns})' if columns else ''} LOCATION {literal(location)}"
            f" TBLPROPERTIES ('{STATUS_PROPERTY}' = '{ACTIVE}')"
        )
    _sync_partitions(spark, table)


def _sync_partitions(spark: SparkSession, table: Table) -> None:
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {table.catalog_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table.catalog_name)
