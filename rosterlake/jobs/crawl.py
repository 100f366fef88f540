"""Discover the tables under a directory and sync them to the catalog."""

import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.sql import ddl
from rosterlake.session import map_concurrently, run_concurrently
from rosterlake.sources import catalog, files
from rosterlake.sources.changes import IS_ROW, REPLACES, VERSION
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.lake import Lake
from rosterlake.sources.tables import Table

log = logging.getLogger(__name__)


class CrawlResult(NamedTuple):
    """A table's state after a crawl and the changes made to its catalog entry."""

    table: Table
    status: str
    partition_count: int = 0
    columns_added: int = 0
    partitions_added: int = 0
    partitions_removed: int = 0


def crawl(spark: SparkSession, root: str, database: str) -> list[CrawlResult]:
    """Register each Parquet folder directly under ``root`` as a table of the same name.

    Schemas and partitions are rediscovered from storage on every crawl. A table whose folder is
    missing stays in the catalog, marked as deprecated, until the folder is restored.
    """
    catalog.create_database(spark, database, root)
    folders = files.list_entries(spark, root, folders_only=True)
    crawled = map_concurrently(
        spark, lambda name: _crawl_folder(spark, root, database, name), folders
    )
    results = [result for result in crawled if result]

    folder_names = {name.lower() for name in folders}
    for name in sorted(set(catalog.list_tables(spark, database)) - folder_names):
        table = Table(root, database, name, schema="")
        location = catalog.describe(
            spark, catalog.folder_entry_name(spark, table)
        ).location
        if location.lower() == files.qualify_path(spark, table.path).lower():
            catalog.set_status(spark, table.catalog_name, catalog.DEPRECATED)
            results.append(CrawlResult(table, catalog.DEPRECATED))
    return results


def crawl_lake(spark: SparkSession, lake: Lake) -> list[CrawlResult]:
    """Crawl the silver and quarantine layers into their respective databases."""
    silver, quarantine = run_concurrently(
        spark,
        lambda: crawl(spark, lake.silver, lake.database("silver")),
        lambda: crawl(spark, lake.quarantine, lake.database("quarantine")),
    )
    return silver + quarantine


def attach_lake(spark: SparkSession, lake: Lake) -> Lake:
    """Crawl any layers missing from the catalog. Required for sessions without a metastore."""
    roots = {"silver": lake.silver, "quarantine": lake.quarantine, "gold": lake.gold}
    for layer, root in roots.items():
        if files.exists(spark, root) and not spark.catalog.databaseExists(
            lake.database(layer)
        ):
            crawl(spark, root, lake.database(layer))
    return lake


def crawl_report(spark: SparkSession, results: Sequence[CrawlResult]) -> DataFrame:
    """Return one row per result with the catalog table's current row count (null if deprecated)."""
    active_tables = [
        result.table for result in results if result.status == catalog.ACTIVE
    ]
    row_counts = dict(
        zip(active_tables, catalog.count_table_rows(spark, active_tables))
    )
    return literal_frame(
        spark,
        [
            (
                t.database,
                t.name,
                ",".join(t.partition_by).lower() or None,
                *details,
                row_counts.get(t),
            )
            for t, *details in results
        ],
        "database STRING, table_name STRING, partition_column STRING, status STRING,"
        " partition_count BIGINT, columns_added BIGINT, partitions_added BIGINT,"
        " partitions_removed BIGINT, row_count BIGINT",
    )


def _crawl_folder(
    spark: SparkSession, root: str, database: str, name: str
) -> CrawlResult | None:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        log.warning("Skipping %s: a table can't have that name", name)
        return None
    table = Table(root, database, name, schema="")
    old_entry = catalog.describe(spark, catalog.folder_entry_name(spark, table))
    old_partitions = (
        _list_partitions(spark, table, old_entry.partition_by) if old_entry else set()
    )

    if files.find_any_entry(spark, table.path):
        table = replace(
            table, partition_by=files.discover_partition_columns(spark, table.path)
        )
    elif table.is_stored(spark):
        changes_df = table.changes(spark).read(spark).drop(REPLACES, IS_ROW, VERSION)
        table = replace(table, schema=ddl(dict(changes_df.dtypes)))
    elif old_entry:
        # An emptied table has no files to infer a schema from, so reuse its catalog schema.
        table = replace(
            table, schema=ddl(old_entry.types), partition_by=old_entry.partition_by
        )
    else:
        return None
    schema = table.read(spark, extras=True).schema
    catalog.register(spark, table, schema)

    partitions = _list_partitions(spark, table, table.partition_by)
    return CrawlResult(
        table,
        catalog.ACTIVE,
        partition_count=len(partitions),
        columns_added=len(
            set(schema.names) - set(old_entry.types if old_entry else ())
        ),
        partitions_added=len(partitions - old_partitions),
        partitions_removed=len(old_partitions - partitions),
    )


def _list_partitions(
    spark: SparkSession, table: Table, partition_by: tuple[str, ...]
) -> set[str]:
    if not partition_by:
        return set()
    return catalog.list_partitions(spark, catalog.folder_entry_name(spark, table))
