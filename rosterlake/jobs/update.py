"""Incrementally update silver and gold with new facility-days.

Gold is refreshed for every incoming facility-day, even if silver did not change, because an
earlier attempt may have failed between the two layers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.gold import build_dimension, refresh_gold
from rosterlake.jobs.ingest import find_files, load_files, record_applied, table_path
from rosterlake.jobs.merge import Merge, merge_delivery, merge_rows
from rosterlake.jobs.repair import replay_quarantine
from rosterlake.jobs.silver import write_citations, write_providers
from rosterlake.operators.validation import Rule
from rosterlake.plans.staffing import RULES
from rosterlake.session import run_concurrently
from rosterlake.sources import catalog
from rosterlake.sources.feeds import CITATIONS, PROVIDERS, STAFFING, read_ingested
from rosterlake.sources.frames import empty_frame
from rosterlake.sources.lake import Lake


def apply_delivery(
    spark: SparkSession, delivery: DataFrame, lake: Lake, rules: Sequence[Rule] = RULES
) -> Merge:
    """Upsert staffing rows into silver, then recompute the affected facility-months in gold."""
    merge_result = merge_delivery(spark, delivery, lake, rules)
    refresh_gold(spark, lake, merge_result.delivered)
    return merge_result


def apply_landing(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    rules: Sequence[Rule] = RULES,
    folders: Sequence[str] = (),
) -> Merge:
    """Ingest new and modified landing files, and upsert only the staffing rows from those files.

    The much smaller provider and citation tables are rebuilt when a file arrives for them. Bronze
    retains all files, so a later rebuild produces the same rows. A file is marked as applied only
    after gold is updated, so files from an interrupted update are reprocessed on the next run.
    """
    pending_files = find_files(
        spark, landing, folders, seen=lake.applied_files.read(spark)
    )
    load_files(spark, pending_files, lake.bronze)
    loaded_tables = [file.bronze_name for file in pending_files if not file.skip_reason]
    staffing_paths = [
        table_path(lake.bronze, name) for name in loaded_tables if STAFFING.owns(name)
    ]

    tasks = [lambda: _apply_tables(spark, staffing_paths, lake, rules)]
    if any(map(PROVIDERS.owns, loaded_tables)):
        tasks.append(lambda: _rebuild_providers(spark, lake))
    if any(map(CITATIONS.owns, loaded_tables)):
        tasks.append(lambda: _rebuild_citations(spark, lake))
    merge_result, *_ = run_concurrently(spark, *tasks)
    if staffing_paths:
        refresh_gold(spark, lake, merge_result.delivered)
    record_applied(spark, lake, pending_files)
    return merge_result


def apply_repairs(
    spark: SparkSession, lake: Lake, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replay repairable quarantined rows into silver and gold, and return the inserted rows."""
    replay_result = replay_quarantine(spark, lake, rules)
    refresh_gold(spark, lake, replay_result.repaired)
    return replay_result.added


def _apply_tables(
    spark: SparkSession, tables: Sequence[str], lake: Lake, rules: Sequence[Rule]
) -> Merge:
    if not tables:
        empty_df = empty_frame(spark, "ccn STRING, workdate DATE, change_type STRING")
        return Merge(empty_df, empty_df)
    return merge_rows(
        spark, read_ingested(spark, tables, STAFFING, extras=True), lake, rules
    )


def _rebuild_providers(spark: SparkSession, lake: Lake) -> None:
    write_providers(spark, lake)
    catalog.register(spark, lake.providers)
    build_dimension(spark, lake)


def _rebuild_citations(spark: SparkSession, lake: Lake) -> None:
    write_citations(spark, lake)
    catalog.register(spark, lake.citations)
