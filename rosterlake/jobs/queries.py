"""Dry runs of the batch jobs.

Each function takes a directory of input tables, runs a job against a temporary lake, and returns
the job's output. This previews the effect of a delivery without modifying any real table.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.audits.lineage import file_lineage
from rosterlake.dashboard.frames import serving_rows
from rosterlake.functions import exact
from rosterlake.functions.sql import literal, aliased_columns
from rosterlake.jobs import silver
from rosterlake.jobs.adhoc import run_sql
from rosterlake.jobs.crawl import crawl_lake, crawl_report
from rosterlake.jobs.drill import input_drill, restart_drill
from rosterlake.jobs.ingest import find_files, ingest, load_files
from rosterlake.jobs.repair import replay_quarantine
from rosterlake.jobs.rollback import withdraw_loads
from rosterlake.jobs.update import apply_delivery, apply_landing, apply_repairs
from rosterlake.jobs.workflow import run_workflow
from rosterlake.operators.joins import sparse_left_join
from rosterlake.operators.multiset import union_all
from rosterlake.operators.validation import REASON_COLUMN
from rosterlake.plans.layers import Layers
from rosterlake.plans.monthly import FACT_COLUMNS, FACT_KEY, build_monthly_fact
from rosterlake.plans.staffing import DAY_COLUMNS, DAY_KEY, TOTAL_COLUMNS
from rosterlake.session import run_concurrently
from rosterlake.sources import catalog, drive, files, scratch
from rosterlake.sources.feeds import AMENDMENTS, CITATIONS, STAFFING, read_feed
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.lake import MONTHLY_METRICS, Lake
from rosterlake.sources.lookup import MONTH_COLUMN
from rosterlake.sources.tables import Table
from rosterlake.streaming.runner import replay_in_batches

# Ad hoc query across silver and gold: for each ownership type, count the facilities that fell
# below a staffing target in any month, and the serious citations those facilities received.
UNDERSTAFFED_BY_OWNER_SQL = """
    WITH understaffed AS (
        SELECT ccn, count(*) AS low_months
        FROM fact_gold_monthly_staffing
        WHERE avg_daily_census > 0 AND monthly_hprd < :target_hprd
        GROUP BY ccn
    ),
    cited AS (
        SELECT ccn, count(*) AS serious_citations
        FROM silver_health_citations
        WHERE scope_severity_code RLIKE :severity_pattern
        GROUP BY ccn
    )
    SELECT ownership_type,
           count(*) AS facility_count,
           sum(low_months) AS low_months,
           coalesce(sum(serious_citations), 0) AS serious_citations
    FROM understaffed JOIN dim_gold_provider USING (ccn) LEFT JOIN cited USING (ccn)
    GROUP BY ownership_type
    ORDER BY facility_count DESC, ownership_type NULLS LAST
"""


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into its own bronze table and return one status row per file."""
    return ingest(spark, find_files(spark, data_dir), Lake.temporary(spark).bronze)


def csv_staffing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staffing files into one DataFrame of strings, handling schema drift in headers."""
    staging_dir = scratch.create_scratch_folder(spark)
    staged_files = drive.stage_files(spark, data_dir, staging_dir, feed=STAFFING)
    return drive.read_staged_files(spark, staging_dir, staged_files, STAFFING)


def csv_citations_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the citation files into bronze and build the silver citation table."""
    lake = Lake.temporary(spark)
    files.make_folder(spark, lake.bronze)
    if pending_files := find_files(spark, data_dir, feed=CITATIONS):
        ingest(spark, pending_files, lake.bronze)
    silver.write_citations(spark, lake)
    return lake.citations.read(spark)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw staffing rows that fail validation, each with its first rejection reason."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.write_quarantine(spark, lake)
    rejected_df = lake.rejected.read(spark)
    return rejected_df.selectExpr(
        *STAFFING.columns, "source_file_name", "ingestion_date", REASON_COLUMN
    )


def silver_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each facility-day, with typed columns and totals."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.write_staffing(spark, lake)
    return lake.staffing.read(spark).selectExpr(*DAY_COLUMNS)


def silver_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest provider record for each facility, cleaned and typed."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.write_providers(spark, lake)
    return lake.providers.read(spark)


def silver_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection citations, cleaned and typed."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.write_citations(spark, lake)
    return lake.citations.read(spark)


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's name, ownership and bed count history, with effective date ranges."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.write_provider_history(spark, lake)
    return lake.provider_history.read(spark)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return row counts by table and partition."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.build_silver(spark, lake)

    def read_partition_values(table: Table) -> DataFrame:
        partition_expr = table.partition_by[0] if table.partition_by else "string(NULL)"
        return table.read(spark).select(
            *aliased_columns(
                table_name=literal(table.name), partition_value=partition_expr
            )
        )

    combined_df = union_all(map(read_partition_values, silver.silver_tables(lake)))
    return combined_df.groupBy("table_name", "partition_value").agg(
        *aliased_columns(row_count="count(*)")
    )


def catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job, crawl its directories, and describe the non-empty tables registered."""
    lake = Lake.temporary(spark, bronze=data_dir)
    silver.build_silver(spark, lake)
    non_empty_tables_df = crawl_report(spark, crawl_lake(spark, lake)).filter(
        "row_count > 0"
    )
    return non_empty_tables_df.selectExpr(
        "table_name",
        "substring_index(database, '_', -1) AS layer",
        "partition_column",
        "partition_count",
        "row_count",
    )


def gold_fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly fact table and read it back through the catalog."""
    fact_table = Lake.temporary(spark).fact
    catalog.publish(fact_table, Layers(spark, data_dir).fact)
    return spark.table(fact_table.catalog_name).selectExpr(*FACT_COLUMNS)


def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on the landing files and return the dashboard rows from gold."""
    lake = Lake.temporary(spark)
    run_workflow(spark, lake, landing=data_dir)
    return serving_rows(
        spark.table(lake.fact.catalog_name), spark.table(lake.dimension.catalog_name)
    )


def workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after restarting an interrupted workflow, and after another run."""
    return restart_drill(spark, Lake.temporary(spark, bronze=data_dir))


def gold_adhoc_sql(
    spark: SparkSession, data_dir: str, target_hprd: float = 3.0
) -> DataFrame:
    """Build and register the lake, then run :data:`UNDERSTAFFED_BY_OWNER_SQL` against it."""
    lake = Lake.temporary(spark, bronze=data_dir)
    run_workflow(spark, lake)
    parameters = {"target_hprd": target_hprd, "severity_pattern": r"^[G-Lg-l]\z"}
    return run_sql(spark, lake, UNDERSTAFFED_BY_OWNER_SQL, parameters)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility-days added to silver by normalizing the dates of quarantined rows."""
    lake = Lake.temporary(spark, bronze=data_dir)
    run_concurrently(
        spark,
        lambda: silver.write_staffing(spark, lake),
        lambda: silver.write_quarantine(spark, lake),
    )
    return replay_quarantine(spark, lake).added.selectExpr(
        *DAY_KEY, "state", "mdscensus", *TOTAL_COLUMNS
    )


def landing_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after incrementally loading newly landed staffing files."""
    lake = Lake.temporary(spark, partition_column=MONTH_COLUMN)
    _write_staffing_and_fact(spark, replace(lake, bronze=data_dir))
    apply_landing(spark, data_dir, lake)
    return spark.table(lake.fact.catalog_name).selectExpr(*FACT_COLUMNS)


def bronze_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after a successful run, then after runs on missing and empty bronze."""
    return input_drill(spark, Lake.temporary(spark, bronze=data_dir))


def _write_staffing_and_fact(spark: SparkSession, lake: Lake) -> None:
    silver.write_staffing(spark, lake)
    catalog.publish(lake.fact, build_monthly_fact(lake.staffing.read(spark)))
