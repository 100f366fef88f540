"""Bronze to silver: validate staffing, quarantine invalid rows, and write the three clean tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.quarantine import quarantine_rejects
from rosterlake.operators.validation import Rule, filter_valid
from rosterlake.plans.citations import clean_citations
from rosterlake.plans.providers import clean_providers, build_provider_history
from rosterlake.plans.staffing import RULES, with_silver_keys
from rosterlake.plans.winners import deduplicate_for_write, build_day_index
from rosterlake.session import bounded_reads, map_concurrently, run_concurrently
from rosterlake.sources import catalog, files, history, scratch
from rosterlake.sources.feeds import CITATIONS, FEEDS, PROVIDERS, read_feed
from rosterlake.sources.lake import BATCH_COLUMN, DELIVERIES_TABLE, Lake
from rosterlake.sources.tables import Table


def build_silver(
    spark: SparkSession,
    lake: Lake,
    rules: Sequence[Rule] = RULES,
    may_be_empty: bool = False,
) -> None:
    """Fully rebuild silver from bronze, writing the four independent tables concurrently.

    A missing feed is treated as empty. If all feeds are missing, the path is probably wrong, so
    the job fails before overwriting anything unless ``may_be_empty`` is set.
    """
    if not (may_be_empty or _has_input(spark, lake)):
        raise FileNotFoundError(
            f"{lake.bronze} holds no staffing, provider or citation table"
        )
    run_concurrently(
        spark,
        lambda: write_staffing(spark, lake, rules),
        lambda: write_quarantine(spark, lake, rules),
        lambda: write_providers(spark, lake),
        lambda: write_citations(spark, lake),
    )


def silver_tables(lake: Lake) -> list[Table]:
    """Return the tables written by :func:`build_silver`."""
    return [lake.staffing, lake.rejected, lake.providers, lake.citations]


def register_silver(spark: SparkSession, lake: Lake) -> None:
    """Register the silver tables in the catalog, including empty ones."""
    map_concurrently(
        spark, lambda table: catalog.register(spark, table), silver_tables(lake)
    )


def write_staffing(
    spark: SparkSession, lake: Lake, rules: Sequence[Rule] = RULES
) -> None:
    """Overwrite the daily staffing table."""
    bronze = history.read_active_rows(spark, lake, extras=True).drop(BATCH_COLUMN)
    staffing_df = prepare_staffing_for_write(bronze, lake, rules)
    with bounded_reads(spark, bronze.count()):
        lake.staffing.overwrite(staffing_df, is_arranged=True)


def prepare_staffing_for_write(
    bronze: DataFrame, lake: Lake, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Validate and deduplicate bronze rows. The result can be written without another shuffle."""
    valid_df = with_silver_keys(filter_valid(bronze, rules))
    return deduplicate_for_write(
        valid_df,
        scratch.materialize_as_parquet(build_day_index(valid_df)),
        lake.staffing,
    )


def write_quarantine(
    spark: SparkSession, lake: Lake, rules: Sequence[Rule] = RULES
) -> None:
    """Append invalid bronze staffing rows to the quarantine table."""
    quarantine_rejects(history.read_active_rows(spark, lake, extras=True), lake, rules)


def write_providers(spark: SparkSession, lake: Lake) -> None:
    """Overwrite the provider table."""
    lake.providers.overwrite(clean_providers(read_feed(spark, lake.bronze, PROVIDERS)))


def write_citations(spark: SparkSession, lake: Lake) -> None:
    """Overwrite the citation table."""
    lake.citations.overwrite(clean_citations(read_feed(spark, lake.bronze, CITATIONS)))


def write_provider_history(spark: SparkSession, lake: Lake) -> None:
    """Overwrite the provider history table, which tracks names, ownership and bed counts."""
    lake.provider_history.overwrite(
        build_provider_history(read_feed(spark, lake.bronze, PROVIDERS))
    )


def _has_input(spark: SparkSession, lake: Lake) -> bool:
    """Check for bronze input. Stored deliveries suffice if only merges and streams fed the lake."""
    entry_names = files.list_entries(spark, lake.bronze)
    if any(feed.is_stored_as(name) for feed in FEEDS for name in entry_names):
        return True
    return DELIVERIES_TABLE in entry_names and lake.providers.read(spark).isEmpty()
