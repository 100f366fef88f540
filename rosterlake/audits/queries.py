"""Audit reports that run against a lake root or a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.audits import deliveries, keys, lineage, loads, staffing
from rosterlake.operators.validation import (
    count_failure_combinations,
    count_failures_by_rule,
)
from rosterlake.plans.layers import Layers
from rosterlake.plans.staffing import STRICT_RULES
from rosterlake.sources import drive
from rosterlake.sources.feeds import AMENDMENTS, FEEDS, STAFFING


def csv_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in a drive export that a permissive load would silently pad or truncate."""
    selected_files = drive.select_files(drive.read_listing(spark, data_dir))
    return deliveries.find_ragged_records(
        drive.read_records(spark, data_dir), selected_files
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file in a drive export to reveal schema drift."""
    selected_files = drive.select_files(drive.read_listing(spark, data_dir))
    return deliveries.infer_column_types(
        drive.read_records(spark, data_dir), selected_files
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze source columns: nulls, blanks, quotes, numbers, cardinality and length."""
    layers = Layers(spark, data_dir)
    return deliveries.profile_columns(
        {feed.name: layers.bronze(feed).selectExpr(*feed.columns) for feed in FEEDS}
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per validation rule, including the optional key-length rule."""
    return count_failures_by_rule(
        Layers(spark, data_dir).bronze(STAFFING), STRICT_RULES
    )


def quality_rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of failed rules, since quarantine records only a row's first failure."""
    return count_failure_combinations(
        Layers(spark, data_dir).bronze(STAFFING), STRICT_RULES
    )


def load_rejection_spikes(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Find load dates with an unusually high rejection rate, which suggests a broken export."""
    load_metrics = loads.load_quality(Layers(spark, data_dir).bronze(STAFFING))
    return loads.find_rejection_spikes(load_metrics, days)


def monthly_restatements(
    spark: SparkSession, data_dir: str, grace_days: int = 15
) -> DataFrame:
    """Report how late-arriving and corrected rows changed each facility month after its close."""
    return loads.find_restatements(Layers(spark, data_dir).bronze(STAFFING), grace_days)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly staffing rows and hours across bronze, quarantine, silver and gold."""
    layers = Layers(spark, data_dir)
    stored_layers = map(layers.stored, ("rejected", "staffing", "fact"))
    return lineage.reconcile_layers(layers.bronze(STAFFING), *stored_layers)


def duplicate_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility days with conflicting duplicates, and the range of their nurse hours."""
    return staffing.find_conflicting_days(Layers(spark, data_dir).bronze(STAFFING))


def hours_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days whose hours don't add up, are negative, or are inconsistent with the census."""
    return staffing.find_implausible_days(Layers(spark, data_dir).staffing)


def daily_hours_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find days whose nurse hours are far above or below the facility's monthly median."""
    return staffing.find_outlier_days(Layers(spark, data_dir).hours, factor)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a facility has no valid row."""
    return staffing.find_reporting_gaps(Layers(spark, data_dir).staffing)


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days rejected for an invalid census are resolved and which need resubmitting."""
    layers = Layers(spark, data_dir)
    return staffing.census_backlog(
        layers.rejected, layers.staffing, layers.bronze(AMENDMENTS)
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility keys where distinct source keys collide after padding or truncation."""
    return keys.find_key_collisions(*map(Layers(spark, data_dir).bronze, FEEDS))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities missing from the dashboard because they lack provider or staffing rows."""
    layers = Layers(spark, data_dir)
    return keys.find_unmatched_facilities(
        layers.staffing, layers.providers, layers.citations
    )


def state_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facility months the state filter hides because payroll and provider states differ."""
    layers = Layers(spark, data_dir)
    return keys.find_state_mismatches(layers.fact, layers.providers)
