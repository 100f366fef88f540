"""Completeness, uniqueness and plausibility checks for daily staffing records."""

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.validation import REASON_COLUMN
from rosterlake.plans.staffing import (
    CCN,
    DAY_KEY,
    INVALID_CENSUS,
    REPORTED_COLUMNS,
    DEDUP_ORDER,
    WORK_DATE,
    get_valid_rows,
    with_derived_columns,
)
from rosterlake.sources.feeds import HOURS, ROLES


def find_conflicting_days(bronze: DataFrame) -> DataFrame:
    """Find facility days with conflicting duplicates, and the range of their nurse hours."""
    versions = (
        get_valid_rows(bronze)
        .groupBy(*DAY_KEY, *REPORTED_COLUMNS)
        .agg(
            *aliased_columns(
                copies="count(*)", ingestion_timestamp="max(ingestion_timestamp)"
            )
        )
    )
    return (
        with_derived_columns(versions)
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                version_count="count(*)",
                min_nurse_hours="min(total_nurse_hours)",
                max_nurse_hours="max(total_nurse_hours)",
                kept_nurse_hours=f"max_by(total_nurse_hours, struct({', '.join(DEDUP_ORDER)}))",
            )
        )
        .filter("version_count > 1")
    )


def find_implausible_days(staffing: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Count valid but implausible days per facility month, omitting months that have none."""
    differences = (
        exact.add(f"hrs_{r}", f"-hrs_{r}_emp", f"-hrs_{r}_ctr") for r in ROLES
    )
    anomaly_conditions = {
        "split_mismatch_days": " OR ".join(
            f"abs({d}) > double({tolerance})" for d in differences
        ),
        "negative_days": f"least({', '.join(HOURS)}) < 0",
        "unstaffed_days": "mdscensus > 0 AND total_nurse_hours <= 0",
        "empty_staffed_days": "mdscensus = 0 AND total_nurse_hours > 0",
    }
    count_exprs = {
        name: f"count_if({condition})" for name, condition in anomaly_conditions.items()
    }
    return (
        staffing.groupBy("ccn", *aliased_columns(year_month=year_month("workdate")))
        .agg(*aliased_columns(reported_days="count(*)", **count_exprs))
        .filter(f"greatest({', '.join(anomaly_conditions)}) > 0")
    )


def find_outlier_days(staffing: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find days whose hours are over ``factor`` times above or below the facility's monthly median.

    Only days with residents are considered. Most outliers are misplaced decimal points or
    incomplete reports. Each window partition holds at most 31 rows.
    """
    median_expr = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY total_nurse_hours)"
        " OVER (PARTITION BY ccn, trunc(workdate, 'month'))"
    )
    direction_expr = (
        f"CASE WHEN total_nurse_hours > {exact.multiply('usual_hours', factor)} THEN 'HIGH'"
        f" WHEN {exact.multiply('total_nurse_hours', factor)} < usual_hours THEN 'LOW' END"
    )
    return (
        staffing.filter("mdscensus > 0")
        .selectExpr(
            *DAY_KEY, "mdscensus", "total_nurse_hours", f"{median_expr} AS usual_hours"
        )
        .selectExpr("*", f"{direction_expr} AS direction")
        .filter("usual_hours > 0 AND direction IS NOT NULL")
    )


def find_reporting_gaps(staffing: DataFrame) -> DataFrame:
    """Find ranges of missing dates between each facility's reported days."""
    with_previous_date = staffing.selectExpr(
        "ccn",
        "workdate",
        "lag(workdate) OVER (PARTITION BY ccn ORDER BY workdate) AS previous",
    )
    return with_previous_date.filter("datediff(workdate, previous) > 1").selectExpr(
        "ccn",
        "date_add(previous, 1) AS gap_start",
        "date_sub(workdate, 1) AS gap_end",
        "datediff(workdate, previous) - 1 AS missing_days",
    )


def census_backlog(
    rejected: DataFrame, staffing: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Classify days rejected for an invalid census as covered in silver, amended or still open."""
    join_keys = list(DAY_KEY)
    rejected_days = (
        rejected.filter(f"{REASON_COLUMN} = '{INVALID_CENSUS.name}'")
        .groupBy(*aliased_columns(ccn=CCN, workdate=WORK_DATE))
        .agg(
            *aliased_columns(
                rejected_rows="count(*)",
                first_rejected_on="date(min(ingestion_timestamp))",
            )
        )
    )
    amended_days = (
        get_valid_rows(amendments).selectExpr(*join_keys, "true AS amended").distinct()
    )
    return (
        rejected_days.join(
            staffing.selectExpr(*join_keys, "true AS covered"), join_keys, "left"
        )
        .join(amended_days, join_keys, "left")
        .selectExpr(
            *rejected_days.columns,
            "CASE WHEN covered THEN 'COVERED' WHEN amended THEN 'AMENDED' ELSE 'OPEN' END status",
        )
    )
