"""Monthly facility reports: month-over-month changes, peer rankings and occupancy."""

from pyspark.sql import DataFrame

from rosterlake.dashboard.frames import OCCUPANCY_RATE
from rosterlake.functions import exact
from rosterlake.functions.dates import month_start
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.distribution import cumulative_distribution
from rosterlake.operators.joins import as_of_join
from rosterlake.plans.monthly import FACT_KEY
from rosterlake.sources.scratch import materialize


def month_over_month(fact: DataFrame) -> DataFrame:
    """Compute each facility's changes from the previous calendar month; null if it is missing."""
    source_columns = {
        "census_change": "avg_daily_census",
        "hprd_change": "monthly_hprd",
        "contractor_pct_change": "contractor_hour_pct",
    }
    change_exprs = {
        name: exact.add(column, f"-previous.{column}")
        for name, column in source_columns.items()
    }
    months = _with_previous_month(fact, *source_columns.values())
    return months.select(*FACT_KEY, "monthly_hprd", *aliased_columns(**change_exprs))


def reliance_transitions(fact: DataFrame, heavy_pct: float = 10.0) -> DataFrame:
    """Compute monthly transition rates between no, light and heavy contractor reliance."""
    reliance_expr = (
        "CASE WHEN contractor_hour_pct <= 0 THEN 'NONE'"
        f" WHEN contractor_hour_pct < {heavy_pct} THEN 'LIGHT' ELSE 'HEAVY' END"
    )
    staffed_months = fact.filter("total_nurse_hours > 0").select(
        *FACT_KEY, *aliased_columns(reliance=reliance_expr)
    )
    transitions = _with_previous_month(staffed_months, "reliance").filter(
        "previous IS NOT NULL"
    )
    return (
        transitions.selectExpr("previous.reliance", "reliance AS next_reliance")
        .groupBy("reliance", "next_reliance")
        .agg(*aliased_columns(month_count="count(*)"))
        .selectExpr(
            "*",
            "100d * month_count / sum(month_count) OVER (PARTITION BY reliance) AS share_pct",
        )
    )


def rank_in_state(fact: DataFrame) -> DataFrame:
    """Rank occupied facilities by HPRD within each state and month."""
    group_keys = ["state", "year_month"]
    occupied_months = materialize(
        fact.filter("state IS NOT NULL AND avg_daily_census > 0").select(
            *FACT_KEY, "monthly_hprd"
        )
    )
    distribution = cumulative_distribution(occupied_months, group_keys, "monthly_hprd")
    return occupied_months.join(distribution, [*group_keys, "monthly_hprd"]).selectExpr(
        *FACT_KEY,
        "monthly_hprd",
        "group_rows AS peer_count",
        "group_rows - rows_at_most + 1 AS hprd_rank",
        "100d * rows_at_most / group_rows AS hprd_percentile",
        "median AS state_median_hprd",
    )


def hprd_by_occupancy_band(occupancy: DataFrame) -> DataFrame:
    """Aggregate HPRD by 10-percentage-point occupancy band and contractor use.

    Facility months at or above 100% occupancy all fall in band 100.
    """
    group_exprs = {
        "occupancy_band": "int(floor(least(occupancy_rate_pct, 100) / 10) * 10)",
        "uses_contractors": "contractor_hour_pct > 0",
    }
    group_keys = list(group_exprs)
    months = materialize(
        occupancy.select("ccn", "monthly_hprd", *aliased_columns(**group_exprs))
    )
    band_stats = months.groupBy(group_keys).agg(
        *aliased_columns(
            row_count="count(*)",
            facility_count="count(DISTINCT ccn)",
            avg_hprd=exact.mean("monthly_hprd"),
        )
    )
    distribution = cumulative_distribution(months, group_keys, "monthly_hprd")
    return band_stats.join(
        distribution.groupBy(group_keys).agg(
            *aliased_columns(median_hprd="min(median)")
        ),
        group_keys,
    )


def point_in_time_occupancy(fact: DataFrame, provider_history: DataFrame) -> DataFrame:
    """Compute occupancy with the bed count and ownership type as of each month's first day."""
    provider_versions = provider_history.select(
        "ccn", "valid_from", "ownership_type", "certified_beds"
    )
    months = fact.select(*FACT_KEY, "avg_daily_census")
    return as_of_join(
        months, provider_versions, ["ccn"], month_start("year_month"), "valid_from"
    ).selectExpr(
        *FACT_KEY,
        "ownership_type",
        "certified_beds",
        "avg_daily_census",
        f"{OCCUPANCY_RATE} AS occupancy_rate_pct",
    )


def _with_previous_month(fact: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` from the prior calendar month; null if missing."""
    window = "OVER (PARTITION BY ccn, state ORDER BY year_month)"
    month_expr = month_start("year_month")
    is_consecutive = f"add_months(lag({month_expr}) {window}, 1) = {month_expr}"
    previous_expr = f"lag(struct({', '.join(columns)})) {window}"
    return fact.selectExpr(
        "*", f"if({is_consecutive}, {previous_expr}, NULL) AS previous"
    )
