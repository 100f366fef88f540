"""Daily time series metrics for each facility.

Window functions run on the silver table, which has at most one row per facility and calendar day,
so facilities that submit many duplicate rows do not cause partition skew.
"""

from pyspark.sql import DataFrame

from rosterlake.analytics import measures
from rosterlake.functions import exact
from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns

_FACILITY_WINDOW = "PARTITION BY ccn ORDER BY workdate"
_CENSUS_INCREASES = exact.total("greatest(census_step, 0d)")
_CENSUS_DECREASES = exact.total("greatest(-census_step, 0d)")


def trailing_ratios(staffing: DataFrame, days: int = 28) -> DataFrame:
    """Compute HPRD and contractor share over the calendar ``days`` ending on each reported day."""
    window = f"{_FACILITY_WINDOW} RANGE {days - 1} PRECEDING"
    agg_columns = aliased_columns(
        reported_days=f"count(*) OVER ({window})",
        **measures.staffing_sum_exprs(over=window),
    )
    return staffing.select("ccn", "workdate", *agg_columns).selectExpr(
        "ccn",
        "workdate",
        "reported_days",
        f"{measures.hprd()} AS rolling_hprd",
        f"{measures.contractor_pct()} AS rolling_contractor_pct",
    )


def find_low_hprd_streaks(
    staffing: DataFrame, target_hprd: float = 3.0, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with residents and HPRD below target."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    low_hprd_days = (
        staffing.selectExpr(
            "*", f"{exact.multiply('mdscensus', target_hprd)} AS target_hours"
        )
        .filter("mdscensus > 0 AND total_nurse_hours < target_hours")
        .selectExpr(
            "*", f"{exact.add('target_hours', '-total_nurse_hours')} AS shortfall"
        )
        .selectExpr(
            "*",
            f"unix_date(workdate) - row_number() OVER ({_FACILITY_WINDOW}) AS streak",
        )
    )
    streaks = low_hprd_days.groupBy("ccn", "streak").agg(
        *aliased_columns(
            start_date="min(workdate)",
            end_date="max(workdate)",
            streak_days="int(count(*))",
            shortfall_hours=exact.total("shortfall"),
            streak_hprd=exact.ratio(
                exact.total("total_nurse_hours"), exact.total("mdscensus")
            ),
        )
    )
    return streaks.filter(f"streak_days >= {min_days}").drop("streak")


def daily_census(staffing: DataFrame) -> DataFrame:
    """Aggregate the resident census by state and day, with day-over-day gains and losses."""
    return (
        _with_census_change(staffing)
        .groupBy("state", "workdate")
        .agg(
            *aliased_columns(
                facility_count="count(*)",
                compared_count="count(census_step)",
                total_census=exact.total("mdscensus"),
                census_gains=_CENSUS_INCREASES,
                census_losses=_CENSUS_DECREASES,
            )
        )
    )


def length_of_stay(staffing: DataFrame) -> DataFrame:
    """Estimate monthly average length of stay, overall (``grouping_level`` 0) and by state (1).

    Payroll data has no admission dates, so this uses Little's law: mean stay is resident days
    divided by resident throughput, which is inferred from daily census changes. Same-day admissions
    and discharges cancel out, so their counts are lower bounds and ``avg_stay_days`` is an upper
    bound. Use it to track trends rather than as an absolute value.

    Only consecutive days that both have residents are included, because a census that drops to zero
    indicates a closure or a blank report rather than discharges.
    """
    census_changes = (
        _with_census_change(staffing)
        .filter("mdscensus > 0 AND previous_census > 0")
        .selectExpr("*", "trunc(workdate, 'month') AS month")
    )
    sum_exprs = {
        "resident_days": exact.total("mdscensus"),
        "admissions": _CENSUS_INCREASES,
        "discharges": _CENSUS_DECREASES,
    }
    facility_totals = census_changes.groupBy("ccn", "state", "month").agg(
        *aliased_columns(**sum_exprs)
    )
    monthly_totals = facility_totals.groupingSets(
        [["month"], ["month", "state"]], "month", "state"
    ).agg(
        *aliased_columns(
            grouping_level="1 - grouping(state)",
            facility_count="count(DISTINCT ccn)",
            **{name: exact.total(name) for name in sum_exprs},
        )
    )
    avg_stay_expr = exact.ratio(
        "2 * resident_days", "admissions + discharges", otherwise="NULL"
    )
    window = "OVER (PARTITION BY grouping_level, state ORDER BY month)"
    return monthly_totals.selectExpr(
        "grouping_level",
        "state",
        f"{year_month('month')} AS year_month",
        "facility_count",
        *sum_exprs,
        f"{avg_stay_expr} AS avg_stay_days",
        f"if(add_months(lag(month) {window}, 1) = month, {avg_stay_expr} - lag({avg_stay_expr}) {window}, NULL)"
        " AS stay_change_days",
    ).orderBy("grouping_level", "state", "year_month")


def _with_census_change(staffing: DataFrame) -> DataFrame:
    """Add the previous day's census and the day-over-day change; null if that day is missing."""
    is_consecutive = f"datediff(workdate, lag(workdate) OVER ({_FACILITY_WINDOW})) = 1"
    return staffing.selectExpr(
        "*",
        f"if({is_consecutive}, lag(mdscensus) OVER ({_FACILITY_WINDOW}), NULL) AS previous_census",
    ).selectExpr("*", f"{exact.add('mdscensus', '-previous_census')} AS census_step")
