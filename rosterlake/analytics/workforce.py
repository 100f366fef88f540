"""Nurse hour breakdowns by quarter, ownership type, role and day of the week."""

from pyspark.sql import DataFrame

from rosterlake.analytics import measures
from rosterlake.functions import exact
from rosterlake.functions.dates import year_month, year_quarter
from rosterlake.functions.sql import aliased_columns
from rosterlake.sources.feeds import HOURS, ROLES

_QUARTER_START = "trunc(workdate, 'quarter')"


def quarterly_rollup(staffing: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute weighted staffing ratios by quarter, state and ownership type, with subtotals.

    ``grouping_level`` is the number of grouping columns. It distinguishes subtotals from null keys.
    """
    quarterly_totals = staffing.groupBy(
        "ccn", *aliased_columns(start=_QUARTER_START)
    ).agg(*aliased_columns(**measures.staffing_sum_exprs()))
    with_providers = quarterly_totals.selectExpr(
        "*", f"{year_quarter('start')} AS year_quarter"
    ).join(providers.select("ccn", "state", "ownership_type"), "ccn")
    rollup_columns = ("year_quarter", "state", "ownership_type")
    rollup_totals = with_providers.rollup(*rollup_columns).agg(
        *aliased_columns(
            grouping_level=f"{len(rollup_columns)} - bit_count(grouping_id())",
            facility_count="count(DISTINCT ccn)",
            **{name: exact.total(name) for name in measures.DAILY_SOURCES},
        )
    )
    return rollup_totals.selectExpr(
        "grouping_level",
        *rollup_columns,
        "facility_count",
        "residents AS resident_days",
        "hours AS total_nurse_hours",
        f"{measures.hprd()} AS hprd",
        f"{measures.contractor_pct()} AS contractor_hour_pct",
    )


def hours_by_role(staffing: DataFrame) -> DataFrame:
    """Compute hours, percentage shares and HPRD per state, month and nursing role."""
    monthly_totals = staffing.groupBy(
        "state", *aliased_columns(month="trunc(workdate, 'month')")
    ).agg(
        *aliased_columns(
            **measures.staffing_sum_exprs(),
            **{name: exact.total(name) for name in HOURS},
        )
    )
    stack_args = ", ".join(
        f"'{r.upper()}', hrs_{r}, hrs_{r}_emp, hrs_{r}_ctr" for r in ROLES
    )
    role_columns = ("nurse_role", "role_hours", "employee_hours", "contract_hours")
    unpivot_expr = f"stack({len(ROLES)}, {stack_args}) AS ({', '.join(role_columns)})"
    return monthly_totals.selectExpr(
        "state", "month", "hours", "residents", unpivot_expr
    ).selectExpr(
        "state",
        f"{year_month('month')} AS year_month",
        *role_columns,
        f"{exact.percent('role_hours', 'hours')} AS role_share_pct",
        f"{exact.percent('contract_hours', 'role_hours')} AS contractor_hour_pct",
        f"{exact.ratio('role_hours', 'residents')} AS role_hprd",
    )


def weekend_gap(staffing: DataFrame) -> DataFrame:
    """Compare weekend and weekday HPRD for each facility and quarter."""
    day_filters = {
        "weekday": "weekday(workdate) < 5",
        "weekend": "weekday(workdate) >= 5",
    }

    def hprd_expr(condition: str) -> str:
        hours, residents = (
            exact.total(f"if({condition}, {name}, 0d)")
            for name in ("total_nurse_hours", "mdscensus")
        )
        return exact.ratio(hours, residents, otherwise="NULL")

    agg_exprs = {
        f"{day_type}_days": f"count_if({condition})"
        for day_type, condition in day_filters.items()
    }
    agg_exprs |= {
        f"{day_type}_hprd": hprd_expr(condition)
        for day_type, condition in day_filters.items()
    }
    quarterly_metrics = staffing.groupBy(
        "ccn", *aliased_columns(start=_QUARTER_START)
    ).agg(*aliased_columns(**agg_exprs))
    return quarterly_metrics.selectExpr(
        "ccn",
        f"{year_quarter('start')} AS year_quarter",
        *agg_exprs,
        f"{exact.ratio('weekend_hprd', 'weekday_hprd', otherwise='NULL')} AS weekend_ratio",
    )
