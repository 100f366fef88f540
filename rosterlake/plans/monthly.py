"""The monthly staffing fact table of the star schema."""

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns
from rosterlake.sources.feeds import ROLES
from rosterlake.sources.lake import MONTHLY_METRICS

FACT_KEY = ("ccn", "state", "year_month")
FACT_COLUMNS = (*FACT_KEY, *MONTHLY_METRICS)

# Maps each hours column in the fact table to the daily column it sums.
_HOURS = {
    "total_nurse_hours": "total_nurse_hours",
    **{f"total_{role}_hours": f"hrs_{role}" for role in ROLES},
    "total_contract_hours": "total_contract_hours",
}


def build_monthly_fact(staffing_df: DataFrame) -> DataFrame:
    """Aggregate daily staffing to one row per facility, state and month.

    HPRD and the contractor percentage are ratios of the unrounded sums, so days are weighted by
    census and hours respectively. Metrics use exact decimal arithmetic, rounded to two places.
    """
    totals_df = staffing_df.groupBy(
        "ccn", "state", *aliased_columns(month="trunc(workdate, 'month')")
    ).agg(
        *aliased_columns(
            days="count(*)",
            residents=exact.total("mdscensus"),
            **{name: exact.total(daily_col) for name, daily_col in _HOURS.items()},
        )
    )
    return totals_df.select(
        "ccn",
        "state",
        *aliased_columns(
            year_month=year_month("month"),
            avg_daily_census=exact.rounded_ratio("residents", "days"),
            **{name: exact.rounded(name) for name in _HOURS},
            monthly_hprd=exact.rounded_ratio("total_nurse_hours", "residents"),
            contractor_hour_pct=exact.rounded_ratio(
                "total_contract_hours", "total_nurse_hours", times=100
            ),
            resident_days="residents",
            unrounded_nurse_hours="total_nurse_hours",
        ),
    )
