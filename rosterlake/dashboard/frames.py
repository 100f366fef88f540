"""DataFrame transformations for the dashboard's filters, KPIs and charts.

The dimension grows with the number of facilities, so it is broadcast only when its measured size
allows. Sorts use a unique key as the final tiebreaker, which makes the order deterministic and
lets a skewed month or state be split across several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions import exact
from rosterlake.functions.numbers import label
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import prefilter_by_join_keys
from rosterlake.sources.lake import MONTHLY_METRICS

ALL_STATES = "All"
ALL_FACILITIES = "All Facilities"

RANKED_FACILITY = ("provider_name", "state", "ownership_type")
RANKING = f"contractor_hour_pct DESC, {', '.join(RANKED_FACILITY)}"

OCCUPANCY_RATE = exact.rounded_ratio(
    "avg_daily_census", "certified_beds", times=100, otherwise="NULL"
)

_SERVING_COLUMNS = (
    "ccn",
    "provider_name",
    "state",
    "city",
    "ownership_type",
    "certified_beds",
    "year_month",
    *MONTHLY_METRICS,
)
# Maps each KPI name to the fact column it averages.
_KPI_MEANS = {
    "avg_census": "avg_daily_census",
    "avg_hprd": "monthly_hprd",
    "avg_contractor_pct": "contractor_hour_pct",
}
_WEIGHTED_HPRD = exact.ratio(
    exact.total("unrounded_nurse_hours"), exact.total("resident_days")
)
_WEIGHTED_CONTRACTOR_PCT = exact.percent(
    exact.total("total_contract_hours"), exact.total("total_nurse_hours")
)


@dataclass(frozen=True)
class Selection:
    """Sidebar filter values. They are compared as literals and never parsed as SQL."""

    state: str = ALL_STATES
    facility: str = ALL_FACILITIES
    ccn: str | None = None

    @property
    def names_a_facility(self) -> bool:
        """Whether a facility name or CCN is selected."""
        return self.facility != ALL_FACILITIES or self.ccn is not None

    @property
    def in_state(self) -> Column:
        """Filter predicate on ``state``."""
        return F.lit(True) if self.state == ALL_STATES else F.col("state") == self.state

    @property
    def is_facility(self) -> Column:
        """Filter predicate on ``provider_name``, which is not unique, and ``ccn``."""
        condition = F.lit(True) if self.ccn is None else F.col("ccn") == self.ccn
        if self.facility == ALL_FACILITIES:
            return condition
        return condition & (F.col("provider_name") == self.facility)


DEFAULT_SELECTION = Selection()


def state_choices(dimension: DataFrame) -> DataFrame:
    """Return the distinct states for the state filter."""
    return dimension.select("state").distinct().orderBy(F.asc_nulls_last("state"))


def facility_choices(
    dimension: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the facilities registered in the selected state."""
    facilities = dimension.filter(selection.in_state).select("ccn", "provider_name")
    return facilities.orderBy(F.asc_nulls_last("provider_name"), "ccn")


def facility_months(
    fact: DataFrame, dimension: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Inner join the selected fact rows to the provider dimension, keeping the fact's ``state``.

    The result is the ``monthly_df`` input to the functions below. Those that accept ``group_cols``
    also group their output by those columns.
    """
    providers = dimension.filter(selection.is_facility).selectExpr(
        "ccn", "provider_name", "city", "ownership_type", "certified_beds"
    )
    if selection.names_a_facility:
        fact = prefilter_by_join_keys(fact, providers, "ccn")
    return fact.filter(selection.in_state).join(providers, "ccn")


def serving_rows(
    fact: DataFrame, dimension: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dashboard's detail rows, oldest month first."""
    monthly_df = facility_months(fact, dimension, selection)
    return monthly_df.selectExpr(*_SERVING_COLUMNS).orderBy(
        "year_month", "ccn", "state"
    )


def compute_kpis(monthly_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute total hours and three unweighted means, with labels. Empty input yields no rows."""
    return (
        monthly_df.groupBy(*group_cols)
        .agg(*_kpi_aggregations())
        .filter("row_count > 0")
        .select(
            *group_cols,
            "total_nurse_hours",
            *_KPI_MEANS,
            *aliased_columns(
                hours_label=label("total_nurse_hours", 0, thousands=True),
                census_label=label("avg_census", 1, thousands=True),
                hprd_label=label("avg_hprd", 2),
                contractor_label=f"concat({label('avg_contractor_pct', 1)}, '%')",
            ),
        )
    )


def compute_weighted_kpis(monthly_df: DataFrame) -> DataFrame:
    """Compute KPIs as ratios of sums, alongside unweighted means that small facilities can skew."""
    return monthly_df.agg(
        *aliased_columns(
            resident_days=exact.total("resident_days"),
            avg_hprd=exact.mean("monthly_hprd"),
            weighted_hprd=_WEIGHTED_HPRD,
            avg_contractor_pct=exact.mean("contractor_hour_pct"),
            weighted_contractor_pct=_WEIGHTED_CONTRACTOR_PCT,
        )
    ).filter("resident_days IS NOT NULL")


def compute_kpis_per_selection(monthly_df: DataFrame) -> DataFrame:
    """Compute KPIs for every filter combination that has data, in a single pass."""
    grouping_sets = [["state", "provider_name"], ["state"], ["provider_name"], []]
    level_name = (
        "array('state_facility', 'state', 'facility', 'all')[int(grouping_id())]"
    )
    selectable = (
        "(grouping(state) = 1 OR state IS NOT NULL)"
        " AND (grouping(provider_name) = 1 OR provider_name IS NOT NULL)"
    )
    return (
        monthly_df.groupingSets(grouping_sets, "state", "provider_name")
        .agg(
            *aliased_columns(filter_level=level_name, selectable=selectable),
            *_kpi_aggregations(),
        )
        .filter("selectable")
        .selectExpr("filter_level", "* EXCEPT (filter_level, selectable)")
    )


def hprd_trend(monthly_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute mean HPRD per month, both unweighted and weighted by resident days."""
    trend = monthly_df.groupBy(*group_cols, "year_month").agg(
        *aliased_columns(
            monthly_hprd=exact.mean("monthly_hprd"), weighted_hprd=_WEIGHTED_HPRD
        )
    )
    return trend.orderBy("year_month")


def hours_by_month(monthly_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum monthly hours for each role, along with the subset worked by contractors."""
    columns = (
        "total_rn_hours",
        "total_lpn_hours",
        "total_cna_hours",
        "total_contract_hours",
    )
    totals = aliased_columns(**{name: exact.total(name) for name in columns})
    return (
        monthly_df.groupBy(*group_cols, "year_month").agg(*totals).orderBy("year_month")
    )


def contractor_share_by_owner(monthly_df: DataFrame) -> DataFrame:
    """Compute unweighted and hours-weighted contractor share by month and ownership type."""
    return monthly_df.groupBy("year_month", "ownership_type").agg(
        *aliased_columns(
            row_count="count(*)",
            avg_contractor_pct=exact.mean("contractor_hour_pct"),
            weighted_contractor_pct=_WEIGHTED_CONTRACTOR_PCT,
        )
    )


def contractor_means(
    monthly_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mean contractor share and HPRD per facility, dropping null facility keys."""
    means = aliased_columns(
        **{name: exact.mean(name) for name in ("contractor_hour_pct", "monthly_hprd")}
    )
    return (
        monthly_df.dropna(subset=RANKED_FACILITY)
        .groupBy(*group_cols, *RANKED_FACILITY)
        .agg(*means)
    )


def top_facilities_by_contractor_share(
    monthly_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the rows of :func:`contractor_means` with the highest contractor share."""
    ranked = contractor_means(monthly_df).orderBy(
        F.desc("contractor_hour_pct"), *RANKED_FACILITY
    )
    return ranked.limit(limit)


def with_ranking_labels(ranking: DataFrame) -> DataFrame:
    """Add display labels to the output of :func:`top_facilities_by_contractor_share`."""
    return ranking.selectExpr(
        "*",
        f"concat({label('contractor_hour_pct', 2)}, '%') AS contractor_label",
        f"{label('monthly_hprd', 2)} AS hprd_label",
    )


def occupancy(monthly_df: DataFrame) -> DataFrame:
    """Compute occupancy as a percentage of certified beds, alongside HPRD and contractor share."""
    return monthly_df.filter("certified_beds > 0").selectExpr(
        "ccn",
        "provider_name",
        "state",
        "year_month",
        "avg_daily_census",
        "certified_beds",
        f"{OCCUPANCY_RATE} AS occupancy_rate_pct",
        "monthly_hprd",
        "contractor_hour_pct",
    )


def rank_by_occupancy(monthly_df: DataFrame) -> DataFrame:
    """Sort the output of :func:`occupancy` by descending occupancy rate."""
    return occupancy(monthly_df).orderBy(
        F.desc("occupancy_rate_pct"), "ccn", "year_month", "state"
    )


def top_facilities_by_contract_hours(
    fact: DataFrame, dimension: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the facilities with the most contract hours."""
    facility_cols = ["provider_name", "state", "city", "ownership_type"]
    totals = _aggregate_by_facility(
        fact, dimension, "total_contract_hours", "contractor_hour_pct"
    )
    aggregated = totals.groupBy(facility_cols).agg(
        *aliased_columns(
            total_contract_hours=exact.rounded(exact.total("total_contract_hours")),
            avg_contractor_pct=_rounded_mean("contractor_hour_pct"),
        )
    )
    sort_cols = [F.desc("total_contract_hours"), *map(F.asc_nulls_last, facility_cols)]
    return aggregated.orderBy(sort_cols).limit(limit)


def staffing_by_state_and_owner(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute facility counts and unweighted means by the dimension's state and ownership type."""
    totals = _aggregate_by_facility(fact, dimension, *_KPI_MEANS.values())
    aggregated = totals.groupBy("state", "ownership_type").agg(
        *aliased_columns(
            facility_count="count(*)",
            avg_daily_census=_rounded_mean("avg_daily_census", places=1),
            avg_state_hprd=_rounded_mean("monthly_hprd"),
            avg_contractor_share_pct=_rounded_mean("contractor_hour_pct"),
        )
    )
    return aggregated.orderBy(
        F.asc_nulls_last("state"),
        F.desc("avg_state_hprd"),
        F.asc_nulls_last("ownership_type"),
    )


def _kpi_aggregations() -> list[Column]:
    return aliased_columns(
        row_count="count(*)",
        total_nurse_hours=exact.total("total_nurse_hours"),
        **{name: exact.mean(column) for name, column in _KPI_MEANS.items()},
    )


def _aggregate_by_facility(
    fact: DataFrame, dimension: DataFrame, *columns: str
) -> DataFrame:
    """Pre-aggregate to one row per facility to shrink the join and avoid a distinct count."""
    totals = aliased_columns(
        months="count(*)", **{name: exact.total(name) for name in columns}
    )
    return fact.groupBy("ccn").agg(*totals).join(dimension, "ccn")


def _rounded_mean(sum_col: str, places: int = 2) -> str:
    return exact.rounded_ratio(exact.total(sum_col), "sum(months)", places)
