"""Report entry points that read from a lake root or a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.analytics import (
    estimates,
    events,
    facilities,
    geography,
    inspections,
    monthly,
    standards,
    timelines,
    workforce,
)
from rosterlake.dashboard.frames import facility_months, occupancy
from rosterlake.plans.layers import Layers
from rosterlake.sources.feeds import STAFFING


def weighted_staffing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up census-weighted HPRD and contractor share by quarter, state and ownership type."""
    layers = Layers(spark, data_dir)
    return workforce.quarterly_rollup(layers.hours, layers.providers)


def role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee and contractor hours by nursing role, state and month."""
    return workforce.hours_by_role(Layers(spark, data_dir).staffing)


def weekend_staffing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's weekend and weekday HPRD per quarter."""
    return workforce.weekend_gap(Layers(spark, data_dir).hours)


def rolling_hprd(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compute each facility's rolling HPRD and contractor share over the trailing ``days``."""
    return timelines.trailing_ratios(Layers(spark, data_dir).hours, days)


def low_staffing_streaks(
    spark: SparkSession, data_dir: str, target_hprd: float = 3.0, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a facility stayed below an HPRD target."""
    return timelines.find_low_hprd_streaks(
        Layers(spark, data_dir).staffing, target_hprd, min_days
    )


def minimum_staffing_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's quarterly shortfall in hours against federal staffing minimums."""
    return standards.compute_staffing_shortfall(Layers(spark, data_dir).hours)


def census_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily census per state, with day-over-day gains and losses."""
    return timelines.daily_census(Layers(spark, data_dir).census)


def length_of_stay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average length of stay per month from daily census changes."""
    return timelines.length_of_stay(Layers(spark, data_dir).census)


def facility_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's month-over-month change in census, HPRD and contractor share."""
    return monthly.month_over_month(Layers(spark, data_dir).fact)


def contractor_reliance_transitions(
    spark: SparkSession, data_dir: str, heavy_pct: float = 10.0
) -> DataFrame:
    """Compute monthly transition rates between contractor reliance levels."""
    return monthly.reliance_transitions(Layers(spark, data_dir).fact, heavy_pct)


def state_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each facility's monthly HPRD within its state."""
    return monthly.rank_in_state(Layers(spark, data_dir).fact)


def occupancy_contract_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare HPRD across occupancy bands, with and without contractor hours."""
    layers = Layers(spark, data_dir)
    return monthly.hprd_by_occupancy_band(
        occupancy(facility_months(layers.fact, layers.providers))
    )


def occupancy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly occupancy with point-in-time bed counts and ownership types."""
    layers = Layers(spark, data_dir)
    return monthly.point_in_time_occupancy(layers.fact, layers.provider_history)


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with its provider attributes, staffing and citation summary."""
    layers = Layers(spark, data_dir)
    return facilities.scorecard(layers.hours, layers.providers, layers.citations)


def citations_by_staffing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facility citation rates across HPRD bands."""
    layers = Layers(spark, data_dir)
    return facilities.citations_by_hprd_band(
        layers.hours, layers.providers, layers.citations
    )


def turnover_staffing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate staff turnover with HPRD and contractor share, per ownership type."""
    layers = Layers(spark, data_dir)
    return facilities.turnover_correlations(layers.hours, layers.providers)


def ownership_change_effect(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compare a facility's staffing before and after each change in ownership type."""
    layers = Layers(spark, data_dir)
    return events.staffing_across_owner_changes(
        layers.staffing, layers.provider_history, days
    )


def staffing_before_survey(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return each inspection's citation counts with staffing metrics for the preceding ``days``."""
    layers = Layers(spark, data_dir)
    return events.staffing_before_surveys(layers.staffing, layers.citations, days)


def staffing_around_inspections(
    spark: SparkSession, data_dir: str, weeks: int = 4
) -> DataFrame:
    """Aggregate weekly staffing around standard surveys, to show whether it increases for them."""
    layers = Layers(spark, data_dir)
    return events.staffing_by_survey_week(layers.staffing, layers.citations, weeks)


def inspection_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate facilities from one to five stars by ranking citation scores within each state."""
    layers = Layers(spark, data_dir)
    return standards.inspection_stars(layers.citations, layers.providers)


def citation_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations by quarter and deficiency category."""
    return inspections.category_trend(Layers(spark, data_dir).citations)


def top_deficiencies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most cited deficiencies in each state."""
    layers = Layers(spark, data_dir)
    return inspections.top_deficiencies(layers.citations, layers.providers)


def repeat_deficiencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deficiencies for which a facility was cited again in a later inspection."""
    return inspections.repeated_deficiencies(Layers(spark, data_dir).citations)


def nearby_peer_benchmark(
    spark: SparkSession, data_dir: str, radius_km: float = 25
) -> DataFrame:
    """Compare each facility's HPRD and contractor share with those of nearby facilities."""
    layers = Layers(spark, data_dir)
    return geography.peer_benchmark(layers.staffing, layers.providers, radius_km)


def labor_market_areas(
    spark: SparkSession, data_dir: str, radius_km: float = 3
) -> DataFrame:
    """Cluster facilities into labor market areas by transitively linking nearby pairs."""
    return geography.market_areas(Layers(spark, data_dir).providers, radius_km)


def approx_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facilities and facility days per state and month, before deduplication."""
    return estimates.estimate_facility_counts(Layers(spark, data_dir).bronze(STAFFING))


def approx_hprd_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily HPRD quantiles per state and month."""
    return estimates.estimate_hprd_quantiles(Layers(spark, data_dir).staffing)


def approx_heavy_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: facilities that account for a large share of staffing feed rows."""
    return estimates.find_frequent_submitters(Layers(spark, data_dir).bronze(STAFFING))
