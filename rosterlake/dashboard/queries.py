"""Dashboard queries over a lake root or a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dashboard import frames
from rosterlake.dashboard.comparison import compute_selection_metrics
from rosterlake.dashboard.frames import (
    ALL_FACILITIES,
    ALL_STATES,
    DEFAULT_SELECTION,
    Selection,
)
from rosterlake.dashboard.refresh import refresh_dashboard, serve_selection
from rosterlake.plans.layers import Layers
from rosterlake.session import run_concurrently
from rosterlake.sources import catalog, scratch
from rosterlake.sources.lake import Lake


def dash_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the state filter."""
    return frames.state_choices(Layers(spark, data_dir).providers)


def dash_providers(
    spark: SparkSession, data_dir: str, state: str = ALL_STATES
) -> DataFrame:
    """Return the facility filter options for a state."""
    return frames.facility_choices(Layers(spark, data_dir).providers, Selection(state))


def dash_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facility-month rows that match a provider, with provider attributes."""
    layers = Layers(spark, data_dir)
    return frames.serving_rows(layers.fact, layers.providers)


def dash_main_filtered(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Return facility-month rows filtered by state and facility."""
    layers = Layers(spark, data_dir)
    return serve_selection(
        layers.fact, layers.providers, Selection(state, facility, ccn)
    )


def dash_kpis(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Return the four KPIs and their display labels."""
    monthly_df = _months(spark, data_dir, Selection(state, facility, ccn))
    return frames.compute_kpis(monthly_df)


def dash_kpis_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resident-weighted HPRD, hours-weighted contractor share and their unweighted means."""
    return frames.compute_weighted_kpis(_months(spark, data_dir))


def dash_kpis_every_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every combination of sidebar filters."""
    return frames.compute_kpis_per_selection(_months(spark, data_dir))


def dash_trend_hprd(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Return HPRD by month, both unweighted and weighted by resident days."""
    monthly_df = _months(spark, data_dir, Selection(state, facility, ccn))
    return frames.hprd_trend(monthly_df)


def dash_hours_by_month(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Return RN, LPN, CNA and contract hours by month."""
    monthly_df = _months(spark, data_dir, Selection(state, facility, ccn))
    return frames.hours_by_month(monthly_df)


def dash_contract_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contractor share by month and ownership type."""
    return frames.contractor_share_by_owner(_months(spark, data_dir))


def dash_rank_contractor(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Return the ten facilities with the highest mean contractor share."""
    monthly_df = _months(spark, data_dir, Selection(state, facility, ccn))
    return frames.top_facilities_by_contractor_share(monthly_df)


def dash_rank_contractor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contractor ranking with display labels."""
    return frames.with_ranking_labels(dash_rank_contractor(spark, data_dir))


def dash_selection_figures(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Return a selection's KPI, trend, hours and ranking metrics, one per row."""
    layers = Layers(spark, data_dir)
    selection = Selection(state, facility, ccn)
    return compute_selection_metrics(
        layers.fact, layers.providers, {"selected": selection}
    )


def dash_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and staffing metrics per facility-month, highest occupancy first."""
    return frames.rank_by_occupancy(_months(spark, data_dir))


def dash_top_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten facilities with the most contract hours."""
    layers = Layers(spark, data_dir)
    return frames.top_facilities_by_contract_hours(layers.fact, layers.providers)


def dash_state_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility counts and average staffing by state and ownership type."""
    layers = Layers(spark, data_dir)
    return frames.staffing_by_state_and_owner(layers.fact, layers.providers)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    state: str = ALL_STATES,
    facility: str = ALL_FACILITIES,
    ccn: str | None = None,
) -> DataFrame:
    """Publish gold tables to a temporary lake, refresh the dashboard and return row counts."""
    lake = Lake.temporary(spark)
    layers = Layers(spark, data_dir)
    run_concurrently(
        spark,
        lambda: catalog.publish(lake.fact, layers.fact),
        lambda: catalog.publish(lake.dimension, layers.providers),
    )
    selection = Selection(state, facility, ccn)
    return refresh_dashboard(
        spark, lake, scratch.create_scratch_folder(spark), selection
    )


def _months(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    layers = Layers(spark, data_dir)
    return frames.facility_months(layers.fact, layers.providers, selection)
