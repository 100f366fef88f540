"""Materialize dashboard datasets for a sidebar selection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dashboard import frames
from rosterlake.dashboard.frames import DEFAULT_SELECTION, Selection
from rosterlake.session import map_concurrently
from rosterlake.sources import files
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.lake import Lake
from rosterlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def serve_selection(
    fact: DataFrame, dimension: DataFrame, selection: Selection
) -> DataFrame:
    """Materialize the selection's detail rows and log a warning if there are none."""
    detail_df = materialize(frames.serving_rows(fact, dimension, selection))
    _warn_if_empty(detail_df, selection)
    return detail_df


def refresh_dashboard(
    spark: SparkSession,
    lake: Lake,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write each dashboard dataset to ``output_dir/<name>`` and return the row counts.

    Reads from the registered gold tables. The three executive views cover all facilities
    regardless of the selection. If the selection matches no rows, only the filter options are
    populated; the other datasets are written empty so that stale results are not displayed.
    """
    fact = spark.table(lake.fact.catalog_name)
    dimension = spark.table(lake.dimension.catalog_name)
    selected_df = frames.facility_months(fact, dimension, selection)
    filter_options = {
        "dash_states": frames.state_choices(dimension),
        "dash_providers": frames.facility_choices(dimension, selection),
    }
    views = {
        "dash_main": frames.serving_rows(fact, dimension, selection),
        "dash_kpis": frames.compute_kpis(selected_df),
        "dash_trend_hprd": frames.hprd_trend(selected_df),
        "dash_hours_by_month": frames.hours_by_month(selected_df),
        "dash_rank_contractor": frames.top_facilities_by_contractor_share(selected_df),
        "dash_occupancy": frames.rank_by_occupancy(
            frames.facility_months(fact, dimension)
        ),
        "dash_top_contract": frames.top_facilities_by_contract_hours(fact, dimension),
        "dash_state_ownership": frames.staffing_by_state_and_owner(fact, dimension),
    }
    if _warn_if_empty(selected_df, selection):
        views = {name: view.filter("false") for name, view in views.items()}
    outputs = filter_options | views

    def write_output(name: str) -> tuple[str, int]:
        path = files.join(output_dir, name)
        outputs[name].write.parquet(path, mode="overwrite")
        return name, spark.read.schema(outputs[name].schema).parquet(path).count()

    row_counts = map_concurrently(spark, write_output, outputs)
    return literal_frame(spark, row_counts, "frame_name STRING, row_count BIGINT")


def _warn_if_empty(df: DataFrame, selection: Selection) -> bool:
    is_empty = df.isEmpty()
    if is_empty:
        log.warning("Nothing matches %s", selection)
    return is_empty
