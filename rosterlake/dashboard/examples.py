"""Example dashboard queries, filtered to a state and facilities from the sample data."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dashboard import queries
from rosterlake.dashboard.comparison import compute_selection_metrics
from rosterlake.dashboard.frames import Selection
from rosterlake.plans.layers import Layers

STATE = "QV"
FACILITY = "O'VARREL GLEN CARE CENTER"
CCN = "047310"


def dash_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility picker options for the example state."""
    return queries.dash_providers(spark, data_dir, STATE)


def dash_main_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility months for the example state and facility name."""
    return queries.dash_main_filtered(spark, data_dir, STATE, FACILITY)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each dashboard DataFrame for the example state."""
    return queries.dashboard_refresh(spark, data_dir, STATE)


def dash_selection_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for one example of each type of sidebar selection."""
    layers = Layers(spark, data_dir)
    selections = {
        "state": Selection(state=STATE),
        "facility": Selection(facility=FACILITY),
        "state_facility": Selection(STATE, FACILITY),
        "ccn": Selection(ccn=CCN),
    }
    return compute_selection_metrics(layers.fact, layers.providers, selections)
