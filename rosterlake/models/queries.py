"""Entry points that run the models on a lake root or a directory of bronze tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.analytics.events import staffing_before_surveys
from rosterlake.analytics.facilities import PROFILE, staffed_providers
from rosterlake.dashboard.frames import facility_months, occupancy
from rosterlake.models.clusters import assign_peer_groups
from rosterlake.models.forecast import forecast_hours
from rosterlake.models.regression import fit_hprd
from rosterlake.models.risk import predict_citation_risk
from rosterlake.models.seasons import estimate_seasonal_effects
from rosterlake.plans.layers import Layers


def census_season_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean census per month, both raw and adjusted for which facilities reported."""
    return estimate_seasonal_effects(Layers(spark, data_dir).census)


def hprd_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of monthly HPRD on occupancy and contractor share."""
    layers = Layers(spark, data_dir)
    return fit_hprd(occupancy(facility_months(layers.fact, layers.providers)))


def serious_citation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict serious citation risk for inspections from ``cutoff`` on, training on earlier ones."""
    layers = Layers(spark, data_dir)
    return predict_citation_risk(
        staffing_before_surveys(layers.staffing, layers.citations), cutoff
    )


def staffing_profile_clusters(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster facilities into peer groups by size, HPRD, RN share and contractor share."""
    layers = Layers(spark, data_dir)
    profiles = staffed_providers(layers.staffing, layers.providers).select(
        "ccn", *PROFILE
    )
    return assign_peer_groups(profiles, PROFILE, groups)


def nurse_hours_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 9, 3)
) -> DataFrame:
    """Return each facility's forecast and actual hours for the four weeks from ``start``."""
    return forecast_hours(Layers(spark, data_dir).staffing, start)
