"""Geospatial analysis of nearby facilities that share a nursing labor market."""

from pyspark.sql import DataFrame

from rosterlake.analytics.facilities import staffed_providers
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import salted_left_join
from rosterlake.operators.proximity import (
    cluster_by_distance,
    add_neighbour_sums,
    filter_valid_coordinates,
)
from rosterlake.sources.scratch import materialize


def peer_benchmark(
    staffing: DataFrame, providers: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Compare each facility's HPRD and contractor share with the mean of others in the radius."""
    metric_columns = ("hprd", "contractor_hour_pct")
    geocoded_providers = staffed_providers(
        staffing, filter_valid_coordinates(providers)
    )
    points = geocoded_providers.select("ccn", "latitude", "longitude", *metric_columns)
    return add_neighbour_sums(points, radius_km, metric_columns).selectExpr(
        "ccn",
        *metric_columns,
        "neighbours AS peer_count",
        "try_divide(neighbour_hprd, neighbours) AS peer_hprd",
        "try_divide(neighbour_contractor_hour_pct, neighbours) AS peer_contractor_pct",
    )


def market_areas(providers: DataFrame, radius_km: float = 3) -> DataFrame:
    """Cluster facilities into market areas: connected components of pairs within ``radius_km``.

    ``area_id`` is the smallest CCN in the area.
    """
    points = filter_valid_coordinates(providers).select(
        "ccn", "latitude", "longitude", "certified_beds"
    )
    members = materialize(
        cluster_by_distance(points, radius_km).drop("latitude", "longitude")
    )
    areas = members.groupBy("chain").agg(
        *aliased_columns(
            area_id="min(ccn)",
            area_facilities="count(*)",
            area_beds="sum(greatest(certified_beds, 0))",
        )
    )
    return salted_left_join(members, areas, "chain", spread_by="ccn").drop(
        "chain", "certified_beds"
    )
