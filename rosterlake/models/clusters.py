"""Peer groups of facilities with similar staffing."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.statistics import clamp_to_finite, has_variance
from rosterlake.sources.scratch import materialize

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 8


def assign_peer_groups(
    profiles: DataFrame, figures: Sequence[str], groups: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardized ``figures``, one row per ``ccn``.

    Groups are numbered by their mean of the first figure. The seeding of k-means depends on how
    rows lie in partitions, so they are first dealt out by key; the same input then gives the same
    groups, in any order and on a cluster of any size.
    """
    profiles = materialize(profiles)
    # As shares of the largest, figures of any size can be squared without overflow.
    largest = profiles.selectExpr(
        *(f"max(abs({clamp_to_finite(name)}))" for name in figures)
    ).first()
    values = {
        name: f"({clamp_to_finite(name)} / {size or 1}d)"
        for name, size in zip(figures, largest)
    }
    moments = {
        name: f"struct(avg({value}), stddev_pop({value}), {has_variance(value)})"
        for name, value in values.items()
    }
    rows, *spreads = profiles.agg(*aliased_columns(rows="count(*)", **moments)).first()
    scaled = [
        f"({value} - {mean}d) / {deviation}d"
        for value, (mean, deviation, is_varied) in zip(values.values(), spreads)
        if is_varied
    ]
    if not scaled:
        return profiles.selectExpr("*", "0 AS cluster_id")

    features = array_to_vector(F.expr(f"array({', '.join(scaled)})"))
    points = profiles.withColumn("features", features)
    tasks = max(math.ceil(rows / _ROWS_PER_TASK), _MIN_TASKS)
    dealt = points.repartition(tasks, "ccn").sortWithinPartitions("ccn")
    model = KMeans(k=groups, seed=seed, initSteps=groups, maxIter=100, tol=1e-3).fit(
        dealt
    )

    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = ", ".join(str(sorted(centres).index(centre)) for centre in centres)
    return model.transform(points).selectExpr(
        *profiles.columns, f"array({numbers})[prediction] AS cluster_id"
    )
