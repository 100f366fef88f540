"""Fixed-effects model that separates census seasonality from changes in which facilities report.

Each facility's mean monthly census is modeled as a facility effect plus a month effect. Subtracting
the facility's mean from each observation eliminates the facility effects, which leaves one linear
equation per month.
"""

import numpy as np
from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.scratch import materialize

_TOLERANCE = 1e-13


def estimate_seasonal_effects(staffing: DataFrame) -> DataFrame:
    """Return the mean census per month, both raw and adjusted for which facilities reported."""
    observations = staffing.groupBy(
        "ccn", *aliased_columns(month=year_month("workdate"))
    ).agg(*aliased_columns(census=exact.mean("mdscensus")))
    # Facilities that report in the same months share coefficients, so aggregate them into cohorts.
    facility_window = "OVER (PARTITION BY ccn)"
    cohorts = materialize(
        observations.selectExpr(
            "month",
            "census",
            f"census - avg(census) {facility_window} AS deviation",
            f"sort_array(collect_list(month) {facility_window}) AS months",
        )
        .groupBy("months", "month")
        .agg(
            *aliased_columns(
                facilities="count(*)", census="sum(census)", deviation="sum(deviation)"
            )
        )
    )
    sum_exprs = aliased_columns(
        **{name: f"sum({name})" for name in ("facilities", "census", "deviation")}
    )
    monthly_totals = sorted(cohorts.groupBy("month").agg(*sum_exprs).collect())
    counts, census, deviations = (
        np.array([row[i] for row in monthly_totals]) for i in (1, 2, 3)
    )
    # In the minimum-norm solution, effects sum to zero within each set of months connected by
    # shared facilities.
    coefficients = _build_coefficient_matrix(
        cohorts, [row.month for row in monthly_totals]
    )
    effects = np.linalg.lstsq(coefficients, deviations, rcond=_TOLERANCE)[0]
    overall_mean = census.sum() / max(counts.sum(), 1)
    return literal_frame(
        staffing.sparkSession,
        [
            (
                row.month,
                row.facilities,
                row.census / row.facilities,
                overall_mean + effect,
            )
            for row, effect in zip(monthly_totals, effects)
        ],
        "year_month STRING, facility_count BIGINT, raw_avg_census DOUBLE,"
        " adjusted_avg_census DOUBLE",
    )


def _build_coefficient_matrix(cohorts: DataFrame, months: list[str]) -> np.ndarray:
    """Build the matrix that maps month effects to each month's summed deviations.

    Its size depends only on the number of months, so it is safe to collect.
    """
    month_pairs = (
        cohorts.selectExpr(
            "month", "explode(months) AS other", "facilities / size(months) AS link"
        )
        .filter("month <> other")
        .groupBy("month", "other")
        .sum("link")
    )
    month_index = {month: i for i, month in enumerate(months)}
    weights = np.zeros((len(months), len(months)))
    for month, other_month, weight in month_pairs.collect():
        weights[month_index[month], month_index[other_month]] = weight
    return np.diag(weights.sum(axis=1)) - weights
