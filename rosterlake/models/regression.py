"""Linear regression of monthly HPRD on occupancy and contractor share."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row

from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.statistics import has_variance
from rosterlake.sources.frames import literal_frame

_VARIABLES = {
    "x": "occupancy_rate_pct",
    "z": "contractor_hour_pct",
    "y": "monthly_hprd",
}
_RESULT_SCHEMA = (
    "row_count BIGINT, intercept DOUBLE, occupancy_coefficient DOUBLE,"
    " contractor_coefficient DOUBLE, r_squared DOUBLE"
)
# Regressors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_hprd(occupancy: DataFrame) -> DataFrame:
    """Fit ordinary least squares on all facility-months with residents and return one summary row.

    The fit is solved in closed form from means and covariances computed in a single pass. If a
    regressor is constant or the two are collinear, there is no unique solution and only the row
    count is populated.
    """
    pairs = combinations_with_replacement(_VARIABLES.items(), 2)
    moments = {
        "rows": "count(*)",
        **{name: f"avg({column})" for name, column in _VARIABLES.items()},
        **{
            f"{name}_varies": has_variance(column)
            for name, column in _VARIABLES.items()
        },
        **{a + b: f"covar_pop({col_a}, {col_b})" for (a, col_a), (b, col_b) in pairs},
    }
    stats = (
        occupancy.filter("avg_daily_census > 0")
        .agg(*aliased_columns(**moments))
        .first()
    )
    return literal_frame(
        occupancy.sparkSession,
        [(stats.rows, *_solve_least_squares(stats))],
        _RESULT_SCHEMA,
    )


def _solve_least_squares(stats: Row) -> tuple[float | None, ...]:
    if not (stats.x_varies and stats.z_varies):
        return (None,) * 4
    determinant = stats.xx * stats.zz - stats.xz * stats.xz
    if determinant <= _COLLINEARITY_TOLERANCE * stats.xx * stats.zz:
        return (None,) * 4
    occupancy_coef = (stats.xy * stats.zz - stats.zy * stats.xz) / determinant
    contractor_coef = (stats.zy * stats.xx - stats.xy * stats.xz) / determinant
    intercept = stats.y - occupancy_coef * stats.x - contractor_coef * stats.z
    explained_variance = occupancy_coef * stats.xy + contractor_coef * stats.zy
    return (
        intercept,
        occupancy_coef,
        contractor_coef,
        explained_variance / stats.yy if stats.y_varies else None,
    )
