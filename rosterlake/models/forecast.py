"""Daily nurse hours forecasts per facility."""

from datetime import date

from pyspark.sql import DataFrame

from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.statistics import clamp_to_finite
from rosterlake.plans.staffing import DAY_KEY

# A facility's staffing level drifts within weeks, while its weekly pattern is stable for months.
_LEVEL_HALF_LIFE_DAYS = 14
_WEEKDAY_HALF_LIFE_DAYS = 90
_ACTIVE_WITHIN_DAYS = 28
# Hours are scaled down before summing to avoid overflow. A power of two preserves precision.
_SCALE_FACTOR = "pow(2, 64)"


def forecast_hours(staffing: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast nurse hours for ``days`` days from ``start``, with actual hours where reported.

    The forecast is the facility's baseline for that weekday, scaled by the ratio of its recent hours
    to their baseline. Both are exponentially weighted means, computed from simple sums over all
    history before ``start``. Facilities with no reports in the preceding four weeks are excluded.
    """
    first_day = f"DATE '{start}'"
    last_day = f"date_add({first_day}, {days - 1})"
    age_days = f"if(workdate < {first_day}, datediff({first_day}, workdate), NULL)"
    observations = staffing.filter(f"workdate <= {last_day}").selectExpr(
        "ccn",
        "weekday(workdate) AS weekday",
        f"{clamp_to_finite('total_nurse_hours')} / {_SCALE_FACTOR} AS hours",
        f"{age_days} AS age",
        f"if(workdate >= {first_day}, struct(workdate, total_nurse_hours), NULL) AS actual",
    )
    # Days in the forecast horizon have a null age, so they get no weight and only supply actuals.
    level_weight = f"pow(0.5, age / {_LEVEL_HALF_LIFE_DAYS})"
    weekday_weight = f"pow(0.5, age / {_WEEKDAY_HALF_LIFE_DAYS})"
    weekday_stats = observations.groupBy("ccn", "weekday").agg(
        *aliased_columns(
            usual=f"try_divide(sum({weekday_weight} * hours), sum({weekday_weight}))",
            recent_hours=f"sum({level_weight} * hours)",
            recent_weight=f"sum({level_weight})",
            age="min(age)",
            actuals="collect_list(actual)",
        )
    )
    facility_stats = weekday_stats.groupBy("ccn").agg(
        *aliased_columns(
            rota="map_from_entries(collect_list(struct(weekday, usual)))",
            scale="try_divide(sum(recent_hours), sum(recent_weight * usual))",
            level="try_divide(sum(recent_hours), sum(recent_weight))",
            age="min(age)",
            actuals="map_from_entries(flatten(collect_list(actuals)))",
        )
    )
    forecast_expr = clamp_to_finite(
        f"({_SCALE_FACTOR} * coalesce(scale * rota[weekday(workdate)], level))"
    )
    return (
        facility_stats.filter(f"age <= {_ACTIVE_WITHIN_DAYS}")
        .selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS workdate")
        .selectExpr(
            *DAY_KEY,
            f"round(greatest({forecast_expr}, 0d), 2) AS predicted_hours",
            "actuals[workdate] AS actual_hours",
        )
    )
