"""Metric comparison across multiple sidebar selections, in one pass over the fact table."""

import logging
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.dashboard import frames
from rosterlake.dashboard.frames import Selection
from rosterlake.operators.multiset import union_all
from rosterlake.sources.scratch import materialize

_ROW_LABEL_COLUMNS = ("year_month", *frames.RANKED_FACILITY)

log = logging.getLogger(__name__)


def compute_selection_metrics(
    fact: DataFrame,
    providers: DataFrame,
    selections: Mapping[str, Selection],
    top_n: int = 10,
) -> DataFrame:
    """Compute the KPI, trend, hours and ranking metrics for each named selection, in long format.

    A selection with no matches produces no rows and logs a warning.
    """
    provider_details = providers.select("ccn", "provider_name", "ownership_type")
    conditions = {
        name: selection.in_state & selection.is_facility
        for name, selection in selections.items()
    }
    matching_selections = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    facility_months = materialize(
        fact.join(provider_details, "ccn")
        .filter(reduce(operator.or_, conditions.values()))
        .withColumn("selection", F.explode(matching_selections))
    )
    matched_names = {
        name for (name,) in facility_months.select("selection").distinct().collect()
    }
    for name in selections.keys() - matched_names:
        log.warning("Nothing matches %s", selections[name])

    group_keys = ["selection"]
    ranking = _with_row_position(
        frames.contractor_means(facility_months, group_keys), frames.RANKING
    )
    frames_by_name = {
        "dash_kpis": _with_row_position(
            frames.compute_kpis(facility_months, group_keys), "selection"
        ),
        "dash_trend_hprd": _with_row_position(
            frames.hprd_trend(facility_months, group_keys), "year_month"
        ),
        "dash_hours_by_month": _with_row_position(
            frames.hours_by_month(facility_months, group_keys), "year_month"
        ),
        "dash_rank_contractor": ranking.filter(F.col("row_position") <= top_n),
    }
    return union_all(_unpivot_metrics(*item) for item in frames_by_name.items()).select(
        "selection",
        "frame_name",
        "row_position",
        "measure",
        *_ROW_LABEL_COLUMNS,
        "measure_value",
    )


def _with_row_position(df: DataFrame, order: str) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY selection ORDER BY {order})"
    return df.selectExpr("*", f"{row_number_expr} AS row_position")


def _unpivot_metrics(frame_name: str, df: DataFrame) -> DataFrame:
    id_columns = [
        "selection",
        "row_position",
        *(column for column in _ROW_LABEL_COLUMNS if column in df.columns),
    ]
    measure_columns = [column for column, dtype in df.dtypes if dtype == "double"]
    unpivoted = df.unpivot(id_columns, measure_columns, "measure", "measure_value")
    return unpivoted.withColumn("frame_name", F.lit(frame_name))
