"""Staffing in the days around an event, such as an inspection or an ownership change."""

from pyspark.sql import DataFrame

from rosterlake.analytics import measures
from rosterlake.functions import exact
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import broadcast_if_small, hint_shuffle_join
from rosterlake.plans.citations import IS_SERIOUS, IS_STANDARD
from rosterlake.plans.staffing import DAY_KEY
from rosterlake.sources.scratch import materialize


def staffing_before_surveys(
    staffing: DataFrame, citations: DataFrame, days: int = 30
) -> DataFrame:
    """Return each inspection's citation counts with staffing metrics for the preceding ``days``."""
    surveys = (
        citations.filter("survey_date IS NOT NULL")
        .groupBy("ccn", "survey_date")
        .agg(
            *aliased_columns(
                citation_count="count(*)", serious_count=f"count_if({IS_SERIOUS})"
            )
        )
    )
    return (
        _join_event_window(surveys, "survey_date", staffing, -days, -1)
        .groupBy(surveys.columns)
        .agg(
            *aliased_columns(
                reported_days="count(mdscensus)", **measures.staffing_sum_exprs()
            )
        )
        .selectExpr(
            *surveys.columns,
            "reported_days",
            f"{measures.hprd(otherwise='NULL')} AS hprd",
            f"{measures.contractor_pct(otherwise='NULL')} AS contractor_hour_pct",
        )
    )


def staffing_by_survey_week(
    staffing: DataFrame, citations: DataFrame, weeks: int = 4
) -> DataFrame:
    """Aggregate staffing by week relative to standard surveys. Week 0 starts on the survey date.

    ``staffing_index`` is actual hours divided by expected hours: the week's resident days times the
    facility's HPRD over the whole window. The baseline is 1 regardless of which facilities reported.
    """
    surveys = citations.filter(f"survey_date IS NOT NULL AND {IS_STANDARD}")
    surveys = surveys.select("ccn", "survey_date").distinct()
    survey_weeks = (
        _join_event_window(surveys, "survey_date", staffing, -7 * weeks, 7 * weeks + 6)
        .filter("mdscensus > 0")
        .groupBy(*surveys.columns, *aliased_columns(week="int(floor(day_offset / 7))"))
        .agg(*aliased_columns(**measures.staffing_sum_exprs()))
    )
    survey_window = "OVER (PARTITION BY ccn, survey_date)"
    expected_hours_expr = (
        f"residents * sum(hours) {survey_window} / sum(residents) {survey_window}"
    )
    sum_exprs = {
        name: exact.total(name) for name in (*measures.DAILY_SOURCES, "usual_hours")
    }
    return (
        survey_weeks.selectExpr("*", f"{expected_hours_expr} AS usual_hours")
        .groupBy("week")
        .agg(*aliased_columns(survey_count="count(*)", **sum_exprs))
        .selectExpr(
            "week",
            "survey_count",
            f"{measures.hprd()} AS hprd",
            f"{measures.contractor_pct()} AS contractor_hour_pct",
            f"{exact.ratio('hours', 'usual_hours', otherwise='NULL')} AS staffing_index",
        )
        .orderBy("week")
    )


def staffing_across_owner_changes(
    staffing: DataFrame, provider_history: DataFrame, days: int = 90
) -> DataFrame:
    """Compare staffing over the ``days`` before and after each change in ownership type.

    A change is dated by the first provider snapshot that shows it. Blank ownership types and
    case-only differences are ignored.
    """
    previous_owner_expr = (
        "lag(ownership_type) OVER (PARTITION BY ccn ORDER BY valid_from)"
    )
    changes = (
        provider_history.filter("ownership_type <> ''")
        .select(
            "ccn",
            *aliased_columns(
                changed_on="valid_from",
                former_owner=previous_owner_expr,
                owner="ownership_type",
            ),
        )
        .filter("lower(owner) <> lower(former_owner)")
    )
    changed_ccns = broadcast_if_small(materialize(changes.select("ccn").distinct()))
    period_totals = (
        _join_event_window(
            changes,
            "changed_on",
            staffing.join(changed_ccns, "ccn", "semi"),
            -days,
            days - 1,
        )
        .groupBy(
            *changes.columns,
            *aliased_columns(side="if(day_offset < 0, 'before', 'after')"),
        )
        .agg(*aliased_columns(days="count(mdscensus)", **measures.staffing_sum_exprs()))
    )
    metric_exprs = {
        "days": "days",
        "hprd": measures.hprd(otherwise="NULL"),
        "contractor_pct": measures.contractor_pct(otherwise="NULL"),
    }
    return (
        period_totals.groupBy(changes.columns)
        .pivot("side", ["before", "after"])
        .agg(
            *aliased_columns(
                **{name: f"max({expr})" for name, expr in metric_exprs.items()}
            )
        )
        .selectExpr("*", "after_hprd - before_hprd AS hprd_change")
    )


def _join_event_window(
    events: DataFrame,
    date_column: str,
    staffing: DataFrame,
    start_offset: int,
    end_offset: int,
) -> DataFrame:
    """Expand each event to one row per ``day_offset`` from ``date_column`` and left join staffing.

    Exploding the offsets turns a range join into an equi-join on the silver table's key.
    """
    event_offsets = events.selectExpr(
        "*", f"explode(sequence({start_offset}, {end_offset})) AS day_offset"
    )
    event_days = event_offsets.selectExpr(
        "*", f"date_add({date_column}, day_offset) AS workdate"
    )
    return hint_shuffle_join(event_days).join(staffing, list(DAY_KEY), "left")
