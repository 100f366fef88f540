"""Facility-level summaries and correlations across facilities."""

from pyspark.sql import DataFrame

from rosterlake.analytics import measures
from rosterlake.functions import exact
from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.statistics import correlation
from rosterlake.plans.citations import IS_SERIOUS

PROFILE = ("avg_census", "hprd", "rn_share_pct", "contractor_hour_pct")


def staffing_profiles(staffing: DataFrame) -> DataFrame:
    """Compute staffing totals and ratios per facility. A ratio with a zero denominator is null."""
    agg_columns = aliased_columns(
        reported_days="count(*)",
        rn_hours=exact.total("hrs_rn"),
        **measures.staffing_sum_exprs(),
    )
    return (
        staffing.groupBy("ccn")
        .agg(*agg_columns)
        .selectExpr(
            "*",
            "residents / reported_days AS avg_census",
            f"{measures.hprd(otherwise='NULL')} AS hprd",
            f"{exact.percent('rn_hours', 'hours', otherwise='NULL')} AS rn_share_pct",
            f"{measures.contractor_pct(otherwise='NULL')} AS contractor_hour_pct",
        )
    )


def staffed_providers(staffing: DataFrame, providers: DataFrame) -> DataFrame:
    """Join providers to their staffing profiles, keeping those with residents and nurse hours."""
    return providers.join(
        staffing_profiles(staffing).dropna(subset=list(PROFILE)), "ccn"
    )


def scorecard(
    staffing: DataFrame, providers: DataFrame, citations: DataFrame
) -> DataFrame:
    """Return one row per provider with its staffing profile and citation summary."""
    return _join_facility_metrics(staffing, providers, citations).selectExpr(
        "ccn",
        "provider_name",
        "state",
        "ownership_type",
        "total_nursing_turnover_pct",
        "reported_days",
        *PROFILE,
        "citation_count",
        "serious_count",
        "last_survey_date",
    )


def citations_by_hprd_band(
    staffing: DataFrame, providers: DataFrame, citations: DataFrame
) -> DataFrame:
    """Compute citation counts and rates in bands of 0.5 hours per resident day."""
    band_expr = exact.floored_ratio("hours", "residents", steps_per_one=2)
    return (
        _join_facility_metrics(staffing, providers, citations)
        .filter("residents > 0")
        .groupBy(*aliased_columns(hprd_band=band_expr))
        .agg(
            *aliased_columns(
                facility_count="count(*)",
                citation_count="sum(citation_count)",
                serious_count="sum(serious_count)",
                citations_per_facility="sum(citation_count) / count(*)",
                serious_facility_pct="100d * count_if(serious_count > 0) / count(*)",
            )
        )
    )


def turnover_correlations(staffing: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute Pearson correlations of turnover with HPRD and contractor share by ownership type."""
    turnover_column = "total_nursing_turnover_pct"
    return (
        staffed_providers(staffing, providers)
        .filter(f"{turnover_column} IS NOT NULL")
        .groupBy("ownership_type")
        .agg(
            *aliased_columns(
                facility_count="count(*)",
                avg_turnover_pct=exact.mean(turnover_column),
                hprd_correlation=correlation(turnover_column, "hprd"),
                contractor_correlation=correlation(
                    turnover_column, "contractor_hour_pct"
                ),
            )
        )
    )


def _join_facility_metrics(
    staffing: DataFrame, providers: DataFrame, citations: DataFrame
) -> DataFrame:
    """Join staffing and citations to providers, pre-aggregating by facility to avoid fan-out."""
    citation_summary = citations.groupBy("ccn").agg(
        *aliased_columns(
            citation_count="count(*)",
            serious_count=f"count_if({IS_SERIOUS})",
            last_survey_date="max(survey_date)",
        )
    )
    return (
        providers.join(staffing_profiles(staffing), "ccn", "left")
        .join(citation_summary, "ccn", "left")
        .fillna(0, ["reported_days", "citation_count", "serious_count"])
    )
