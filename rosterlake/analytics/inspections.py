"""Reports on inspection citations and deficiencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.dates import year_quarter
from rosterlake.functions.sql import aliased_columns
from rosterlake.plans.citations import IS_COMPLAINT, IS_SERIOUS, IS_STANDARD
from rosterlake.sources.scratch import materialize

_TAG = "deficiency_tag_number"


def category_trend(citations: DataFrame) -> DataFrame:
    """Count citations per quarter and category, broken down by severity and inspection type."""
    quarter = aliased_columns(year_quarter=year_quarter("survey_date"))
    return citations.groupBy(*quarter, "deficiency_category").agg(
        *aliased_columns(
            citation_count="count(*)",
            facility_count="count(DISTINCT ccn)",
            serious_count=f"count_if({IS_SERIOUS})",
            standard_count=f"count_if({IS_STANDARD})",
            complaint_count=f"count_if({IS_COMPLAINT})",
        )
    )


def top_deficiencies(
    citations: DataFrame, providers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each state's ``top_n`` most cited deficiencies and their share of its citations."""
    facility_tag_counts = (
        citations.filter(f"{_TAG} IS NOT NULL")
        .groupBy("ccn", _TAG)
        .agg(*aliased_columns(cited="count(*)"))
    )
    state_tag_counts = materialize(
        facility_tag_counts.join(providers.select("ccn", "state"), "ccn")
        .groupBy("state", _TAG)
        .agg(*aliased_columns(citation_count="sum(cited)", facility_count="count(*)"))
    )
    state_totals = state_tag_counts.groupBy(*aliased_columns(of_state="state")).agg(
        *aliased_columns(state_count="sum(citation_count)")
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY state ORDER BY citation_count DESC, {_TAG})"
    )
    return (
        state_tag_counts.selectExpr("*", f"{rank_expr} AS tag_rank")
        .filter(f"tag_rank <= {top_n}")
        .join(state_totals, F.expr("state <=> of_state"))
        .selectExpr(
            "state",
            "tag_rank",
            _TAG,
            "citation_count",
            "facility_count",
            "100d * citation_count / state_count AS share_pct",
        )
    )


def repeated_deficiencies(citations: DataFrame) -> DataFrame:
    """Find deficiencies for which a facility was cited on more than one date."""
    distinct_citations = (
        citations.dropna(subset=["survey_date", _TAG])
        .select("ccn", _TAG, "survey_date", "inspection_cycle")
        .distinct()
    )
    previous_date_expr = (
        f"lag(survey_date) OVER (PARTITION BY ccn, {_TAG} ORDER BY survey_date)"
    )
    return (
        distinct_citations.selectExpr(
            "*", f"datediff(survey_date, {previous_date_expr}) AS gap"
        )
        .groupBy("ccn", _TAG)
        .agg(
            *aliased_columns(
                survey_count="count_if(gap > 0) + 1",
                cycle_count="count(DISTINCT inspection_cycle)",
                first_survey_date="min(survey_date)",
                last_survey_date="max(survey_date)",
                shortest_gap_days="min(nullif(gap, 0))",
            )
        )
        .filter("survey_count > 1")
    )
