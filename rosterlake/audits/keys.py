"""Consistency and referential integrity checks for facility keys and states across tables."""

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.text import CCN_WIDTH, unquoted, zero_pad


def find_key_collisions(
    staffing: DataFrame, providers: DataFrame, citations: DataFrame
) -> DataFrame:
    """Find CCNs where distinct keys in the bronze tables collide after padding or truncation."""
    source_keys = (
        staffing.selectExpr("trim(provnum) AS key")
        .union(providers.selectExpr(unquoted("ccn")))
        .union(citations.selectExpr(unquoted("ccn")))
    )
    key_counts = (
        source_keys.filter("key <> ''")
        .groupBy("key")
        .agg(*aliased_columns(copies="count(*)"))
    )
    return (
        key_counts.groupBy(*aliased_columns(ccn=zero_pad("key")))
        .agg(
            *aliased_columns(
                source_key_count="count(*)",
                row_count="sum(copies)",
                padded_rows=f"sum(if(length(key) < {CCN_WIDTH}, copies, 0))",
                cut_rows=f"sum(if(length(key) > {CCN_WIDTH}, copies, 0))",
            )
        )
        .filter("source_key_count > 1")
    )


def find_unmatched_facilities(
    staffing: DataFrame, providers: DataFrame, citations: DataFrame
) -> DataFrame:
    """Find silver facilities that an inner join of staffing and providers would drop."""
    staffing_totals = staffing.groupBy("ccn").agg(
        *aliased_columns(days="count(*)", hours=exact.total("total_nurse_hours"))
    )
    citation_counts = citations.groupBy("ccn").agg(
        *aliased_columns(citations="count(*)")
    )
    return (
        staffing_totals.join(citation_counts, "ccn", "full")
        .join(providers.selectExpr("ccn", "true AS registered"), "ccn", "full")
        .filter("registered IS NULL OR days IS NULL")
        .selectExpr(
            "ccn",
            "if(registered, 'NO_STAFFING', 'NO_PROVIDER') AS problem",
            "coalesce(days, 0) AS staffing_days",
            "coalesce(citations, 0) AS citation_count",
            "coalesce(hours, 0d) AS total_nurse_hours",
        )
    )


def find_state_mismatches(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Find facilities whose state is missing or differs between the fact and provider tables.

    The dashboard lists facilities by provider state but filters rows by the fact table's state, so
    these months are excluded when a user selects the state and then the facility.
    """
    provider_states = providers.selectExpr("ccn", "state AS provider_state")
    problem_expr = (
        "CASE WHEN state IS NULL OR coalesce(provider_state, '') = '' THEN 'MISSING'"
        " WHEN lower(state) = lower(provider_state) THEN 'CASE' ELSE 'OTHER_STATE' END"
    )
    agg_exprs = {
        "month_count": "count(*)",
        "total_nurse_hours": exact.total("total_nurse_hours"),
    }
    return (
        fact.groupBy("ccn", "state")
        .agg(*aliased_columns(**agg_exprs))
        .join(provider_states, "ccn")
        .filter("(state = provider_state) IS NOT TRUE")
        .selectExpr(
            "ccn", "state", "provider_state", f"{problem_expr} AS problem", *agg_exprs
        )
    )
