"""Measuring facilities against published standards for staffing and inspections."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import year_quarter
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.distribution import cumulative_distribution
from rosterlake.operators.joins import salted_left_join
from rosterlake.sources.scratch import materialize


class StaffingMinimums(NamedTuple):
    """Minimum hours per resident day. Defaults follow the 2024 US federal rule."""

    total: float = 3.48
    rn: float = 0.55
    cna: float = 2.45


FEDERAL_MINIMUMS = StaffingMinimums()

# The public CMS five-star method: points per scope and severity code (A to C score zero), the
# weights of the three inspection cycles (latest first), and the cumulative share of a state's
# facilities, in thirtieths, rated at least five, four, three and two stars.
SEVERITY_POINTS = {
    "D": 4,
    "E": 8,
    "F": 16,
    "G": 20,
    "H": 35,
    "I": 45,
    "J": 50,
    "K": 100,
    "L": 150,
}
CYCLE_WEIGHTS = {1: 3, 2: 2, 3: 1}
STAR_CUTOFFS_IN_THIRTIETHS = (3, 10, 17, 24)


def compute_staffing_shortfall(
    staffing: DataFrame, minimums: StaffingMinimums = FEDERAL_MINIMUMS
) -> DataFrame:
    """Compute days below each minimum and hours needed to comply, per facility and quarter.

    Added RN and CNA hours also count towards the total, so the daily shortfall is the greater of
    the total gap and the sum of the RN and CNA gaps. Days without residents are excluded.
    """
    hours_columns = {"total": "total_nurse_hours", "rn": "hrs_rn", "cna": "hrs_cna"}

    def build_gap_expr(name: str) -> str:
        required_hours_expr = exact.multiply("mdscensus", getattr(minimums, name))
        return (
            f"greatest({exact.add(required_hours_expr, f'-{hours_columns[name]}')}, 0d)"
        )

    daily_gaps = (
        staffing.filter("mdscensus > 0")
        .select(
            "ccn",
            "workdate",
            *aliased_columns(
                **{f"{name}_gap": build_gap_expr(name) for name in hours_columns}
            ),
        )
        .selectExpr(
            "*", f"greatest(total_gap, {exact.add('rn_gap', 'cna_gap')}) AS gap"
        )
    )
    metric_exprs = {
        "occupied_days": "count(*)",
        "compliant_days": "count_if(gap = 0)",
        **{f"days_below_{name}": f"count_if({name}_gap > 0)" for name in hours_columns},
        "missing_rn_hours": exact.total("rn_gap"),
        "missing_cna_hours": exact.total("cna_gap"),
        "missing_hours": exact.total("gap"),
    }
    quarter = aliased_columns(start="trunc(workdate, 'quarter')")
    quarterly_totals = daily_gaps.groupBy("ccn", *quarter).agg(
        *aliased_columns(**metric_exprs)
    )
    return quarterly_totals.selectExpr(
        "ccn", f"{year_quarter('start')} AS year_quarter", *metric_exprs
    )


def inspection_stars(citations: DataFrame, providers: DataFrame) -> DataFrame:
    """Rate facilities from one to five stars by ranking weighted citation scores in each state.

    Tied scores get the same rating, and ``citation_count`` is the number of underlying citations.
    Providers with a null or empty state are excluded.
    """
    weighted_points_expr = f"points * {_map_literal(CYCLE_WEIGHTS)}[cycle]"
    agg_columns = aliased_columns(
        points=f"sum({weighted_points_expr})", citation_count="sum(deficiencies)"
    )
    facility_scores = materialize(
        providers.filter("state <> ''")
        .join(
            _score_inspections(citations).groupBy("ccn").agg(*agg_columns),
            "ccn",
            "left",
        )
        .selectExpr(
            "ccn", "upper(state) AS state", "-nvl(points, 0) AS merit", "citation_count"
        )
    )
    better_count_expr = "(group_rows - rows_at_most)"
    stars_expr = " + ".join(
        f"int(30 * {better_count_expr} < {cutoff} * group_rows)"
        for cutoff in STAR_CUTOFFS_IN_THIRTIETHS
    )
    join_key_expr = "struct(state, merit) AS standing"
    ratings = cumulative_distribution(facility_scores, ["state"], "merit").selectExpr(
        join_key_expr,
        f"{better_count_expr} + 1 AS state_rank",
        f"1 + {stars_expr} AS stars",
    )
    return salted_left_join(
        facility_scores.selectExpr("*", join_key_expr), ratings, "standing", "ccn"
    ).selectExpr(
        "ccn",
        "state",
        "nvl(citation_count, 0) AS citation_count",
        f"-merit / {sum(CYCLE_WEIGHTS.values())} AS inspection_score",
        "state_rank",
        "stars",
    )


def _score_inspections(citations: DataFrame) -> DataFrame:
    """Compute each inspection's ``deficiencies`` count, total ``points`` and ``cycle``.

    Deficiencies are deduplicated by tag, or by description if the tag is null. The cycle is the
    most recent valid one among the inspection's rows. If there is none, it is inferred from the
    years before the facility's latest inspection; undated inspections default to the oldest cycle.
    """
    oldest_cycle = max(CYCLE_WEIGHTS)
    fallback_key_expr = (
        "if(deficiency_tag_number IS NULL, md5(deficiency_description), NULL)"
    )
    deficiencies = citations.groupBy(
        "ccn",
        "survey_date",
        "deficiency_tag_number",
        *aliased_columns(untagged=fallback_key_expr),
    ).agg(
        *aliased_columns(
            points=f"max({_map_literal(SEVERITY_POINTS)}[upper(scope_severity_code)])",
            cycle=f"min(inspection_cycle) FILTER (WHERE inspection_cycle BETWEEN 1 AND {oldest_cycle})",
        )
    )
    inspections = deficiencies.groupBy("ccn", "survey_date").agg(
        *aliased_columns(
            deficiencies="count(*)", points="sum(points)", named_cycle="min(cycle)"
        )
    )
    age_years_expr = (
        "datediff(max(survey_date) OVER (PARTITION BY ccn), survey_date) DIV 365"
    )
    return inspections.selectExpr(
        "*", f"nvl(named_cycle, int(least(1 + {age_years_expr}, {oldest_cycle}))) cycle"
    )


def _map_literal(mapping: dict) -> str:
    return f"map({', '.join(f'{key!r}, {value}' for key, value in mapping.items())})"
