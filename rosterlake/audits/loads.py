"""Audits of daily load quality and of data that arrived after the monthly close."""

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.validation import first_failed_rule
from rosterlake.plans.staffing import (
    DAY_KEY,
    INVALID_CENSUS,
    INVALID_DATE,
    MISSING_PROVIDER,
    REPORTED_COLUMNS,
    RULES,
    DEDUP_ORDER,
    WORK_DATE,
    get_valid_rows,
)
from rosterlake.sources.feeds import ROLES

_REJECT_COUNTS = {
    "missing_provider_rows": MISSING_PROVIDER,
    "invalid_date_rows": INVALID_DATE,
    "invalid_census_rows": INVALID_CENSUS,
}


def load_quality(bronze: DataFrame) -> DataFrame:
    """Compute rejection counts by reason and the ingestion delay of valid rows, per load date."""
    validated = bronze.selectExpr(
        "date(ingestion_timestamp) AS load_date",
        f"{first_failed_rule(RULES)} AS reason",
        f"datediff(date(ingestion_timestamp), {WORK_DATE}) AS delay",
    )
    return validated.groupBy("load_date").agg(
        *aliased_columns(
            row_count="count(*)",
            **{
                name: f"count_if(reason = '{rule.name}')"
                for name, rule in _REJECT_COUNTS.items()
            },
            rejected_pct=exact.percent("count(reason)", "count(*)"),
            avg_delay_days="avg(if(reason IS NULL, delay, NULL))",
            max_delay_days="max(if(reason IS NULL, delay, NULL))",
        )
    )


def find_rejection_spikes(
    load_metrics: DataFrame,
    lookback_days: int = 28,
    factor: float = 2.0,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Find rejection spikes in :func:`load_quality` output against the prior ``lookback_days``.

    A spike must be at least ``factor`` times the baseline rate, to ignore minor increases, and
    ``min_z_score`` binomial standard deviations above it, to rule out noise in small loads.
    """
    exploded = load_metrics.selectExpr(
        "load_date",
        "row_count AS rows",
        f"{' + '.join(_REJECT_COUNTS)} AS rejected",
        f"explode(sequence(0, {lookback_days})) AS age",
    )
    with_baseline = exploded.groupBy(
        *aliased_columns(load_date="date_add(load_date, age)")
    ).agg(
        *aliased_columns(
            row_count="sum(rows) FILTER (WHERE age = 0)",
            rejected_rows="sum(rejected) FILTER (WHERE age = 0)",
            # Smooth with a 0.5 pseudocount, or a zero baseline would make the z-score infinite.
            usual="(sum(rejected) FILTER (WHERE age > 0) + 0.5d)"
            " / (sum(rows) FILTER (WHERE age > 0) + 1)",
        )
    )
    scored = with_baseline.selectExpr(
        "load_date",
        "row_count",
        "rejected_rows",
        "100d * rejected_rows / row_count AS rejected_pct",
        "100d * usual AS usual_pct",
        "(rejected_rows - row_count * usual) / sqrt(row_count * usual * (1 - usual)) AS z_score",
    )
    spikes = scored.filter(
        f"rejected_pct >= {factor} * usual_pct AND z_score >= {min_z_score}"
    )
    return spikes.orderBy("load_date")


def find_restatements(bronze: DataFrame, grace_days: int = 15) -> DataFrame:
    """Find facility months that changed after their close, which is ``grace_days`` past month end.

    One pass deduplicates each facility day twice: over rows loaded by the close, and over all rows.
    """
    row_struct = f"struct({', '.join(DEDUP_ORDER)})"
    is_on_time = (
        f"datediff(date(ingestion_timestamp), last_day(workdate)) <= {grace_days}"
    )
    daily_versions = (
        get_valid_rows(bronze)
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                closing=f"max({row_struct}) FILTER (WHERE {is_on_time})",
                final=f"max({row_struct})",
            )
        )
    )
    is_unchanged = " AND ".join(
        f"closing.{name} <=> final.{name}" for name in REPORTED_COLUMNS
    )
    measure_exprs = {}
    for version in ("closing", "final"):
        measure_exprs[f"{version}_hours"] = exact.add(
            *(f"{version}.hrs_{role}" for role in ROLES)
        )
        measure_exprs[f"{version}_residents"] = f"{version}.mdscensus"
    facility_months = (
        daily_versions.select("*", *aliased_columns(**measure_exprs))
        .groupBy("ccn", *aliased_columns(month="trunc(workdate, 'month')"))
        .agg(
            *aliased_columns(
                closing_days="count(closing)",
                late_days="count_if(closing IS NULL)",
                corrected_days=f"count_if(closing IS NOT NULL AND NOT ({is_unchanged}))",
                **{
                    name: f"coalesce({exact.total(name)}, 0d)" for name in measure_exprs
                },
            )
        )
    )
    return facility_months.filter("late_days + corrected_days > 0").selectExpr(
        "ccn",
        f"{year_month('month')} AS year_month",
        "closing_days",
        "late_days",
        "corrected_days",
        "closing_hours",
        "final_hours",
        f"{exact.ratio('closing_hours', 'closing_residents', 'NULL')} AS closing_hprd",
        f"{exact.ratio('final_hours', 'final_residents', 'NULL')} AS final_hprd",
    )
