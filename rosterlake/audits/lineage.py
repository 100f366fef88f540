"""Reconciliation of staffing rows across the lake's layers, by month and by source file."""

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.multiset import union_all
from rosterlake.operators.validation import first_failed_rule
from rosterlake.plans.monthly import FACT_KEY
from rosterlake.plans.staffing import (
    RULES,
    DEDUP_ORDER,
    WORK_DATE,
    cast_to_silver_types,
    with_derived_columns,
)
from rosterlake.sources.lookup import MONTH_COLUMN

_HOURS = exact.total("total_nurse_hours")
_IS_VALID = f"{first_failed_rule(RULES)} IS NULL"
_SOURCE = "source_file_name"


def reconcile_layers(
    bronze: DataFrame,
    rejected: DataFrame | None = None,
    staffing: DataFrame | None = None,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Compute monthly row counts and hours for each layer. Unparseable dates get a null month.

    Expected metrics for all layers come from one scan of bronze, and are replaced by actual metrics
    for each stored layer passed in. Superseded rows are always counted from bronze, as the valid
    duplicates per facility day, so the counts won't reconcile if a stored layer lost or gained rows.
    """
    actual_metrics = []
    if rejected is not None:
        month_key = aliased_columns(year_month=year_month(WORK_DATE))
        actual_metrics.append(
            rejected.groupBy(*month_key).agg(
                *aliased_columns(quarantined_rows="count(*)")
            )
        )
    if staffing is not None:
        silver_aggs = aliased_columns(silver_rows="count(*)", silver_hours=_HOURS)
        actual_metrics.append(staffing.groupBy(MONTH_COLUMN).agg(*silver_aggs))
    if fact is not None:
        actual_metrics.append(
            fact.groupBy(MONTH_COLUMN).agg(
                *aliased_columns(gold_rows="count(*)", gold_hours=_HOURS)
            )
        )
    expected_metrics = _compute_expected_metrics(bronze)
    actual_columns = (name for df in actual_metrics for name in df.columns[1:])
    return _combine_layer_metrics(
        MONTH_COLUMN, [expected_metrics.drop(*actual_columns), *actual_metrics]
    ).select(expected_metrics.columns)


def file_lineage(
    bronze: DataFrame, rejected: DataFrame, staffing: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count each source file's rows per stored layer, and the fact rows it contributes to."""
    fact_keys = fact.selectExpr(
        f"struct({', '.join(FACT_KEY)}) AS month", "1 AS published"
    )
    retained_metrics = (
        staffing.groupBy(
            _SOURCE, *aliased_columns(month=f"struct({', '.join(FACT_KEY)})")
        )
        .agg(*aliased_columns(days="count(*)", total_nurse_hours=_HOURS))
        .join(fact_keys, "month", "left")
        .groupBy(_SOURCE)
        .agg(
            *aliased_columns(
                silver_rows="sum(days)",
                silver_hours=_HOURS,
                gold_rows="count(published)",
            )
        )
    )
    bronze_aggs = aliased_columns(
        bronze_rows="count(*)", valid_rows=f"count_if({_IS_VALID})"
    )
    layer_metrics = [
        bronze.groupBy(_SOURCE).agg(*bronze_aggs),
        rejected.groupBy(_SOURCE).agg(*aliased_columns(quarantined_rows="count(*)")),
        retained_metrics,
    ]
    return _combine_layer_metrics(_SOURCE, layer_metrics).selectExpr(
        _SOURCE,
        "bronze_rows",
        "quarantined_rows",
        "valid_rows - silver_rows AS superseded_rows",
        *retained_metrics.columns[1:],
    )


def _compute_expected_metrics(bronze: DataFrame) -> DataFrame:
    """Aggregate bronze by day, facility month and month, grouping rejected rows under a null CCN."""
    flagged = cast_to_silver_types(bronze.selectExpr("*", f"{_IS_VALID} AS is_valid"))
    deduplicated = flagged.groupBy(
        *aliased_columns(ccn="if(is_valid, ccn, NULL)"), "workdate"
    ).agg(
        *aliased_columns(
            copies="count(*)", winner=f"max(struct({', '.join(DEDUP_ORDER)}))"
        )
    )
    facility_months = (
        with_derived_columns(
            deduplicated.select("ccn", "workdate", "copies", "winner.*")
        )
        .groupBy(*FACT_KEY)
        .agg(*aliased_columns(copies="sum(copies)", days="count(ccn)", hours=_HOURS))
        .selectExpr("* EXCEPT (hours)", "if(days > 0, hours, 0D) AS hours")
        .selectExpr("*", f"{exact.rounded('hours')} AS rounded_hours")
    )
    return facility_months.groupBy(MONTH_COLUMN).agg(
        *aliased_columns(
            bronze_rows="sum(copies)",
            quarantined_rows="sum(copies) FILTER (WHERE days = 0)",
            superseded_rows="sum(copies - days) FILTER (WHERE days > 0)",
            silver_rows="sum(days)",
            gold_rows="count(ccn)",
            silver_hours=exact.total("hours"),
            gold_hours=exact.total("rounded_hours"),
        )
    )


def _combine_layer_metrics(key: str, layer_metrics: list[DataFrame]) -> DataFrame:
    """Combine all layers' metrics into one row per key, using 0 where a layer lacks the key."""
    unioned = union_all(layer_metrics)
    agg_exprs = {
        name: f"coalesce(max({name}), 0)" for name in unioned.columns if name != key
    }
    return unioned.groupBy(key).agg(*aliased_columns(**agg_exprs))
