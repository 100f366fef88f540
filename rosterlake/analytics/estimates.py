"""Approximate aggregations using fixed-size sketches that can be merged across tasks."""

import math

from pyspark.sql import DataFrame

from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.validation import filter_valid
from rosterlake.plans.staffing import CCN, MISSING_PROVIDER, get_valid_rows

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Bounds a quantile's rank error at 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
# With this many counters, a facility's count is off by less than 0.1% of all rows.
_TRACKED_FACILITIES = 3000
# Pre-merge the per-task sketches into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512

_MONTH = "trunc(workdate, 'month')"


def estimate_facility_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct facilities and facility days in valid rows by state and month, with totals.

    HyperLogLog sketches are built once and merged for the rollup, so input rows are never shuffled.
    """
    keys = {
        "approx_facilities": "xxhash64(ccn)",
        "approx_facility_days": "xxhash64(ccn, workdate)",
    }
    sketch_exprs = {
        name: f"hll_sketch_agg({key}, {_HLL_BITS})" for name, key in keys.items()
    }
    monthly_sketches = (
        get_valid_rows(bronze)
        .groupBy("state", *aliased_columns(month=_MONTH))
        .agg(*aliased_columns(row_count="count(*)", **sketch_exprs))
        .selectExpr("*", f"{year_month('month')} AS year_month")
    )
    rollup_counts = monthly_sketches.rollup("state", "year_month").agg(
        *aliased_columns(
            grouping_level="2 - bit_count(grouping_id())",
            row_count="sum(row_count)",
            **{name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in keys},
        )
    )
    return rollup_counts.select(
        "grouping_level", "state", "year_month", "row_count", *keys
    )


def estimate_hprd_quantiles(staffing: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of HPRD on days with residents, per state and month."""
    quantiles_expr = (
        "approx_percentile(nurse_hours_per_resident_day, array(0.1, 0.5, 0.9),"
        f" {_QUANTILE_ACCURACY})"
    )
    return (
        staffing.filter("mdscensus > 0")
        .groupBy("state", *aliased_columns(month=_MONTH))
        .agg(*aliased_columns(day_count="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "state",
            f"{year_month('month')} AS year_month",
            "day_count",
            *(
                f"quantiles[{i}] AS {name}"
                for i, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def find_frequent_submitters(bronze: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find facilities whose estimated share of rows with a provider number exceeds ``min_share``."""
    top_k = math.ceil(1 / min_share)
    sketch_expr = f"approx_top_k_accumulate({CCN}, {_TRACKED_FACILITIES})"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_FACILITIES}), {top_k})"
    summary = (
        filter_valid(bronze, [MISSING_PROVIDER])
        .selectExpr("provnum", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(*aliased_columns(sketch=sketch_expr, rows="count(*)"))
        # Group by a constant: on empty input, a global aggregate combines zero sketches and fails.
        .groupBy(*aliased_columns(feed="'staffing'"))
        .agg(*aliased_columns(top=top_k_expr, total_rows="sum(rows)"))
    )
    return summary.selectExpr("inline(top) AS (ccn, approx_rows)", "total_rows").filter(
        f"approx_rows > {min_share} * total_rows"
    )
