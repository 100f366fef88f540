"""Deduplicate facility days at scale with a single shuffle and sort.

A first pass over the keys determines the task count and finds the few days that are skewed or
reported under multiple states. All other days can be deduplicated in the task that writes them.

``valid_df`` comes from :func:`~.staffing.with_silver_keys`, so numeric values are parsed only once.
"""

from pyspark.sql import DataFrame

from rosterlake.functions.dates import year_month
from rosterlake.functions.sql import identifier, aliased_columns
from rosterlake.operators.dedupe import deduplicate_by_key
from rosterlake.operators.joins import split_by_bloom_filter
from rosterlake.plans.staffing import (
    LINEAGE_DEDUP_ORDER,
    DAY_KEY,
    DERIVED_COLUMNS,
    WORK_MONTH,
    with_numbers,
    with_totals,
)
from rosterlake.session import MAX_ROWS_PER_TASK
from rosterlake.sources.feeds import ROLES
from rosterlake.sources.lookup import MONTH_COLUMN
from rosterlake.sources.tables import TASK_COLUMN, Table

MONTH_START = "trunc(workdate, 'month')"
# A facility month with more rows than this in one state is deduplicated up front.
# That costs an extra sort and shuffle, so it is limited to months that could cause task skew.
SKEWED_MONTH_ROWS = MAX_ROWS_PER_TASK // 100

_HOURS_BY_KIND = [
    f"hrs_{role}{suffix}" for suffix in ("", "_emp", "_ctr") for role in ROLES
]


def build_day_index(valid_df: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and a ``days`` bitmask for each facility, state and month."""
    months_df = valid_df.groupBy(
        "ccn", "state", *aliased_columns(first_day=MONTH_START)
    ).agg(
        *aliased_columns(
            row_count="count(*)", days="bit_or(shiftleft(1, day(workdate) - 1))"
        )
    )
    return months_df.selectExpr("*", f"{year_month('first_day')} AS {MONTH_COLUMN}")


def get_indexed_days(index_df: DataFrame) -> DataFrame:
    """Return the key and month of each distinct day in the output of :func:`build_day_index`."""
    return _explode_days(
        index_df.groupBy("ccn", "first_day", MONTH_COLUMN).agg(
            *aliased_columns(days="bit_or(days)")
        )
    )


def prune_duplicates(valid_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Parse numeric columns and deduplicate multi-state days and skewed months.

    Other duplicates may remain.
    """
    earlier_states_mask = (
        "bit_or(days) OVER (PARTITION BY ccn, first_day ORDER BY state"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    days_expr = f"if(row_count > {SKEWED_MONTH_ROWS}, days, days & {earlier_states_mask}) AS days"
    bitmasks_df = index_df.selectExpr(
        "ccn", "first_day", MONTH_COLUMN, days_expr
    ).filter("days <> 0")
    candidates_df, remaining_df = map(
        with_numbers,
        split_by_bloom_filter(valid_df, _explode_days(bitmasks_df), DAY_KEY),
    )
    return remaining_df.unionByName(
        deduplicate_by_key(candidates_df, DAY_KEY, LINEAGE_DEDUP_ORDER)
    )


def deduplicate_for_write(
    valid_df: DataFrame, index_df: DataFrame, table: Table
) -> DataFrame:
    """Return the latest row per facility day with totals, partitioned and sorted for ``table``."""
    counts_df = index_df.groupBy(*table.file_order[: -len(DAY_KEY)]).sum("row_count")
    pruned_df = prune_duplicates(valid_df, index_df).selectExpr("*", WORK_MONTH)
    partitioned_df = table.deal(
        pruned_df, counts_df, spread_by="ccn", figures=_HOURS_BY_KIND
    )
    key_cols = [*table.file_order, TASK_COLUMN]
    deduped_df = deduplicate_by_key(
        partitioned_df,
        key_cols,
        [name for name in LINEAGE_DEDUP_ORDER if name not in key_cols],
    )
    columns = dict.fromkeys(
        [*DAY_KEY, *LINEAGE_DEDUP_ORDER, *valid_df.columns, *DERIVED_COLUMNS]
    )
    return with_totals(deduped_df).selectExpr(*map(identifier, columns))


def _explode_days(months_df: DataFrame) -> DataFrame:
    exploded_df = months_df.selectExpr("*", "explode(sequence(0, 30)) AS nth")
    days_df = exploded_df.filter("getbit(days, nth) = 1")
    return days_df.selectExpr(
        "ccn", "date_add(first_day, nth) AS workdate", MONTH_COLUMN
    )
