"""Deduplicate facility days without sorting or shuffling rows whose key is already unique.

A first pass over the keys finds candidate duplicates. All other valid rows bypass deduplication,
so column pruning limits their scan to the metrics a report selects.
"""

from pyspark.sql import DataFrame

from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import split_by_bloom_filter
from rosterlake.plans.staffing import (
    CCN,
    DAY_COLUMNS,
    clean_staffing_metrics,
    get_valid_rows,
    with_derived_columns,
)
from rosterlake.sources.lookup import MONTH_COLUMN

# A valid date has exactly one eight-digit representation, so it works as a key without parsing.
_WORK_DATE_AS_INT = (
    "CASE WHEN octet_length(workdate) = 8 THEN try_cast(workdate AS INT) END"
)


def prefiltered_staffing_metrics(bronze_df: DataFrame) -> DataFrame:
    """Like :func:`~.staffing.clean_staffing_metrics`, but deduplicate only candidate duplicates."""
    keyed_df = bronze_df.select("*", *aliased_columns(_ccn=CCN, _day=_WORK_DATE_AS_INT))
    candidates_df, unique_df = split_by_bloom_filter(
        keyed_df, _find_candidate_duplicate_days(keyed_df), ["_ccn", "_day"]
    )
    unique_metrics_df = with_derived_columns(get_valid_rows(unique_df)).selectExpr(
        *DAY_COLUMNS, MONTH_COLUMN
    )
    return unique_metrics_df.unionByName(clean_staffing_metrics(candidates_df))


def _find_candidate_duplicate_days(keyed_df: DataFrame) -> DataFrame:
    """Return the keys of all duplicated facility days, possibly with false positives.

    XOR clears the bit of each day with an even row count. If one extra row per such day doesn't
    account for the month's row count, every day present in that month is a candidate.
    """
    day_bit = "shiftleft(1L, _day % 100)"
    months_df = keyed_df.groupBy("_ccn", *aliased_columns(month="_day div 100")).agg(
        *aliased_columns(
            row_count="count(*)", days=f"bit_or({day_bit})", odd=f"bit_xor({day_bit})"
        )
    )
    duplicates_are_pairs = "row_count = bit_count(days) + bit_count(days ^ odd)"
    bitmasks_df = months_df.selectExpr(
        "_ccn", "month", f"if({duplicates_are_pairs}, days ^ odd, days) AS days"
    )
    exploded_df = bitmasks_df.filter("days <> 0").selectExpr(
        "*", "explode(sequence(1, 31)) AS nth"
    )
    candidates_df = exploded_df.filter("getbit(days, nth) = 1")
    return candidates_df.selectExpr("_ccn", "int(month * 100 + nth) AS _day")
