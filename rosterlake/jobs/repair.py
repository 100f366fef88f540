"""Repair and replay recoverable staffing rows from the quarantine table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.operators.validation import REASON_COLUMN, Rule, filter_valid
from rosterlake.plans.staffing import (
    CCN,
    DAY_KEY,
    INVALID_DATE,
    RULES,
    WORK_DATE,
    clean_staffing,
    select_day_keys,
)
from rosterlake.session import bounded_reads
from rosterlake.sources import catalog, history
from rosterlake.sources.lake import BATCH_COLUMN, Lake
from rosterlake.sources.lookup import Lookup
from rosterlake.sources.scratch import materialize

# Suppliers also send yyyy-MM-dd, MM/dd/yyyy and yyyyMMdd.0. Only one format's groups capture.
_ALTERNATE_DATE_PATTERN = (
    r"^(?:(\d{4})-(\d\d)-(\d\d)|(\d\d)/(\d\d)/(\d{4})|(\d{8})\.0)\z"
)
_COMPACT_DATE_REPLACEMENT = "$1$2$3$6$4$5$7"


class ReplayResult(NamedTuple):
    """All repaired facility-days, and the subset newly inserted into silver."""

    repaired: DataFrame
    added: DataFrame


def replay_quarantine(
    spark: SparkSession, lake: Lake, rules: Sequence[Rule] = RULES
) -> ReplayResult:
    """Insert into silver the facility-days that were rejected only for their date format.

    Existing silver rows are never overwritten. The quarantine table is left unchanged as an audit
    trail. The repaired rows for inserted days are also stored in bronze, so rebuilds include them.
    """
    quarantined_df = lake.rejected.read(spark, extras=True).filter(
        f"{REASON_COLUMN} = '{INVALID_DATE.name}'"
    )
    workdate = F.regexp_replace(
        "workdate", _ALTERNATE_DATE_PATTERN, _COMPACT_DATE_REPLACEMENT
    )
    repaired_df = quarantined_df.drop(
        REASON_COLUMN, "quarantined_at", BATCH_COLUMN
    ).withColumn("workdate", workdate)

    with bounded_reads(spark, quarantined_df.count()):
        cleaned_df = materialize(clean_staffing(repaired_df, rules))
    lookup = Lookup.of(select_day_keys(cleaned_df))
    lake.staffing.prepare_change(spark)
    existing_df = lookup.hits(lake.staffing.read_months(spark, lookup.months))
    added_df = materialize(cleaned_df.join(existing_df, list(DAY_KEY), "anti"))
    if not added_df.isEmpty():
        new_keys_df = added_df.selectExpr("ccn AS _ccn", "workdate AS _day")
        join_condition = F.expr(f"{CCN} = _ccn AND {WORK_DATE} = _day")
        delivery_df = filter_valid(repaired_df, rules).join(
            new_keys_df, join_condition, "semi"
        )
        history.store_delivery(
            delivery_df, lake, history.build_delivery_name(delivery_df, "replay")
        )
        lake.staffing.append(added_df)
    catalog.refresh(spark, lake.staffing)
    return ReplayResult(cleaned_df, added_df)
