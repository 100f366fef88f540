"""Roll back faulty loads from the quarantine, silver and gold tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.gold import refresh_gold
from rosterlake.operators.validation import Rule, filter_valid
from rosterlake.plans.staffing import (
    RULES,
    WORK_MONTH,
    select_day_keys,
    with_silver_keys,
    get_valid_rows,
    deduplicate_days,
    with_numbers,
)
from rosterlake.session import run_concurrently
from rosterlake.sources import catalog, history
from rosterlake.sources.lake import BATCH_COLUMN, Lake
from rosterlake.sources.lookup import MONTH_COLUMN, Lookup
from rosterlake.sources.scratch import materialize


def withdraw_loads(
    spark: SparkSession,
    lake: Lake,
    start_date: date,
    end_date: date,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Roll back the staffing loads in a date range and return the affected facility-months.

    Each affected facility-day reverts to its highest-ranked remaining row, or is deleted if none
    remains. Bronze retains every row, but later runs and merges exclude these loads. The affected
    keys are read from bronze, so an interrupted rollback can be completed by rerunning it.
    """
    if start_date > end_date:
        raise ValueError(f"The first load day, {start_date}, lies after the last")
    is_withdrawn = history.loaded_between(start_date, end_date)
    withdrawn_df = get_valid_rows(
        history.read_delivered_rows(spark, lake).filter(is_withdrawn), rules
    )
    affected_keys_df = materialize(select_day_keys(withdrawn_df).distinct())
    history.record_withdrawal(spark, lake, start_date, end_date)

    def restore_days() -> None:
        active_df = history.read_active_rows(spark, lake, extras=True).drop(
            BATCH_COLUMN
        )
        valid_df = with_silver_keys(filter_valid(active_df, rules))
        lookup = Lookup.of(affected_keys_df)
        candidates_df = with_numbers(
            lookup.candidates(valid_df.selectExpr("*", WORK_MONTH)).drop(MONTH_COLUMN)
        )
        lake.staffing.replace_rows(
            affected_keys_df, lookup.confirmed(deduplicate_days(candidates_df))
        )

    run_concurrently(
        spark, restore_days, lambda: lake.rejected.delete(spark, is_withdrawn)
    )
    for table in (lake.staffing, lake.rejected):
        catalog.refresh(spark, table)
    return refresh_gold(spark, lake, affected_keys_df)
