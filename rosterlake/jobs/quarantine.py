"""Quarantine staffing rows that fail validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.functions.dates import to_utc_timestamp_ntz
from rosterlake.functions.sql import literal
from rosterlake.operators.multiset import find_missing_rows
from rosterlake.operators.validation import Rule
from rosterlake.plans.staffing import RULES, get_rejected_rows
from rosterlake.sources.lake import BATCH_COLUMN, Lake


def quarantine_rejects(
    bronze: DataFrame,
    lake: Lake,
    rules: Sequence[Rule] = RULES,
    stream_batch: str | None = None,
) -> None:
    """Append rows that fail validation to the quarantine table, skipping those already stored.

    Rows have no unique key, so they are compared on all columns, including duplicate counts. The
    write is idempotent: a rerun adds nothing, a retry after a crash adds only the missing rows,
    and rows from other inputs are preserved.

    Identical rows may arrive in several deliveries. ``stream_batch``, passed as an argument or as
    a column, limits the comparison to rows written by earlier attempts at the same delivery.
    """
    spark, table = bronze.sparkSession, lake.rejected
    batch_expr = f"string({literal(stream_batch)})"
    if BATCH_COLUMN not in bronze.columns:
        bronze = bronze.selectExpr("*", f"{batch_expr} AS {BATCH_COLUMN}")
    rejected_df = get_rejected_rows(bronze, rules)
    table.prepare_change(spark)
    if table.is_stored(spark):
        existing_df = spark.read.schema(rejected_df.schema).parquet(table.path)
        predicate = (
            _load_date_filter(bronze)
            if stream_batch is None
            else f"{BATCH_COLUMN} = {batch_expr}"
        )
        rejected_df = find_missing_rows(rejected_df, existing_df.filter(predicate))
    table.append(
        rejected_df.selectExpr(
            "*", f"{to_utc_timestamp_ntz('current_timestamp()')} AS quarantined_at"
        )
    )


def _load_date_filter(bronze: DataFrame) -> str:
    """Build an ingestion date predicate to avoid comparing a small delivery with years of rejects."""
    min_date, max_date = bronze.selectExpr(
        "min(ingestion_date)", "max(ingestion_date)"
    ).first()
    return f"ingestion_date BETWEEN {literal(min_date)} AND {literal(max_date)} OR ingestion_date IS NULL"
