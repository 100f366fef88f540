"""The full history of delivered staffing rows and withdrawn loads.

Silver and gold are derived solely from this history, so a full rebuild reproduces the state left
by merges, streams, repairs and withdrawals.
"""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.sql import literal
from rosterlake.operators.multiset import union_all
from rosterlake.sources import files
from rosterlake.sources.feeds import STAFFING, read_feed
from rosterlake.sources.lake import BATCH_COLUMN, Lake


def build_delivery_name(delivery_df: DataFrame, source: str = "merge") -> str:
    """Build a delivery name from the source, row count and an order-independent content hash."""
    count, digest = delivery_df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(38)))"
    ).first()
    return f"{source}/{count}-{int(digest or 0) % 2**64:016x}"


def store_delivery(delivery_df: DataFrame, lake: Lake, name: str) -> None:
    """Write a delivery to bronze unless one with the same name is already committed."""
    spark = delivery_df.sparkSession
    folder = files.join(lake.deliveries, hashlib.sha256(name.encode()).hexdigest()[:32])
    if not files.exists(spark, files.join(folder, files.SUCCESS_MARKER)):
        tagged_df = delivery_df.selectExpr("*", f"{literal(name)} AS {BATCH_COLUMN}")
        tagged_df.write.parquet(folder, "overwrite", compression="snappy")
        files.write_marker(spark, folder)


def read_delivered_rows(
    spark: SparkSession, lake: Lake, extras: bool = False
) -> DataFrame:
    """Union the staffing feed with the stored deliveries, whose rows carry their delivery name."""
    feed_df = read_feed(spark, lake.bronze, STAFFING, extras)
    dfs = [feed_df.selectExpr("*", f"string(NULL) AS {BATCH_COLUMN}")]
    if committed_deliveries := files.list_marked_folders(spark, lake.deliveries):
        reader = spark.read if extras else spark.read.schema(dfs[0].schema)
        folders = (files.join(lake.deliveries, name) for name in committed_deliveries)
        dfs.append(reader.parquet(*folders, mergeSchema=True))
    return union_all(dfs)


def read_active_rows(
    spark: SparkSession, lake: Lake, extras: bool = False
) -> DataFrame:
    """Read the delivered rows that have not been withdrawn."""
    return exclude_withdrawn(read_delivered_rows(spark, lake, extras), lake)


def record_withdrawal(
    spark: SparkSession, lake: Lake, start_date: date, end_date: date
) -> None:
    """Mark an inclusive range of load dates as withdrawn, excluding its rows from future reads."""
    files.write_marker(spark, lake.withdrawals, f"{start_date}_{end_date}")


def exclude_withdrawn(df: DataFrame, lake: Lake) -> DataFrame:
    """Filter out staffing rows that belong to withdrawn loads."""
    for name in files.list_entries(df.sparkSession, lake.withdrawals):
        start_date, end_date = map(date.fromisoformat, name.split("_"))
        df = df.filter(f"({loaded_between(start_date, end_date)}) IS NOT TRUE")
    return df


def loaded_between(start_date: date, end_date: date) -> str:
    """Build a SQL predicate that matches rows loaded within an inclusive date range."""
    start_ts = f"TIMESTAMP_NTZ '{start_date}'"
    end_ts = f"TIMESTAMP_NTZ '{end_date} 23:59:59.999999'"
    return f"ingestion_timestamp BETWEEN {start_ts} AND {end_ts}"
