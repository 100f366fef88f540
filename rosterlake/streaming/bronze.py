"""Streaming ingestion of CSV records into the bronze layer."""

from pyspark.sql import DataFrame

from rosterlake.functions.dates import to_utc_timestamp_ntz
from rosterlake.functions.sql import literal
from rosterlake.sources.drive import parse_data_records
from rosterlake.sources.feeds import Feed
from rosterlake.streaming.runner import StreamJob


def bronze_rows(records: DataFrame, selected_files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the data records of ``selected_files`` by each file's header, and add lineage."""
    lowercase_header = "transform(header, name -> lower(name))"
    positions = ", ".join(
        f"int(array_position({lowercase_header}, {literal(header.lower())})) - 1"
        for header in feed.headers.values()
    )
    layouts = selected_files.selectExpr("*", f"array({positions}) AS at")
    parsed = parse_data_records(records, layouts).selectExpr(
        "record_id",
        "table_name",
        "file_name",
        *(f"get(fields, at[{i}]) AS {name}" for i, name in enumerate(feed.columns)),
    )
    now = to_utc_timestamp_ntz("current_timestamp()")
    return parsed.selectExpr(
        "record_id",
        "table_name",
        *(f"nullif({name}, '') AS {name}" for name in feed.columns),
        "file_name AS source_file_name",
        f"{now} AS ingestion_timestamp",
        f"string(date({now})) AS ingestion_date",
    )


def load_records(
    records: DataFrame, selected_files: DataFrame, feed: Feed, path: str
) -> StreamJob:
    """Build a job that appends a stream of records to a bronze table.

    Spark's file sink logs the files of each batch, so readers see every record exactly once even
    if a batch is retried.
    """
    writer = bronze_rows(records, selected_files, feed).writeStream.format("parquet")
    return StreamJob(records.sparkSession, writer.option("path", path))
