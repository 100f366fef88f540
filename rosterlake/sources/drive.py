"""Read a shared drive export, which consists of a file listing table and a CSV records table."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from rosterlake.functions.csv_fields import split_csv_fields
from rosterlake.functions.sql import literal
from rosterlake.functions.text import is_blank
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.operators.multiset import union_all
from rosterlake.sources import files, landing
from rosterlake.sources.feeds import Feed
from rosterlake.sources.frames import empty_frame, literal_frame
from rosterlake.sources.landing import LandingFile

LISTING_FILE = "landing_files.parquet"
LISTING_SCHEMA = (
    "file_id BIGINT, folder STRING, file_name STRING, mime_type STRING, trashed BOOLEAN,"
    " modified_time TIMESTAMP_NTZ, header_line STRING"
)
RECORDS_FILE = "landing_records.parquet"
RECORDS_SCHEMA = "record_id BIGINT, file_id BIGINT, record_text STRING"
INBOX = "inbox"

MIN_RECORDS_PER_PART = 20_000
MAX_RECORDS_PER_PART = 1_000_000

_PART_FOLDERS = ("file", "part")


def read_listing(spark: SparkSession, export: str) -> DataFrame:
    """Read the drive's file listing, one row per file."""
    return spark.read.schema(LISTING_SCHEMA).parquet(files.join(export, LISTING_FILE))


def read_records(spark: SparkSession, export: str) -> DataFrame:
    """Read the exported CSV records, one row per record, excluding headers."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(files.join(export, RECORDS_FILE))


def select_files(
    listing_df: DataFrame, folder: str = INBOX, feed: Feed | None = None
) -> DataFrame:
    """Select the non-trashed CSV files directly in ``folder``, with table names and skip reasons.

    If ``feed`` is given, return only that feed's files.
    """
    header_expr = (
        f"transform({split_csv_fields('header_line')}, name -> nullif(name, ''))"
    )
    candidates_df = listing_df.filter(
        f"folder = {literal(folder)} AND mime_type = 'text/csv' AND NOT trashed"
    ).selectExpr(
        "file_id",
        "file_name",
        "modified_time",
        "header_line",
        f"if({is_blank('header_line')}, array(), {header_expr}) AS header",
    )
    classified_df = landing.classify_files(candidates_df)
    if feed is None:
        return classified_df
    return classified_df.filter(f"startswith(table_name, {literal(feed.table_prefix)})")


def parse_data_records(records: DataFrame, selected: DataFrame) -> DataFrame:
    """Parse the non-blank records of loadable files into ``fields`` and join file metadata."""
    return (
        records.filter(f"NOT {is_blank('record_text')}")
        .join(broadcast_if_small(selected.filter("skip_reason IS NULL")), "file_id")
        .selectExpr("*", f"{split_csv_fields('record_text')} AS fields")
    )


def stage_files(
    spark: SparkSession,
    export: str,
    target: str,
    folder: str = INBOX,
    feed: Feed | None = None,
    seen: DataFrame | None = None,
) -> list[LandingFile]:
    """Stage selected files as CSV in the empty folder ``target``, skipping versions in ``seen``.

    A CSV file with quoted line breaks cannot be written or read in parallel, so each file is staged
    as a folder of size-limited parts that each start with the header. A file's ``source`` is its
    table name appended to the export's folder path, and its ``size`` is its record count.
    """
    records = read_records(spark, export).filter(f"NOT {is_blank('record_text')}")
    source_prefix = literal(files.join(files.qualify_path(spark, export), folder, ""))
    versions_df = (
        select_files(read_listing(spark, export), folder, feed)
        .join(records.groupBy("file_id").count(), "file_id", "left")
        .selectExpr(
            "*", f"{source_prefix} || table_name AS source", "nvl(count, 0) AS size"
        )
    )
    pending_files = sorted(
        landing.filter_new_or_changed(versions_df, seen).collect(),
        key=lambda file: file.file_id,
    )
    if loadable_files := [
        file for file in pending_files if file.size and not file.skip_reason
    ]:
        _write_parts(loadable_files, records, target)
    return [
        LandingFile(
            file.file_id,
            file.source,
            file.size,
            file.modified_time,
            file.table_name,
            file.skip_reason or (None if file.size else landing.NO_ROWS),
            file.header,
            path=files.join(target, f"file={file.table_name}.csv"),
            in_parts=True,
        )
        for file in pending_files
    ]


def read_staged_files(
    spark: SparkSession, folder: str, laid_out: Sequence[LandingFile], feed: Feed
) -> DataFrame:
    """Read a feed's staged files into one DataFrame with ``table_name`` and the feed's columns.

    Columns are matched by each file's own header, ignoring case and position. Files with the same
    header share a scan, so the plan grows with the number of distinct headers rather than files.
    """
    files_by_header = defaultdict(list)
    for file in laid_out:
        if file.skip_reason is None:
            files_by_header[tuple((name or "").lower() for name in file.header)].append(
                file
            )

    def read_file_group(header: tuple[str, ...]) -> DataFrame:
        def build_field_expr(name: str) -> str:
            return f"_c{header.index(name)}" if name in header else "string(NULL)"

        reader = spark.read.option("basePath", folder)
        fields_df = landing.read_fields(
            reader, files_by_header[header], partition_by=_PART_FOLDERS
        )
        return fields_df.selectExpr(
            "left(file, length(file) - length('.csv')) AS table_name",
            *(
                f"{build_field_expr(name.lower())} AS {column}"
                for column, name in feed.headers.items()
            ),
        )

    if not files_by_header:
        return empty_frame(
            spark, ", ".join(f"{n} STRING" for n in ["table_name", *feed.columns])
        )
    return union_all(map(read_file_group, files_by_header))


def _write_parts(
    loadable_files: Sequence[Row], records: DataFrame, folder: str
) -> None:
    spark = records.sparkSession
    records = records.filter(
        f"file_id IN ({', '.join(str(file.file_id) for file in loadable_files)})"
    )
    records_per_task = (
        sum(file.size for file in loadable_files)
        // spark.sparkContext.defaultParallelism
    )
    part_size = min(max(records_per_task, MIN_RECORDS_PER_PART), MAX_RECORDS_PER_PART)

    # Number parts consecutively across all files so that each part is written by its own task.
    part_ranges, total_parts = [], 0
    for file in loadable_files:
        num_parts = math.ceil(file.size / part_size)
        part_ranges.append(
            (
                file.file_id,
                f"{file.table_name}.csv",
                file.header_line,
                total_parts,
                num_parts,
            )
        )
        total_parts += num_parts
    part_ranges_df = literal_frame(
        spark,
        part_ranges,
        "file_id BIGINT, file STRING, header_line STRING, first_part INT, parts INT",
    )

    headers_df = part_ranges_df.selectExpr(
        "file",
        "explode(sequence(first_part, first_part + parts - 1)) AS part",
        "bigint(NULL) AS record_id",
        "header_line AS line",
    )
    body_df = records.join(
        broadcast_if_small(part_ranges_df.drop("header_line")), "file_id"
    ).selectExpr(
        "file", "first_part + pmod(hash(record_id), parts)", "record_id", "record_text"
    )
    lines_df = (
        headers_df.union(body_df)
        .repartitionById(total_parts, "part")
        .sortWithinPartitions("file", "part", "record_id")
        .drop("record_id")
    )
    writer = lines_df.write.mode("append").partitionBy(*_PART_FOLDERS)
    writer.option("maxRecordsPerFile", 0).text(folder)
