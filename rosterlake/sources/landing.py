"""CSV files in the landing zone: table naming, skip rules and reading."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.csv_fields import split_csv_fields
from rosterlake.functions.sql import ddl, aliased_columns
from rosterlake.operators.cleaning import cast_to_inferred_types
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.sources import files, multiline, scratch
from rosterlake.sources.feeds import (
    LINEAGE_COLUMNS,
    MODIFIED_TIME,
    deduplicate_column_names,
)
from rosterlake.sources.frames import literal_frame

NAME_COLLISION = "NAME_COLLISION"
NO_COLUMNS = "NO_COLUMNS"
NO_ROWS = "NO_ROWS"
# Spark ignores files whose names start with an underscore or a dot.
HIDDEN_NAME = "HIDDEN_NAME"

# Columns that uniquely identify a version of a file.
FILE_VERSION_COLUMNS = {
    "source": "STRING",
    "size": "BIGINT",
    "modified_time": "TIMESTAMP_NTZ",
}

_CSV_OPTIONS = {"escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE"}
_TABLE_NAME = r"regexp_replace(regexp_replace(file_name, r'[^A-Za-z0-9._-]', '_'), r'(?i)\.csv\z', '')"


@dataclass(frozen=True)
class LandingFile:
    """A landing file, with its full ``source`` path and the location to read its records from.

    ``path`` is the file itself if Spark can split it by line. With ``in_parts`` it is a folder of
    small files that each have the header. With ``as_records`` it is a Parquet table of complete
    records. ``folder`` is set only for files from outside the default folder.
    """

    file_id: int
    source: str
    size: int
    modified_time: datetime
    table_name: str
    skip_reason: str | None
    header: Sequence[str | None] = ()
    path: str = ""
    in_parts: bool = False
    as_records: bool = False
    folder: str | None = None

    @property
    def bronze_name(self) -> str:
        """The table name, suffixed with a hash of ``folder``, if set, to avoid name collisions."""
        if self.folder is None:
            return self.table_name
        return (
            f"{self.table_name}~{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )


def classify_files(
    listing: DataFrame, has_no_header: str = "size(header) = 0"
) -> DataFrame:
    """Add the ``table_name`` for each ``file_name``, and a ``skip_reason`` if it can't be loaded.

    Files whose sanitized names collide would overwrite each other, so all of them are skipped.
    """
    return listing.selectExpr("*", f"{_TABLE_NAME} AS table_name").selectExpr(
        "*",
        f"CASE WHEN count(*) OVER (PARTITION BY table_name) > 1 THEN '{NAME_COLLISION}'"
        f" WHEN {has_no_header} THEN '{NO_COLUMNS}' END AS skip_reason",
    )


def filter_new_or_changed(listing: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Return the listed files that are new or changed, given the versions already ``seen``."""
    return (
        listing
        if seen is None
        else listing.join(seen, list(FILE_VERSION_COLUMNS), "anti")
    )


def list_folder(
    spark: SparkSession, folder: str, seen: DataFrame | None = None
) -> list[LandingFile]:
    """List the new or changed ``.csv`` files directly inside a folder, numbered in name order.

    Files are inspected in one batch, so the number of Spark jobs does not grow with the file count.
    """
    csv_files = sorted(
        file
        for file in files.iter_file_metadata(spark, folder)
        if file[0][-4:].lower() == ".csv"
    )
    listing = literal_frame(
        spark,
        [(file_id, *file) for file_id, file in enumerate(csv_files, start=1)],
        f"file_id BIGINT, file_name STRING, {ddl(FILE_VERSION_COLUMNS)}",
    )
    pending = (
        filter_new_or_changed(classify_files(listing, has_no_header="false"), seen)
        .orderBy("file_id")
        .collect()
    )
    readable = [
        f for f in pending if not f.skip_reason and not files.is_hidden(f.file_name)
    ]
    content_fields = _inspect_files(spark, readable) if readable else {}

    def to_landing_file(file: Row) -> LandingFile:
        fields = file.asDict()
        default_reason = (
            HIDDEN_NAME if files.is_hidden(fields.pop("file_name")) else NO_COLUMNS
        )
        skip_fields = {"skip_reason": file.skip_reason or default_reason}
        return LandingFile(**fields | content_fields.get(file.file_name, skip_fields))

    return list(map(to_landing_file, pending))


def read_csv(
    spark: SparkSession, file: LandingFile, infer_types: bool = False
) -> DataFrame:
    """Read a file's data records, using its header for the column names.

    Without ``infer_types``, values stay strings, which saves a pass and preserves leading zeros.
    Empty fields become null, short records are padded with nulls and extra fields are dropped.
    """
    if file.as_records:
        records = spark.read.schema("value STRING").parquet(file.path)
        fields = records.select(_parse_fields(len(file.header))).select("fields.*")
    else:
        fields = read_fields(spark.read.option("recursiveFileLookup", True), [file])
    if infer_types:
        fields = cast_to_inferred_types(fields)
    return fields.toDF(
        *deduplicate_column_names(file.header, taken=[*LINEAGE_COLUMNS, MODIFIED_TIME])
    )


def read_fields(
    reader: DataFrameReader,
    landing_files: Sequence[LandingFile],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the data records of files that share a header into columns ``_c0``, ``_c1``, etc."""
    num_columns = len(landing_files[0].header)
    # In multi-line mode, Spark parses a line of spaces as a record. Pad the schema to at least two
    # columns so that such a record is malformed and its raw text appears in `_ragged`.
    header = [*landing_files[0].header, *[None] * (2 - num_columns)]
    names = [f"_c{position}" for position in range(len(header))]
    schema_columns = [
        *deduplicate_column_names(header, taken=["_ragged", *partition_by]),
        "_ragged",
    ]
    records = reader.csv(
        [files.escape_globs(file.path) for file in landing_files],
        schema=ddl(dict.fromkeys(schema_columns, "STRING")),
        header=True,
        multiLine=any(file.in_parts for file in landing_files),
        columnNameOfCorruptRecord="_ragged",
        **_CSV_OPTIONS,
    ).toDF(*names, "_ragged", *partition_by)
    is_blank_line = r"trim(_c0) = '' AND btrim(_ragged, ' \r\n') = ''"
    return records.filter(f"({is_blank_line}) IS NOT TRUE").drop(
        "_ragged", *names[num_columns:]
    )


def _parse_fields(num_columns: int) -> Column:
    """Parse the first ``num_columns`` fields of the record in ``value`` as a ``fields`` struct."""
    schema = ddl({f"_c{position}": "STRING" for position in range(num_columns)})
    return F.from_csv("value", schema, _CSV_OPTIONS).alias("fields")


def _inspect_files(spark: SparkSession, listed_files: Sequence[Row]) -> dict[str, dict]:
    """Map each non-blank file's name to its content-dependent :class:`LandingFile` fields."""
    by_name = {file.file_name: file for file in listed_files}
    summaries = _summarize_files(
        multiline.read_lines(spark, [file.source for file in listed_files])
    )
    locations = {name: {"path": by_name[name].source} for name in summaries}
    if unsplittable := [
        by_name[name] for name, summary in summaries.items() if not summary.is_plain
    ]:
        lines = multiline.read_lines(spark, [file.source for file in unsplittable])
        records = scratch.materialize(
            multiline.assemble_records(lines).filter(multiline.IS_NON_BLANK)
        )
        record_summaries = _summarize_files(records)
        folder = _store_data_records(
            records, {by_name[n].file_id: record_summaries[n] for n in record_summaries}
        )
        summaries |= record_summaries
        for file in unsplittable:
            path = files.join(folder, f"file_id={file.file_id}")
            locations[file.file_name] = {"path": path, "as_records": True}
    headers = _parse_headers(spark, summaries)
    return {
        name: {
            "header": headers[name],
            "skip_reason": None if summary.filled > 1 else NO_ROWS,
            **locations[name],
        }
        for name, summary in summaries.items()
    }


def _parse_headers(
    spark: SparkSession, summaries: dict[str, Row]
) -> dict[str, list[str | None]]:
    """Parse each file's column names with the same parser used for its data records."""
    raw_headers = [(name, summary.first.value) for name, summary in summaries.items()]
    headers = literal_frame(spark, raw_headers, "name STRING, value STRING").select(
        "*", *aliased_columns(width=f"size({split_csv_fields('value')})")
    )
    (max_width,) = headers.selectExpr("nvl(max(width), 1)").first()
    parsed = headers.select("name", "width", _parse_fields(max_width)).collect()
    return {name: list(fields[:width]) for name, width, fields in parsed}


def _summarize_files(lines: DataFrame) -> dict[str, Row]:
    """Return each file's first non-blank line, non-blank line count and ``is_plain`` flag.

    A file ``is_plain`` if Spark can split it: the header is on line one and no record spans lines.
    """
    first_line = f"min(struct(position, value)) FILTER (WHERE {multiline.IS_NON_BLANK})"
    aggregates = aliased_columns(
        first=first_line,
        filled=f"count_if({multiline.IS_NON_BLANK})",
        is_plain=f"({first_line}).position = min(position) AND NOT bool_or({multiline.OPENS_QUOTED_FIELD})",
    )
    per_file = lines.groupBy("file").agg(*aggregates).filter("filled > 0")
    return {unquote(summary.file): summary for summary in per_file.collect()}


def _store_data_records(records: DataFrame, summaries: dict[int, Row]) -> str:
    """Write the non-header records to a scratch folder, partitioned by ``file_id``."""
    spark = records.sparkSession
    headers = literal_frame(
        spark,
        [
            (file_id, row.file, row.first.position.asDict())
            for file_id, row in summaries.items()
        ],
        "file_id BIGINT, file STRING, header STRUCT<block: BIGINT, line: BIGINT>",
    )
    data = records.join(broadcast_if_small(headers), "file").filter(
        "position <> header"
    )
    folder = files.join(scratch.create_scratch_folder(spark), "records")
    data.select("file_id", "value").write.partitionBy("file_id").parquet(folder)
    return folder
