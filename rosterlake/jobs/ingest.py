"""Ingest each landing CSV file into its own bronze Parquet table, with lineage columns."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from rosterlake.functions.sql import literal, aliased_columns
from rosterlake.session import map_concurrently
from rosterlake.sources import drive, files, landing, scratch
from rosterlake.sources.feeds import FEEDS, MODIFIED_TIME, Feed
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.lake import Lake
from rosterlake.sources.landing import LandingFile

LOADED = "LOADED"

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The ingestion result for a single file."""

    file_id: int
    table_name: str
    status: str
    column_count: int = 0
    row_count: int = 0


def find_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = (),
    feed: Feed | None = None,
    seen: DataFrame | None = None,
) -> list[LandingFile]:
    """List pending files under ``root``, optionally for one feed, excluding versions in ``seen``.

    The root contains either CSV files or a shared drive export, whose files are first staged as
    CSV in a scratch folder. ``folders`` lists subfolders to scan instead of the root itself or
    the drive's inbox. Name collisions are scoped to a single folder.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is no landing folder at {root}")
    is_export = files.exists(spark, files.join(root, drive.LISTING_FILE))
    default_folder = drive.INBOX if is_export else "."

    def scan_folder(folder: str) -> list[LandingFile]:
        if is_export:
            candidates = drive.stage_files(
                spark, root, scratch.create_scratch_folder(spark), folder, feed, seen
            )
        else:
            candidates = landing.list_folder(spark, files.join(root, folder), seen)
        return [
            replace(file, folder=None if folder == default_folder else folder)
            for file in candidates
            if feed is None or feed.owns(file.table_name)
        ]

    return list(
        chain(
            *map_concurrently(
                spark, scan_folder, dict.fromkeys(folders or [default_folder])
            )
        )
    )


def record_applied(
    spark: SparkSession, lake: Lake, applied_files: Sequence[LandingFile]
) -> None:
    """Record files as applied to gold. Those with colliding or hidden names are retried later."""
    versions = [
        (file.source, file.size, file.modified_time)
        for file in applied_files
        if file.skip_reason not in (landing.NAME_COLLISION, landing.HIDDEN_NAME)
    ]
    if versions:
        lake.applied_files.append(
            literal_frame(spark, versions, lake.applied_files.schema)
        )


def load_files(
    spark: SparkSession,
    pending_files: Sequence[LandingFile],
    bronze: str,
    infer_types: bool = False,
) -> list[IngestResult]:
    """Load files concurrently. A skipped file leaves any existing table of that name unchanged.

    With ``infer_types``, bronze-only files get typed columns at the cost of a second pass. Feed
    files always keep string columns because inference would drop leading zeros.
    """
    ingested_at = datetime.now(UTC).replace(tzinfo=None)

    def load_file(file: LandingFile) -> IngestResult:
        should_infer = infer_types and not any(
            feed.owns(file.table_name) for feed in FEEDS
        )
        result = _load(spark, file, bronze, ingested_at, should_infer)
        log.info("%s: %s, %d rows", result.table_name, result.status, result.row_count)
        return result

    return map_concurrently(spark, load_file, pending_files)


def ingest(
    spark: SparkSession,
    pending_files: Sequence[LandingFile],
    bronze: str,
    infer_types: bool = False,
) -> DataFrame:
    """Run :func:`load_files` and report each file's load statistics or skip reason.

    An empty file list raises an error because it suggests a wrong path or missing permissions.
    """
    if not pending_files:
        raise FileNotFoundError("The landing folder holds no CSV file")
    results = load_files(spark, pending_files, bronze, infer_types)
    total_rows = sum(result.row_count for result in results)
    return literal_frame(
        spark,
        [(*result, total_rows) for result in results],
        "file_id BIGINT, table_name STRING, status STRING, column_count INT, row_count BIGINT,"
        " total_rows BIGINT",
    )


def table_path(bronze: str, table_name: str) -> str:
    """Return the path of a bronze table.

    Table names come from suppliers. A name such as ``..`` would allow path traversal, and Spark
    ignores paths starting with a dot or underscore, so these names get a reserved prefix.
    """
    return files.join(
        bronze, table_name if table_name[:1].isalnum() else f"table~{table_name}"
    )


def _load(
    spark: SparkSession,
    file: LandingFile,
    bronze: str,
    ingested_at: datetime,
    infer_types: bool,
) -> IngestResult:
    if file.skip_reason:
        return IngestResult(file.file_id, file.table_name, file.skip_reason)
    source_df = landing.read_csv(spark, file, infer_types)
    observation = Observation()
    bronze_df = source_df.observe(
        observation, *aliased_columns(rows="count(*)")
    ).selectExpr(
        "*",
        f"{literal(file.source)} AS source_file_name",
        f"TIMESTAMP_NTZ '{ingested_at}' AS ingestion_timestamp",
        f"'{ingested_at.date()}' AS ingestion_date",
        f"TIMESTAMP_NTZ '{file.modified_time}' AS {MODIFIED_TIME}",
    )
    bronze_df.write.parquet(
        table_path(bronze, file.bronze_name), "overwrite", compression="snappy"
    )
    return IngestResult(
        file.file_id, file.table_name, LOADED, len(file.header), observation.get["rows"]
    )
