"""Streaming tests with synthetic late-arriving rows, duplicates and failures."""

from datetime import date, datetime
from itertools import count

import pytest
from rosterlake.sources import drive
from rosterlake.sources.feeds import STAFFING, read_feed
from rosterlake.streaming.bronze import load_records
from rosterlake.streaming.monitors import monitor_quality
from rosterlake.streaming.runner import read_parquet_stream
from tests.builders import (
    make_staffing_row,
    make_drive_export,
    make_input_df,
    count_values,
    write_table,
)

OLD = datetime(2024, 4, 3)
NEW = datetime(2024, 9, 1)


class FileStreamHarness:
    """A file stream source that runs a job once after each input file is written."""

    def __init__(self, spark, root, table="staffing_raw", schema=STAFFING.schema):
        self._folder = root / "inbox"
        self._checkpoint = root / "checkpoint"
        self._table, self._numbers = table, count()
        self._folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self._folder), schema)

    def deliver(self, job, *rows):
        write_table(self._folder / f"{next(self._numbers)}.parquet", self._table, rows)
        self.resume(job)

    def resume(self, job):
        job.run(str(self._checkpoint))

    def has_state(self) -> bool:
        return (self._checkpoint / "state").exists()

    def repeat_last_batch(self, job):
        """Replay the last batch, simulating a crash between the sink write and checkpoint commit."""
        commits_dir = self._checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.resume(job)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def test_quality_monitor_aggregates_late_rows_by_load_date(spark, lake, inbox):
    job = monitor_quality(inbox.stream, lake)
    inbox.deliver(job, make_staffing_row(OLD), make_staffing_row(NEW, provnum=""))
    inbox.deliver(job, make_staffing_row(OLD, workdate="20240404"))
    inbox.repeat_last_batch(job)
    assert count_values(spark.table(lake.load_quality.catalog_name)) == {
        (OLD.date(), 2, 0, 0, 0, 0, 0.5, 2): 1,
        (NEW.date(), 1, 1, 0, 0, 100, None, None): 1,
    }


def test_records_are_written_to_bronze_exactly_once(spark, lake, tmp_path):
    first_file = "PBJ_Daily_Nurse_Staffing_1"
    second_file = "PBJ_Daily_Nurse_Staffing_2"
    export = make_drive_export(
        {"file_name": first_file, "header_line": "PROVNUM,x", "records": ["1"] * 2},
        {"file_name": second_file, "header_line": "x,provnum", "records": ["0,2"]},
        {"file_name": "other", "header_line": "provnum", "records": ["3"]},
    )
    harness = FileStreamHarness(
        spark, tmp_path, "landing_records", drive.RECORDS_SCHEMA
    )
    files_df = make_input_df(spark, "landing_files", export["landing_files"])
    selected_files = drive.select_files(files_df, feed=STAFFING)
    table = lake.streamed_staffing
    job = load_records(harness.stream, selected_files, STAFFING, table.path)

    first_record, *remaining_records = export["landing_records"]
    harness.deliver(
        job, first_record, {"record_id": 99, "file_id": 99, "record_text": "unlisted"}
    )
    harness.deliver(job, *remaining_records)
    harness.repeat_last_batch(job)
    ingested_df = table.read(spark).dropna(subset="ingestion_date")
    assert count_values(ingested_df, "provnum", "source_file_name") == {
        ("1", first_file): 2,
        ("2", second_file): 1,
    }
    silver_input_df = read_feed(spark, lake.bronze, STAFFING, extras=True)
    assert count_values(silver_input_df, "provnum") == {"1": 2, "2": 1}
