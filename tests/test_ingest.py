"""Tests for ingesting landing files into bronze. All files, including malformed ones, are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlake.jobs.ingest import find_files, ingest, table_path
from rosterlake.session import overriding
from rosterlake.sources import drive
from rosterlake.sources.feeds import STAFFING, read_feed
from tests.builders import make_drive_export, count_values, write_input_tables


@pytest.fixture
def load(spark, lake, tmp_path):
    """Write files to a plain landing folder, ingest it, and return each table's status and row count."""

    def write_and_ingest(
        contents: dict[str, str], **options
    ) -> dict[str, tuple[str, int]]:
        for name, text in contents.items():
            path = tmp_path / "landing" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        report = ingest(
            spark, find_files(spark, str(tmp_path / "landing")), lake.bronze, **options
        )
        return {row.table_name: (row.status, row.row_count) for row in report.collect()}

    return write_and_ingest


@pytest.fixture
def small_blocks(spark):
    """Limit input partitions to a few lines each."""
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


def test_ingest_loads_valid_files_and_skips_invalid_ones(load, lake):
    results = load(
        {
            "beds [1].CSV": "a,b\n1,2\n1,2\n",
            "empty.csv": "",
            "header.csv": "a,b\n\n  \n",
            "same name.csv": "a\n1\n",
            "same_name.csv": "a\n2\n",
            "notes.txt": "a\n1\n",
            "drafts.csv/inner.csv": "a\n1\n",
        }
    )
    assert results == {
        "beds__1_": ("LOADED", 2),
        "empty": ("NO_COLUMNS", 0),
        "header": ("NO_ROWS", 0),
        "same_name": ("NAME_COLLISION", 0),
    }
    assert [path.name for path in Path(lake.bronze).iterdir()] == ["beds__1_"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("remark", ['a, "b"', 'a\n\n"b",\n'])
def test_bronze_preserves_raw_values(spark, load, lake, line_end, remark):
    quoted = '"' + remark.replace('"', '""') + '"'
    lines = [
        "﻿Key,City/Town,Remark",
        f"007, É ,{quoted}",
        "",
        "   ",
        "8",
        '9,"",,extra',
        " ,",
    ]
    assert load({"t.csv": line_end.join(lines)}) == {"t": ("LOADED", 4)}
    bronze_df = spark.read.parquet(table_path(lake.bronze, "t"))
    assert set(count_values(bronze_df, "Key", "City/Town", "Remark")) == {
        ("007", " É ", remark),
        ("8", None, None),
        ("9", None, None),
        (" ", None, None),
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_spanning_input_splits_are_reassembled(
    spark, load, lake, small_blocks, line_end
):
    rng = random.Random(6)
    rows = [
        tuple(
            "".join(rng.choices('aé ,"\n', k=rng.randrange(7))) or None
            for _ in range(3)
        )
        for _ in range(300)
    ]
    rows += [("long", "line\r\n" * 200, None), *rows[:5], ("a", "b\nc", "d")]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [(), ("a", "b\nc", "d"), (), *rows, [" "]]
    )

    assert load({"t.csv": "\ufeff" + buffer.getvalue()}) == {"t": ("LOADED", len(rows))}
    bronze_df = spark.read.parquet(table_path(lake.bronze, "t"))
    normalized_rows = (
        tuple(field and field.replace("\r\n", "\n") for field in row) for row in rows
    )
    assert count_values(bronze_df, "a", "b\nc", "d") == Counter(normalized_rows)


def test_unescaped_quotes_do_not_merge_records(spark, load, lake, small_blocks):
    assert load({"t.csv": 'a,b\n1,a 5" gap\n2,none\n3,a 6" gap\n'}) == {
        "t": ("LOADED", 3)
    }


@pytest.mark.parametrize("block_bytes", ["16", "128m"])
def test_parsing_is_independent_of_split_size_and_line_endings(
    spark, load, lake, block_bytes
):
    lines = [
        "a,b",
        '1,"Oak" ',
        '2,a 5" gap',
        '3,"x',
        "",
        'y"',
        '4,"never closed',
        "5,on its own",
    ]
    line_endings = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
    contents = {
        f"{name} %20é.csv": eol.join(lines) for name, eol in line_endings.items()
    }
    contents |= {
        f"{name}.csv": eol.join(lines[:3]) + eol for name, eol in line_endings.items()
    }
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        results = load(contents)
    expected = ["Oak", 'a 5" gap', "x\n\ny", "never closed", "on its own"]
    for name in results:
        bronze_rows = (
            spark.read.parquet(table_path(lake.bronze, name)).orderBy("a").collect()
        )
        assert [row.b for row in bronze_rows] == (
            expected[:2] if name in line_endings else expected
        )


@pytest.mark.parametrize("block_bytes", ["500", "128m"])
def test_header_is_detected_after_leading_blank_lines(spark, load, block_bytes):
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert load({"t.csv": "\n" * 2000 + "a,b\n1,2\n"}) == {"t": ("LOADED", 1)}


def test_header_is_parsed_like_a_record(spark, load, lake):
    line = '"Oak" ,"a, ""b""",a 5" gap,'
    assert load({"t.csv": f"{line}\n{line}\n", "wider.csv": "a,b,c,d,e\n"})["t"] == (
        "LOADED",
        1,
    )
    bronze_df = spark.read.parquet(table_path(lake.bronze, "t"))
    assert bronze_df.columns[:5] == [
        *bronze_df.first()[:3],
        "column_4",
        "source_file_name",
    ]


def test_oversized_line_does_not_block_other_files(load):
    results = load({"blob.csv": "x" * 200_000, "t.csv": "a\n1\n"})
    assert results == {"blob": ("NO_ROWS", 0), "t": ("LOADED", 1)}


def test_folder_with_only_empty_files_is_reported(load):
    assert load({"empty.csv": ""}) == {"empty": ("NO_COLUMNS", 0)}


def test_hidden_files_ignored_by_spark_are_reported(load):
    results = load({"_under.csv": "a\n1\n", ".dot.csv": "a\n1\n"})
    assert results == dict.fromkeys(["_under", ".dot"], ("HIDDEN_NAME", 0))


def test_file_discovery_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_jobs(file_count: int) -> int:
        for i in range(file_count):
            (tmp_path / f"{i}.csv").write_text('a\n"1\n2"\n' if i % 2 else "a\n1\n")
        job_group = f"{tmp_path}/{file_count}"
        spark.sparkContext.setJobGroup(job_group, "inspection")
        assert len(find_files(spark, str(tmp_path))) == file_count
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(2) == count_jobs(40)


def test_bronze_is_snappy_parquet_with_lineage(spark, load, lake, tmp_path):
    start = datetime.now(UTC).replace(tzinfo=None)
    load({"t 1.csv": "a,A,ingestion_date,\n1,2,3,4\n"})
    path = table_path(lake.bronze, "t_1")
    row = spark.read.parquet(path).first()
    assert (row.a, row.A_2, row.ingestion_date_3, row.column_4) == ("1", "2", "3", "4")
    assert row.source_file_name == f"file:{tmp_path}/landing/t 1.csv"
    assert start <= row.ingestion_timestamp <= datetime.now(UTC).replace(tzinfo=None)
    assert row.ingestion_date == str(row.ingestion_timestamp.date())
    metadata = pq.read_metadata(next(Path(path).glob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "SNAPPY"


def test_reingest_overwrites_table_unless_file_has_no_rows(spark, load, lake):
    for text in ("a\nold\n", "a\nnew\n", "a\n"):
        load({"t.csv": text})
    assert count_values(spark.read.parquet(table_path(lake.bronze, "t")), "a") == {
        "new": 1
    }


def test_schema_inference_applies_only_to_non_feed_tables(spark, load, lake):
    text = "provnum,Count Date,Share,provnum\n007,2024-01-02,1,a\n8,,1.5\n"
    load({"beds.csv": text, "PBJ_Daily_Nurse_Staffing.csv": text}, infer_types=True)
    assert spark.read.parquet(table_path(lake.bronze, "beds")).dtypes[:4] == [
        ("provnum", "int"),
        ("Count Date", "date"),
        ("Share", "double"),
        ("provnum_4", "string"),
    ]
    assert set(count_values(read_feed(spark, lake.bronze, STAFFING), "provnum")) == {
        "007",
        "8",
    }


def test_folder_without_csv_files_raises(load):
    with pytest.raises(FileNotFoundError):
        load({"notes.txt": "x"})


@pytest.mark.parametrize("name", ["", ".", "..", "_hidden"])
def test_table_path_prevents_traversal_and_hidden_folders(name):
    table_dir = Path(table_path("/lake/bronze", name)).resolve()
    assert table_dir.parent == Path("/lake/bronze") and table_dir.name[0].isalpha()


@pytest.mark.parametrize("extras", [False, True])
def test_read_feed_unions_tables_with_schema_drift(spark, load, lake, extras):
    load(
        {
            "PBJ_Daily_Nurse_Staffing_1.csv": "PROVNUM,STATE\n1,QV\n",
            "PBJ_Daily_Nurse_Staffing_2.csv": "Batch No.,CCN,Provnum\n7,x,2\n",
            "other.csv": "provnum\n3\n",
        }
    )
    feed_df = read_feed(spark, lake.bronze, STAFFING, extras)
    assert set(count_values(feed_df, "provnum", "state", "cy_qtr")) == {
        ("1", "QV", None),
        ("2", None, None),
    }
    assert feed_df.columns[len(STAFFING.types) :] == (
        ["batch_no", "ccn_2"] if extras else []
    )


def test_large_drive_file_is_split_into_parts_with_headers(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(drive, "MIN_RECORDS_PER_PART", 10)
    records = [f'{i},"two\nlines"' for i in range(500)]
    drive_file = {"file_name": "big.csv", "header_line": "n,text", "records": records}
    landing_files = find_files(
        spark, write_input_tables(tmp_path / "export", **make_drive_export(drive_file))
    )

    parts = list(Path(landing_files[0].path.removeprefix("file:")).rglob("part-*"))
    assert len(parts) > 1
    assert all(part.read_text().startswith("n,text\n") for part in parts)
    ingest(spark, landing_files, lake.bronze)
    bronze_df = spark.read.parquet(table_path(lake.bronze, "big"))
    assert count_values(bronze_df, "n", "text") == dict.fromkeys(
        map(tuple, csv.reader(records)), 1
    )
