"""Tests for Parquet table writes, row replacement and compaction."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlake.jobs.crawl import crawl
from rosterlake.sources import catalog, changes, tables
from rosterlake.sources.changes import Changes
from rosterlake.sources.tables import Table
from tests.builders import columns, count_values

SCHEMA = "key STRING, state STRING, year_month STRING, value BIGINT"


@pytest.fixture(params=["state", "year_month"])
def table(request, lake):
    layout = (request.param,), ("year_month", "key"), ("key",)
    return Table(lake.silver, lake.database("silver"), "t", SCHEMA, *layout)


@pytest.fixture
def rows(spark):
    """Return a key=value DataFrame factory; each key's first letter is its state and year_month."""

    def build_df(**values):
        partition_values = [key[0] for key in values]
        return columns(
            spark,
            key=values,
            state=partition_values,
            year_month=partition_values,
            value=values.values(),
        )

    return build_df


def stored(spark, table) -> dict:
    stored_rows = table.read(spark).select("key", "value").collect()
    assert len(stored_rows) == len(dict(stored_rows))
    return dict(stored_rows)


def list_data_files(table: Table, partition: str) -> set[Path]:
    return set(
        Path(table.path, f"{table.partition_by[0]}={partition}").glob("*.parquet")
    )


def test_replace_rows_does_not_rewrite_files_until_compaction(spark, table, rows):
    table.overwrite(rows(a1=1, a2=1, b1=1, c1=1, d1=1, e1=1, e2=1))
    files_before = {
        partition: list_data_files(table, partition) for partition in "abcde"
    }
    table.replace_rows(rows(a1=0, d1=0, e1=0, e2=0, z9=0), rows(a1=2, b2=2, f1=2, g1=2))
    table.replace_rows(rows(a1=0, g1=0), rows(a1=3, e2=3))
    expected = {"a1": 3, "a2": 1, "b1": 1, "b2": 2, "c1": 1, "e2": 3, "f1": 2}
    assert stored(spark, table) == expected
    assert all(
        list_data_files(table, partition) == paths
        for partition, paths in files_before.items()
    )

    crawl(spark, table.root, table.database)
    catalog_counts = count_values(spark.table(table.catalog_name), "key", "value")
    assert catalog_counts == dict.fromkeys(expected.items(), 1)

    assert (
        table.compact(spark) == list("abdefg")
        and list_data_files(table, "c") == files_before["c"]
    )
    catalog.refresh(spark, table)
    assert (
        catalog.describe(spark, table.catalog_name).partition_by == table.partition_by
    )
    assert (
        count_values(spark.table(table.catalog_name), "key", "value") == catalog_counts
    )
    file_row_counts = (
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )
    assert sum(file_row_counts) == len(expected)


def test_compaction_preserves_change_files_from_other_runs(
    spark, table, rows, monkeypatch, caplog
):
    table.overwrite(rows(a1=1, b1=1))
    with monkeypatch.context() as patch:
        patch.setattr(changes, "_own_marker", lambda _: "_by-another-application")
        table.replace_rows(rows(a1=0), rows(a1=2))
    changes_dir = Path(table.changes(spark).path)
    other_run_files = set(changes_dir.rglob("*.parquet"))
    table.replace_rows(rows(a1=0), rows(a1=3))

    assert table.compact(spark) == ["a"] and stored(spark, table) == {"a1": 3, "b1": 1}
    assert (
        other_run_files
        and set(changes_dir.rglob("*.parquet")) == other_run_files
        and str(changes_dir) in caplog.text
    )
    shutil.rmtree(changes_dir)
    assert table.compact(spark) == [] and stored(spark, table) == {"a1": 3, "b1": 1}


def test_change_limit_triggers_auto_compaction(spark, table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 1)
    for value in range(4):
        table.replace_rows(rows(a1=0), rows(a1=value))
    assert stored(spark, table) == {"a1": 3} and table.changes(spark).count == 1


def test_uncommitted_change_is_ignored_and_overwritten(spark, table, rows):
    table.overwrite(rows(a1=1, b1=1))
    table.replace_rows(rows(a1=0), rows(a1=2))
    next(Path(table.changes(spark).path).rglob("_SUCCESS")).unlink()
    assert stored(spark, table) == {"a1": 1, "b1": 1}
    table.replace_rows(rows(b1=0), rows(b1=3))
    assert stored(spark, table) == {"a1": 1, "b1": 3}


@pytest.mark.parametrize("others", [[], ["a"]])
def test_values_invalid_in_partition_paths_are_preserved(spark, table, others):
    partition_values = ["é" * 300, "__HIVE_DEFAULT_PARTITION__", *others]
    input_df = columns(
        spark,
        key=partition_values,
        state=partition_values,
        year_month=partition_values,
        value=range(len(partition_values)),
    )
    catalog.publish(table, input_df)
    assert count_values(
        spark.table(table.catalog_name), *input_df.columns
    ) == count_values(input_df)
    assert table.compact(spark) == [] and count_values(
        table.read(spark), *input_df.columns
    ) == count_values(input_df)


def test_read_months_returns_only_requested_months(spark, table, rows):
    table.overwrite(rows(a1=1, b1=2, c1=3))
    for extras in (False, True):
        assert set(
            count_values(table.read_months(spark, ["a", "c", "x"], extras), "key")
        ) == {"a1", "c1"}
        assert table.read_months(spark, [], extras).count() == 0


def test_temporary_files_from_aborted_append_are_not_committed(spark, table, rows):
    table = replace(table, key=())
    table.append(rows(a1=1))
    (committed_file,) = list_data_files(table, "a")
    task_dir = Path(
        table.path,
        "_temporary/0/task_202401010000_0001_m_000000",
        committed_file.parent.name,
    )
    task_dir.mkdir(parents=True)
    shutil.copy(committed_file, task_dir / "part-00000-killed.snappy.parquet")

    table.append(rows(a2=2))
    assert count_values(table.read(spark), "key") == {"a1": 1, "a2": 1}


@pytest.mark.parametrize("key", [("key",), ()])
@pytest.mark.parametrize("owner, step", [(Table, "_swap_in"), (Changes, "start")])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, lake, rows, monkeypatch, key, owner, step
):
    def delete_partition_and_fail(*_):
        # Simulate a crash after Spark deletes a partition but before it moves the replacement in.
        shutil.rmtree(Path(table.path, "state=a"))
        raise ConnectionError("made-up outage")

    table = Table(lake.silver, "unused", "t", SCHEMA, ("state",), key=key)
    table.overwrite(rows(a1=1, b1=1, c1=1))
    table.append(rows(a2=2, b2=2))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, delete_partition_and_fail)
        table.compact(spark)
    expected = {"a1": 1, "a2": 2, "b1": 1, "b2": 2, "c1": 1}
    assert stored(spark, table) == expected

    table.append(rows(a3=3))
    table.compact(spark)
    assert (
        stored(spark, table) == expected | {"a3": 3} and table.changes(spark).count == 0
    )


def test_append_rejects_mismatched_partitioning(spark, table, rows):
    replace(table, partition_by=("key",)).overwrite(rows(a1=1))
    with pytest.raises(ValueError, match="is partitioned by"):
        table.append(rows(a2=2))
    table.overwrite(rows(a2=2))
    assert stored(spark, table) == {"a2": 2}


def test_large_partition_is_split_into_sorted_files(spark, table):
    partition_expr = "if(id % 10 = 0, 'b', 'a')"
    table.overwrite(
        spark.range(200_000).selectExpr(
            "md5(string(id)) key",
            f"{partition_expr} state",
            f"{partition_expr} year_month",
            "id value",
        )
    )
    arrow_tables = (pq.ParquetFile(path).read() for path in list_data_files(table, "a"))
    keys_per_file = sorted(
        arrow_table["key"].to_pylist() for arrow_table in arrow_tables
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 2 and len(keys) == 180_000 and keys == sorted(keys)


def test_compaction_rewrites_only_fragmented_partitions(spark, table, rows):
    table = replace(table, key=())
    assert table.compact(spark) == []
    table.append(rows(b1=0))
    for i in range(4):
        table.append(rows(**{f"a{i}": i}).selectExpr("*", "'kept' AS remark"))
    counts_before = count_values(table.read(spark, extras=True), "key", "remark")
    unfragmented_files = list_data_files(table, "b")

    assert table.compact(spark) == ["a"]
    assert (
        len(list_data_files(table, "a")) == 1
        and list_data_files(table, "b") == unfragmented_files
    )
    assert (
        count_values(table.read(spark, extras=True), "key", "remark") == counts_before
    )
    assert table.compact(spark) == []


def test_compaction_writes_files_near_target_size(spark, table):
    partition_expr = "if(id % 100 = 0, 'b', 'a')"
    target_bytes = 200_000
    table.overwrite(
        spark.range(100_000).selectExpr(
            "md5(string(id)) key",
            f"{partition_expr} state",
            f"{partition_expr} year_month",
            "id value",
        )
    )
    assert "a" in table.compact(spark, target_bytes)
    file_sizes = [path.stat().st_size for path in list_data_files(table, "a")]
    assert target_bytes / 2 < min(file_sizes) and max(file_sizes) < 2 * target_bytes
    assert (
        table.compact(spark, target_bytes) == []
        and table.read(spark).count() == 100_000
    )
