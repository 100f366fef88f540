"""Tests that large tables avoid unnecessary shuffles, sorts and copies.

All rows are synthetic. Thresholds are lowered so that small inputs take the large-table code paths.
"""

import re
from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rosterlake import session
from rosterlake.jobs import repair, silver
from rosterlake.jobs.rollback import withdraw_loads
from rosterlake.operators import joins
from rosterlake.operators.narrowing import shuffle_bit_packed
from rosterlake.plans.repeats import prefiltered_staffing_metrics
from rosterlake.plans.staffing import (
    clean_staffing,
    with_silver_keys,
    clean_staffing_metrics,
    cast_to_silver_types,
    get_valid_rows,
)
from rosterlake.plans.winners import (
    SKEWED_MONTH_ROWS,
    build_day_index,
    prune_duplicates,
)
from rosterlake.reports import REPORTS
from rosterlake.sources import catalog, changes
from rosterlake.sources.feeds import HOURS, STAFFING, read_feed
from rosterlake.sources.lake import PARTITION_COLUMNS
from rosterlake.sources.lookup import Lookup
from rosterlake.sources.tables import Table
from rosterlake.streaming.monitors import monitor_quality
from rosterlake.streaming.runner import replay_in_batches
from tests.builders import (
    make_staffing_row,
    make_input_df,
    count_values,
    write_input_tables,
    write_table,
)

NEW_LOAD_TIME = datetime(2024, 9, 1)


@pytest.fixture
def written(monkeypatch, capsys):
    """Capture the physical plans of Parquet writes and return a lookup by path substring."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, *args, **options):
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(session, "MAX_CONCURRENT_JOBS", 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda substring: [plan for path, plan in plans if substring in path]


@pytest.fixture
def bronze(spark):
    return lambda *rows: make_input_df(spark, "staffing_raw", rows)


def test_large_lookup_prefilters_join_candidates(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORD", "shiftrightunsigned(_hash, 61)")
    df = spark.range(2000).selectExpr("-id AS value", "id", "'2024-04' AS year_month")
    lookup = Lookup.of(df.filter("id < 100").drop("value"))
    assert 100 < lookup.candidates(df).count() < 500
    assert count_values(lookup.hits(df)) == count_values(df.filter("id < 100"))


def test_compaction_shuffles_once(spark, lake, bronze, written):
    for provnum in "12":
        lake.staffing.append(clean_staffing(bronze(make_staffing_row(provnum=provnum))))
    prior_write_count = len(written(lake.silver))
    assert lake.staffing.compact(spark) == ["QV"]
    staging_plan, _ = written(lake.silver)[prior_write_count:]
    assert "hashpartitioning" not in staging_plan and "Sort" not in staging_plan
    assert count_values(lake.staffing.read(spark), "ccn") == {"000001": 1, "000002": 1}


def test_unchanged_rows_bypass_join_with_large_change_set(
    spark, lake, bronze, monkeypatch, capsys
):
    monkeypatch.setattr(changes, "SMALL_CHANGES_BYTES", 0)
    catalog.publish(
        lake.staffing,
        clean_staffing(bronze(make_staffing_row(), make_staffing_row(provnum="2"))),
    )
    for hours in "12":
        updates_df = clean_staffing(bronze(make_staffing_row(state=None, hrs_rn=hours)))
        lake.staffing.replace_rows(updates_df, updates_df)
    catalog.refresh(spark, lake.staffing)
    for staffing_df in (
        spark.table(lake.staffing.catalog_name),
        lake.staffing.read(spark, extras=True),
    ):
        assert count_values(staffing_df, "state", "hrs_rn") == {
            (None, 2): 1,
            ("QV", 8): 1,
        }
        staffing_df.select("hrs_rn").explain()
        assert "bit_or" in capsys.readouterr().out


def test_sparse_left_join_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORD", "shiftrightunsigned(_hash, 63)")
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    lookup_df = spark.range(50).selectExpr("nullif(id, 7) AS key", "-id AS note")
    joined_df = joins.sparse_left_join(df, lookup_df, ["key"])
    assert count_values(joined_df) == count_values(df.join(lookup_df, "key", "left"))


def test_stream_replay_writes_each_batch_separately_without_sorting(
    spark, lake, bronze, written
):
    history_df = bronze(*(make_staffing_row(provnum=str(i)) for i in range(30)))
    replay_in_batches(
        history_df, lambda stream: monitor_quality(stream, lake), batches=2
    )
    assert ["Sort" in plan for plan in written("/waiting")] == [False, False]
    assert count_values(lake.load_quality.read(spark), "row_count") == {30: 1}


@pytest.mark.parametrize("layout", PARTITION_COLUMNS)
def test_silver_write_parallelism_scales_with_row_count(
    spark, lake, bronze, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 50)
    rows = [make_staffing_row(provnum=str(i), workdate="20240531") for i in range(400)]
    rows += [
        make_staffing_row(provnum="1", workdate="20240531", state=state)
        for state in (None, "XA", "x" * 99)
    ]
    rows += [
        make_staffing_row(hrs_rn=str(hours % 70), provname=str(hours))
        for hours in range(130)
    ]
    input_dir = write_input_tables(tmp_path / "in", staffing_raw=rows)
    lake = replace(lake, bronze=input_dir, partition_column=layout)
    silver.write_staffing(spark, lake)
    expected_df = clean_staffing(bronze(*rows))
    assert count_values(
        lake.staffing.read(spark, extras=True), *expected_df.columns
    ) == count_values(expected_df)
    assert len(list(Path(lake.staffing.path).glob("*=*/*.parquet"))) >= 8


def test_hours_are_bit_packed_losslessly_for_shuffle(spark, lake, bronze, capsys):
    hours = [
        "0",
        "27.55",
        "20971.51",
        "20971.52",
        "0.005",
        "0.30000000000000004",
        "-8",
        "1e300",
    ]
    bronze_df = bronze(
        *(
            make_staffing_row(provnum=str(i), **{name: value})
            for i, (name, value) in enumerate(product(HOURS, hours))
        )
    )
    actual_df = silver.prepare_staffing_for_write(bronze_df, lake)
    expected_df = clean_staffing(bronze_df)
    actual_df.explain()
    (shuffle_input,) = re.findall(
        r"Exchange .*REPARTITION_BY_NUM.*\n(.*)", capsys.readouterr().out
    )
    assert len(re.findall(r"AS _narrow_\d+#\d+L", shuffle_input)) == 3
    assert count_values(actual_df, *expected_df.columns) == count_values(expected_df)


def test_large_rollback_deduplicates_before_semi_join(
    spark, lake, tmp_path, written, monkeypatch
):
    rows = [make_staffing_row(hrs_rn=hours) for hours in "132"] + [
        make_staffing_row(NEW_LOAD_TIME, hrs_rn="9"),
        make_staffing_row(provnum="2"),
    ]
    lake = replace(lake, bronze=write_input_tables(tmp_path / "in", staffing_raw=rows))
    silver.write_staffing(spark, lake)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    withdraw_loads(spark, lake, NEW_LOAD_TIME.date(), NEW_LOAD_TIME.date())
    (plan,) = written("/_changes/")
    assert plan.index("LeftSemi") < plan.index("partial_max")
    assert count_values(lake.staffing.read(spark), "ccn", "hrs_rn") == {
        ("000001", 3): 1,
        ("000002", 8): 1,
    }


def test_each_numeric_column_is_parsed_once(spark, tmp_path, capsys):
    rows = [make_staffing_row(hrs_rn="0.5", hrs_lpn="0.5d", hrs_cna="0.1e999")]
    bronze_df = read_feed(
        spark, write_input_tables(tmp_path, staffing_raw=rows), STAFFING
    )
    typed_df = cast_to_silver_types(bronze_df).select(
        "mdscensus", "hrs_rn", "hrs_lpn", "hrs_cna"
    )
    typed_df.explain("codegen")
    assert capsys.readouterr().out.count("Double.valueOf") == len(typed_df.columns)
    assert count_values(typed_df) == {(10, 0.5, 0, 0): 1}


@pytest.fixture
def reading_tasks(spark, tmp_path, monkeypatch):
    """Write 40 bronze files to ``tmp_path`` and record the scan's partition count at each overwrite."""
    for i in range(40):
        path = tmp_path / f"staffing_raw.parquet/{i}.parquet"
        write_table(path, "staffing_raw", [make_staffing_row(provnum=f"{i:06}")])
    partition_counts = []
    original_overwrite = Table.overwrite

    def count_and_overwrite(table, *args, **options):
        partition_counts.append(
            read_feed(spark, str(tmp_path), STAFFING).rdd.getNumPartitions()
        )
        original_overwrite(table, *args, **options)

    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 1)
    monkeypatch.setattr(Table, "overwrite", count_and_overwrite)
    return partition_counts


def test_silver_read_parallelism_scales_with_row_count(
    spark, lake, tmp_path, reading_tasks
):
    silver.write_staffing(spark, replace(lake, bronze=str(tmp_path)))
    assert reading_tasks == [40] and lake.staffing.read(spark).count() == 40
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_quarantine_replay_parallelism_scales_with_row_count(spark, lake, monkeypatch):
    quarantine_dir = Path(lake.rejected.path, "quarantine_reason=INVALID_WORK_DATE")
    for i in range(40):
        row = make_staffing_row(provnum=f"{i:06}", workdate="2024-04-01")
        write_table(quarantine_dir / f"{i}.parquet", "staffing_raw", [row])
    partition_counts = []

    def count_and_clean(df, rules):
        partition_counts.append(df.rdd.getNumPartitions())
        return clean_staffing(df, rules)

    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 1)
    monkeypatch.setattr(repair, "clean_staffing", count_and_clean)
    repair.replay_quarantine(spark, lake)
    assert partition_counts == [40] and lake.staffing.read(spark).count() == 40


def test_cross_state_deduplication_parallelism_scales_with_row_count(
    spark, lake, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 2)
    rows = [
        make_staffing_row(provnum=str(n), state=state)
        for n in range(20)
        for state in ("QV", "XA")
    ]
    lake = replace(lake, bronze=write_input_tables(tmp_path / "in", staffing_raw=rows))
    original_conf = spark.conf.getAll
    silver.write_staffing(spark, lake)
    (plan,) = written(lake.silver)
    assert re.findall(r"hashpartitioning\(ccn#\d+, workdate#\d+, (\d+)\)", plan) == [
        "20"
    ]
    assert count_values(lake.staffing.read(spark), "state") == {"XA": 20}
    assert spark.conf.getAll == original_conf


def test_only_skewed_months_need_an_extra_shuffle(bronze, lake):
    resubmitted_rows = [
        make_staffing_row(workdate=f"202404{n % 30 + 1:02}", hrs_rn=str(n))
        for n in range(300)
    ]
    skewed_rows = [
        make_staffing_row(provnum="2", hrs_rn=str(n))
        for n in range(SKEWED_MONTH_ROWS + 1)
    ]
    bronze_df = bronze(*resubmitted_rows, *skewed_rows)
    keyed_df = with_silver_keys(bronze_df)
    expected_df = clean_staffing(bronze_df)
    assert count_values(
        prune_duplicates(keyed_df, build_day_index(keyed_df)), "ccn"
    ) == {"000001": 300, "000002": 1}
    assert count_values(
        silver.prepare_staffing_for_write(bronze_df, lake), *expected_df.columns
    ) == count_values(expected_df)


def test_varying_columns_are_adjacent_in_shuffle(bronze):
    typed_df = cast_to_silver_types(bronze(make_staffing_row()))
    shuffled_columns = []

    def shuffle(packed_df):
        shuffled_columns.extend(packed_df.columns)
        return packed_df.repartition(2)

    assert count_values(shuffle_bit_packed(typed_df, HOURS, shuffle)) == count_values(
        typed_df
    )
    assert shuffled_columns[:5] == [
        "mdscensus",
        "_narrow_0",
        "_narrow_3",
        "_narrow_6",
        "workdate",
    ]


def test_prefiltering_matches_full_deduplication_for_any_duplicate_count(bronze):
    rows = [
        make_staffing_row(
            provnum=f"{n:0{copy + 1}} ",
            workdate=date,
            hrs_rn_emp=str(-copy),
            hrs_cna=str(copy),
        )
        for n, copy_counts in enumerate(product(range(5), repeat=3))
        for date, count in zip(("20240501", "20240515", "20240531"), copy_counts)
        for copy in range(count)
    ]
    dates = [
        "02400401",
        " 2400401",
        "20240401",
        "20240465",
        "20240400",
        "-0000001",
        "2024-4-1",
    ]
    rows += [make_staffing_row(provnum="odd", workdate=date) for date in (*dates, None)]
    rows += [
        make_staffing_row(provnum="census"),
        make_staffing_row(NEW_LOAD_TIME, provnum="census", mdscensus="n/a"),
        make_staffing_row(provnum=None),
    ]
    rows += [
        make_staffing_row(provnum="1234567"),
        make_staffing_row(provnum="1234568", state="XA"),
        make_staffing_row(),
        make_staffing_row(),
    ]
    bronze_df = bronze(*rows).repartition(3)
    assert count_values(prefiltered_staffing_metrics(bronze_df)) == count_values(
        clean_staffing_metrics(bronze_df)
    )


@pytest.mark.parametrize(
    "name",
    ["minimum_staffing_shortfall", "weekend_staffing_gap", "daily_hours_outliers"],
)
def test_tie_breakers_are_read_only_for_duplicate_keys(spark, tmp_path, capsys, name):
    REPORTS[name](
        spark, write_input_tables(tmp_path, staffing_raw=[make_staffing_row()])
    ).explain("formatted")
    scans = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    columns_per_scan = [set(re.findall(r"(\w+):", scan)) for scan in scans]
    assert {
        "provnum",
        "workdate",
        "mdscensus",
        "hrs_rn",
        "hrs_lpn",
        "hrs_cna",
    } in columns_per_scan
    assert sum("ingestion_timestamp" in columns for columns in columns_per_scan) == 1


def test_validation_and_filters_do_not_reparse_census(spark, tmp_path, capsys):
    rows = [
        make_staffing_row(mdscensus=census)
        for census in ("10", "0", "-1", "1e999", "n/a", None)
    ]
    bronze_df = read_feed(
        spark, write_input_tables(tmp_path, staffing_raw=rows), STAFFING
    )
    valid_df = get_valid_rows(bronze_df).filter("mdscensus <> 10").select("mdscensus")
    valid_df.explain("codegen")
    assert capsys.readouterr().out.count("Double.valueOf") == 1
    assert count_values(valid_df, "mdscensus") == {0: 1}
