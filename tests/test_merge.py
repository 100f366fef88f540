"""Tests for merging deliveries into silver and refreshing the affected months."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from rosterlake.jobs import update
from rosterlake.jobs.workflow import run_workflow
from rosterlake.plans.monthly import build_monthly_fact
from rosterlake.plans.staffing import clean_staffing
from rosterlake.sources import catalog
from rosterlake.sources.tables import Table
from tests.builders import make_staffing_row, make_input_df, count_values, write_table

OLD, NEW, NEWEST = (datetime(2024, month, 15) for month in (4, 6, 7))


@pytest.fixture
def store(spark, lake):
    def seed_tables(*rows):
        staffing_df = clean_staffing(make_input_df(spark, "staffing_raw", rows))
        lake.staffing.overwrite(staffing_df)
        catalog.publish(lake.fact, build_monthly_fact(staffing_df))

    return seed_tables


def stop(*_):
    raise ConnectionError("made-up outage")


def list_data_files(table: Table, state: str) -> set[Path]:
    return set(Path(table.path, f"state={state}").rglob("*.parquet"))


def test_merge_prunes_unaffected_month_partitions(spark, lake):
    lake = replace(lake, partition_column="year_month")
    history_df = make_input_df(
        spark,
        "staffing_raw",
        [make_staffing_row(), make_staffing_row(workdate="20230101")],
    )
    update.apply_delivery(spark, history_df, lake)
    for table in (lake.staffing, lake.fact):
        (old_file,) = Path(table.path, "year_month=2023-01").glob("*.parquet")
        old_file.write_text("damaged on purpose, so that reading it would fail")

    update.apply_delivery(
        spark,
        make_input_df(spark, "staffing_raw", [make_staffing_row(NEW, state="XA")]),
        lake,
    )
    april_df = spark.table(lake.fact.catalog_name).filter("year_month = '2024-04'")
    assert count_values(april_df, "state") == {"XA": 1}


def test_incremental_update_matches_full_rebuild(spark, lake, awkward_dir):
    def snapshot_tables():
        tables = (
            lake.staffing,
            lake.rejected,
            lake.citations,
            lake.fact,
            lake.dimension,
        )
        return [
            count_values(table.read(spark).drop("quarantined_at")) for table in tables
        ]

    initial_rows = [
        make_staffing_row(),
        make_staffing_row(workdate="20240115"),
        make_staffing_row(provnum=None),
    ]
    write_table(Path(lake.bronze, "staffing_raw.parquet"), "staffing_raw", initial_rows)
    run_workflow(spark, lake)
    assert update.apply_landing(spark, awkward_dir, lake).changes.count() > 0
    assert update.apply_landing(spark, awkward_dir, lake).delivered.isEmpty()
    incremental_snapshot = snapshot_tables()
    run_workflow(spark, lake)
    assert snapshot_tables() == incremental_snapshot


def test_update_processes_only_files_not_yet_applied_to_gold(
    spark, lake, tmp_path, monkeypatch
):
    def write_landing_file(month: int, hours: int) -> None:
        text = f"provnum,workdate,mdscensus,hrs_rn\n1,20240{month}01,10,{hours}\n"
        (tmp_path / f"PBJ_Daily_Nurse_Staffing_{month}.csv").write_text(text)

    def run_update() -> set[Path]:
        update.apply_landing(spark, str(tmp_path), lake)
        return set((tmp_path / "lake").rglob("*.parquet"))

    write_landing_file(1, 5)
    january_files = run_update()
    assert run_update() == january_files
    write_landing_file(2, 6)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(update, "refresh_gold", stop)
        run_update()
    assert run_update() > january_files
    write_landing_file(1, 70)
    run_update()
    assert count_values(spark.table(lake.fact.catalog_name), "total_rn_hours") == {
        70: 1,
        6: 1,
    }


def test_empty_landing_folder_is_noop_but_missing_folder_raises(
    spark, lake, store, tmp_path
):
    store(make_staffing_row())
    with pytest.raises(FileNotFoundError):
        update.apply_landing(spark, str(tmp_path / "inbox"), lake)
    (tmp_path / "inbox").mkdir()
    assert (
        update.apply_landing(spark, str(tmp_path / "inbox"), lake).changes.count() == 0
    )
    assert spark.table(lake.fact.catalog_name).count() == 1
