"""Tests for workflow stage ordering and restarts, using synthetic rows and simulated outages."""

from dataclasses import replace

import pytest

from rosterlake.jobs import silver, workflow
from rosterlake.jobs.workflow import run_log, run_workflow
from rosterlake.plans.layers import Layers
from rosterlake.reports import REPORTS
from rosterlake.sources import catalog
from rosterlake.sources.lake import Lake, drop_trial_databases
from tests.builders import make_drive_export, count_values, write_input_tables


def outage(*_):
    raise ConnectionError("made-up outage")


def snapshot_tables(spark, lake):
    tables = [*silver.silver_tables(lake), lake.fact, lake.dimension]
    return [
        count_values(spark.table(table.catalog_name).drop("quarantined_at"))
        for table in tables
    ]


def get_stage_outcomes(spark, lake):
    return [(row.stage, row.outcome) for row in run_log(spark, lake).collect()]


@pytest.fixture(scope="module")
def undisturbed(spark, awkward_dir):
    lake = Lake.temporary(spark, bronze=awkward_dir)
    run_workflow(spark, lake)
    return snapshot_tables(spark, lake)


@pytest.mark.parametrize(
    "step", ["write_staffing", "write_quarantine", "write_citations"]
)
def test_silver_failure_blocks_gold_and_restart_recovers(
    spark, lake, awkward_dir, undisturbed, monkeypatch, step
):
    lake = replace(lake, bronze=awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(silver, step, outage)
        run_workflow(spark, lake, run_id="night")
    failed_run_outcomes = [
        ("silver", "FAILED"),
        ("register", "BLOCKED"),
        ("gold", "BLOCKED"),
    ]
    assert get_stage_outcomes(spark, lake) == failed_run_outcomes
    assert not spark.catalog.databaseExists(lake.database("silver"))
    assert not lake.fact.is_stored(spark)

    run_workflow(spark, lake, run_id="night")
    assert get_stage_outcomes(spark, lake) == failed_run_outcomes + [
        (stage, "SUCCEEDED") for stage, _ in failed_run_outcomes
    ]
    assert snapshot_tables(spark, lake) == undisturbed


def test_restart_skips_successful_stages(
    spark, lake, awkward_dir, undisturbed, monkeypatch
):
    lake = replace(lake, bronze=awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(workflow, "build_gold", outage)
        run_workflow(spark, lake, run_id="night")
    monkeypatch.setattr(workflow, "build_silver", outage)
    run_workflow(spark, lake, run_id="night")
    assert snapshot_tables(spark, lake) == undisturbed


@pytest.mark.parametrize("step", ["build_silver", "register_silver", "build_gold"])
def test_run_resumes_with_empty_catalog(
    spark, lake, awkward_dir, undisturbed, monkeypatch, step
):
    lake = replace(lake, bronze=awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(workflow, step, outage)
        run_workflow(spark, lake, run_id="night")
    new_catalog_lake = replace(lake, catalog_prefix=f"{lake.catalog_prefix}_new")
    run_workflow(spark, new_catalog_lake, run_id="night")
    assert snapshot_tables(spark, new_catalog_lake) == undisturbed


def test_reloading_same_files_is_idempotent(spark, lake, awkward_dir):
    run_workflow(spark, lake, landing=awkward_dir)
    first_snapshot = snapshot_tables(spark, lake)
    run_workflow(spark, lake, landing=awkward_dir)
    assert all(first_snapshot) and snapshot_tables(spark, lake) == first_snapshot


def test_missing_feed_is_treated_as_empty(spark, lake, tmp_path):
    staffing_file = {
        "file_name": "PBJ_Daily_Nurse_Staffing.csv",
        "header_line": "provnum,workdate,mdscensus",
        "records": ["1,20240401,10"],
    }
    run_workflow(
        spark,
        lake,
        landing=write_input_tables(
            tmp_path / "export", **make_drive_export(staffing_file)
        ),
    )
    assert [len(rows) for rows in snapshot_tables(spark, lake)] == [1, 0, 0, 0, 1, 0]


def test_missing_bronze_directory_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        run_workflow(spark, lake)


def test_bronze_directory_without_feeds_raises_and_leaves_tables_unchanged(
    spark, lake, awkward_dir, undisturbed, tmp_path
):
    run_workflow(spark, replace(lake, bronze=awkward_dir))
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        run_workflow(spark, replace(lake, bronze=str(tmp_path)))
    assert [outcome for _, outcome in get_stage_outcomes(spark, lake)[3:]] == [
        "FAILED",
        "BLOCKED",
        "BLOCKED",
    ]
    assert snapshot_tables(spark, lake) == undisturbed


def test_only_temporary_lake_databases_are_dropped(spark, lake):
    temp_lake = Lake.temporary(spark)
    for target_lake in (temp_lake, lake):
        catalog.register(spark, target_lake.fact)
    drop_trial_databases()
    assert [
        spark.catalog.databaseExists(target_lake.database("gold"))
        for target_lake in (temp_lake, lake)
    ] == [0, 1]


def test_reports_read_stored_lake_tables(spark, lake, awkward_dir, tmp_path):
    run_workflow(spark, lake, landing=awkward_dir)
    stored_layers = Layers(spark, str(tmp_path / "lake"))
    derived_layers = Layers(spark, lake.bronze)
    assert all("/gold/" in path for path in stored_layers.fact.inputFiles())
    for name in ("staffing", "rejected", "providers", "citations", "fact"):
        expected_df = getattr(derived_layers, name)
        assert count_values(
            getattr(stored_layers, name), *expected_df.columns
        ) == count_values(expected_df)
