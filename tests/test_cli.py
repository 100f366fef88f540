"""End-to-end CLI tests, from CSV ingestion to query results. All rows are synthetic."""

import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rosterlake.cli import main
from tests.builders import make_staffing_row, write_table

FILES = {
    "PBJ_Daily_Nurse_Staffing_Q2.csv": (
        "PROVNUM,STATE,WorkDate,MDScensus,Hrs_RN\n"
        "15009,QV,20240401,10,30\n15009,QV,2024-04-02,10,5\n1500900,QV,20240401,10,30\n"
    ),
    "NH_ProviderInfo_Oct.csv": "CMS Certification Number (CCN),Provider Name,State\n15009,ELM,QV\n",
}


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that uses an empty catalog on each call to simulate a new process."""

    def run_command(name, *args):
        run_id = uuid.uuid4().hex
        output_path = tmp_path / run_id
        lake_args = ["--lake", tmp_path / "lake", "--catalog-prefix", f"cli_{run_id}"]
        argv = [
            name,
            *args,
            *(lake_args if name != "report" else ()),
            "--output",
            output_path,
        ]
        main(list(map(str, argv)))
        return pq.read_table(output_path).to_pylist() if output_path.exists() else None

    return run_command


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    for name, text in FILES.items():
        (tmp_path / "landing" / name).write_text(text)
    return tmp_path / "landing"


def hours(command) -> float:
    statement = (
        "SELECT total_nurse_hours AS h FROM fact_gold_monthly_staffing WHERE ccn = :ccn"
    )
    return command("sql", statement, "--param", "ccn=015009")[0]["h"]


def test_full_pipeline_run_followed_by_corrections(command, landing, tmp_path):
    stages = command("run", "--landing", landing)
    assert [stage["outcome"] for stage in stages] == ["SUCCEEDED"] * 4
    assert command("log") == stages and hours(command) == 30

    assert command("replay") == [{"state": "QV", "count": 1}] and hours(command) == 35
    correction = make_staffing_row(datetime(2999, 1, 1), provnum="15009")
    write_table(tmp_path / "fix.parquet", "staffing_raw", [correction])
    assert command("merge", tmp_path / "fix.parquet") == [
        {"change_type": "UPDATED", "count": 1}
    ]
    assert hours(command) == 37

    write_table(
        tmp_path / "in" / "1.parquet", "staffing_raw", [correction | {"hrs_rn": "9"}]
    )
    command("stream", "gold", tmp_path / "in", "--checkpoint", tmp_path / "checkpoint")
    assert command("report", "dash_kpis", tmp_path / "lake")[0]["hours_label"] == "38"
    command("run")
    assert hours(command) == 38
    assert command("withdraw", "2999-01-01", "2999-01-01") and hours(command) == 35


def test_sql_parameters_are_strings_unless_passed_as_numbers(command):
    statement = "SELECT '01A009' = :ccn AS same, :target / 2 AS half"
    result = command(
        "sql", statement, "--param", "ccn=123456", "--number", "target=3.5"
    )
    assert result == [{"same": False, "half": 1.75}]


def test_runs_jobs_individually(command, landing, tmp_path):
    assert {row["total_rows"] for row in command("ingest", landing)} == {4}
    command("silver", "--strict-keys")
    command("history")
    assert {row["table_name"]: row["row_count"] for row in command("crawl")} == {
        "daily_nurse_staffing_bad_records": 2,
        "silver_daily_nurse_staffing": 1,
        "silver_dim_provider": 1,
        "silver_health_citations": 0,
        "silver_provider_history": 1,
    }
    command("gold")
    counts = command(
        "dashboard", tmp_path / "frames", "--state", "QV", "--facility", "ELM"
    )
    assert {"frame_name": "dash_main", "row_count": 1} in counts


def test_report_parameters(command, awkward_dir):
    assert (
        command("report", "dash_providers", awkward_dir, "--param", "state=none") == []
    )
    assert command(
        "report", "nurse_hours_forecast", awkward_dir, "--param", "start=2024-02-01"
    )
    with pytest.raises(SystemExit, match="takes state"):
        command("report", "dash_providers", awkward_dir, "--param", "county=x")


def test_update_and_compaction_preserve_monthly_partitioning(
    command, landing, tmp_path
):
    command("run", "--landing", landing, "--partition-column", "year_month")
    (tmp_path / "may").mkdir()
    (tmp_path / "may" / "PBJ_Daily_Nurse_Staffing_May.csv").write_text(
        "PROVNUM,STATE,WorkDate,MDScensus,Hrs_RN\n15009,QV,20240501,10,7\n"
    )
    assert command("update", tmp_path / "may") == [
        {"change_type": "INSERTED", "count": 1}
    ]
    assert [row["compacted_partitions"] for row in command("compact")] == [1, 0, 1, 0]
    fact_dir = tmp_path / "lake" / "gold" / "fact_gold_monthly_staffing"
    assert {path.name for path in fact_dir.glob("*=*")} == {
        "year_month=2024-04",
        "year_month=2024-05",
    }
    assert (
        command("report", "dash_kpis", tmp_path / "lake")[0]["total_nurse_hours"] == 37
    )


def test_lists_available_reports(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert "low_staffing_streaks [target_hprd=3.0] [min_days=3]\n    Runs" in stdout
