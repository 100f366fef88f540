"""Tests for the dashboard and ad-hoc SQL on a registered lake. SQL injection inputs are synthetic."""

import pytest
from pyspark.errors import ParseException

from rosterlake.dashboard import frames
from rosterlake.dashboard.frames import Selection
from rosterlake.dashboard.refresh import refresh_dashboard, serve_selection
from rosterlake.jobs.adhoc import run_sql
from rosterlake.jobs.workflow import run_workflow
from rosterlake.reports import REPORTS
from rosterlake.sources.lake import Lake
from tests.builders import (
    make_staffing_row,
    make_provider_row,
    count_values,
    write_input_tables,
)

NAMES = {"1": "O'Neil", "2": "O'Neil", "3": None, "4": "ash", "5": "Birch"}
STATES = {"1": "QV", "2": "QV", "3": None, "4": "qv", "5": "XA"}


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    bronze_dir = write_input_tables(
        tmp_path_factory.mktemp("bronze"),
        providers_raw=[
            make_provider_row(ccn=n, provider_name=NAMES[n], state=STATES[n])
            for n in NAMES
        ],
        staffing_raw=[
            make_staffing_row(
                provnum=n,
                state=STATES.get(n),
                workdate=workdate,
                mdscensus=n,
                hrs_rn_ctr=n,
            )
            for n in [*NAMES, "6"]
            for workdate in ("20240401", "20231231")
        ],
    )
    lake = Lake.temporary(spark, bronze=bronze_dir)
    run_workflow(spark, lake)
    return lake


@pytest.fixture(scope="module")
def star(spark, served):
    return spark.table(served.fact.catalog_name), spark.table(
        served.dimension.catalog_name
    )


def collect_column(df, column):
    return [row[column] for row in df.collect()]


@pytest.mark.parametrize(
    "selection, facilities",
    [
        (Selection(), "12345"),
        (Selection("QV"), "12"),
        (Selection(facility="O'Neil"), "12"),
        (Selection("QV", "O'Neil", ccn="000002"), "2"),
        (Selection("XA", "O'Neil"), ""),
        (Selection("QV' OR '1'='1"), ""),
    ],
)
def test_selection_values_are_matched_as_literals(star, selection, facilities):
    assert set(count_values(frames.serving_rows(*star, selection), "ccn")) == {
        ccn.zfill(6) for ccn in facilities
    }


@pytest.mark.parametrize(
    "chosen, hours, hprd, weighted, contract_hours, ranked",
    [
        ({"state": "XA"}, 64, 6.4, 6.4, 5, "Birch"),
        ({"facility": "O'Neil"}, 128, 24, 64 / 3, 3, "O'Neil"),
        ({"state": "QV", "ccn": "000002"}, 64, 16, 16, 2, "O'Neil"),
    ],
)
def test_each_frame_is_filtered_by_selection(
    spark, served, chosen, hours, hprd, weighted, contract_hours, ranked
):
    def collect_frame(name: str) -> list:
        return REPORTS[name](spark, served.bronze, **chosen).collect()

    assert [
        (row.total_nurse_hours, row.avg_hprd) for row in collect_frame("dash_kpis")
    ] == [(hours, hprd)]
    assert [row[1:] for row in collect_frame("dash_trend_hprd")] == [
        (hprd, weighted)
    ] * 2
    assert [row[1:] for row in collect_frame("dash_hours_by_month")] == 2 * [
        (hours / 8, hours / 8, hours / 4, contract_hours)
    ]
    assert [row.provider_name for row in collect_frame("dash_rank_contractor")] == [
        ranked
    ]


def test_frames_are_unfiltered_by_default(spark, served):
    assert REPORTS["dash_providers"](spark, served.bronze).count() == 5
    assert REPORTS["dash_main_filtered"](spark, served.bronze).count() == 10


def test_unmatched_selection_is_logged_without_raising(star, caplog):
    matched_df = serve_selection(*star, Selection("QV"))
    assert collect_column(matched_df, "year_month") == ["2023-12"] * 2 + ["2024-04"] * 2
    assert "Nothing matches" not in caplog.text
    empty_df = serve_selection(*star, Selection("XA", "O'Neil"))
    assert (empty_df.columns, empty_df.count()) == (matched_df.columns, 0)
    assert "Nothing matches" in caplog.text


def test_frames_are_sorted_in_display_order(star):
    monthly_df = frames.facility_months(*star)
    dimension_df = star[1]
    assert collect_column(frames.state_choices(dimension_df), "state") == [
        "QV",
        "XA",
        "qv",
        None,
    ]
    names = collect_column(frames.facility_choices(dimension_df), "provider_name")
    assert names == ["Birch", "O'Neil", "O'Neil", "ash", None]
    assert (
        collect_column(frames.serving_rows(*star), "year_month")
        == ["2023-12"] * 5 + ["2024-04"] * 5
    )
    assert collect_column(frames.hprd_trend(monthly_df), "year_month") == [
        "2023-12",
        "2024-04",
    ]
    assert collect_column(frames.hours_by_month(monthly_df), "year_month") == [
        "2023-12",
        "2024-04",
    ]
    assert collect_column(frames.rank_by_occupancy(monthly_df), "occupancy_rate_pct")[
        ::2
    ] == [25, 20, 15, 10, 5]
    assert collect_column(frames.staffing_by_state_and_owner(*star), "state") == [
        "QV",
        "XA",
        "qv",
        None,
    ]


def test_rankings_group_by_provider_name_and_differ_in_null_handling(star):
    by_share_df = frames.top_facilities_by_contractor_share(
        frames.facility_months(*star)
    )
    assert collect_column(by_share_df, "provider_name") == ["Birch", "ash", "O'Neil"]
    by_hours_df = frames.top_facilities_by_contract_hours(*star)
    assert collect_column(by_hours_df, "provider_name") == [
        "Birch",
        "ash",
        "O'Neil",
        None,
    ]


def test_unmatched_selection_clears_all_frames_except_filter_options(
    spark, served, tmp_path
):
    def refresh(selection):
        return dict(
            refresh_dashboard(spark, served, str(tmp_path), selection).collect()
        )

    counts = refresh(Selection("QV"))
    assert (counts["dash_main"], counts["dash_occupancy"]) == (4, 10)
    assert spark.read.parquet(str(tmp_path / "dash_kpis")).first().hours_label == "128"

    no_match_counts = refresh(Selection("QV", "Birch"))
    assert no_match_counts == dict.fromkeys(counts, 0) | {
        "dash_states": 4,
        "dash_providers": 2,
    }
    assert spark.read.parquet(str(tmp_path / "dash_kpis")).count() == 0


def test_sql_binds_parameters_and_resolves_unqualified_table_names(spark, served):
    statement = """
        WITH named AS (SELECT ccn FROM Dim_Gold_Provider WHERE provider_name = :name)
        SELECT DISTINCT ccn, '{x}' AS mark FROM named JOIN silver_daily_nurse_staffing USING (ccn)
        ORDER BY ccn DESC;
    """
    assert collect_column(
        run_sql(spark, served, statement, {"name": "O'Neil"}), "ccn"
    ) == [
        "000002",
        "000001",
    ]
    assert run_sql(spark, served, statement, {"name": "' OR true --"}).count() == 0
    assert (
        run_sql(
            spark, served, f"SELECT * FROM {served.fact.catalog_name} -- all"
        ).count()
        == 12
    )


@pytest.mark.parametrize(
    "command", ["DROP TABLE {0}", "INSERT INTO {0} SELECT * FROM {0}"]
)
def test_sql_rejects_ddl_and_dml(spark, served, command):
    with pytest.raises(ParseException):
        run_sql(spark, served, command.format(served.dimension.catalog_name))
    assert spark.table(served.dimension.catalog_name).count() == 5
