"""Edge-case tests for audits and reports, using synthetic rows and hand-calculated results.

By default, a staffing row has 10 residents and 32 nurse hours, including 8 RN hours.
"""

from collections import Counter
from datetime import date, datetime

import pytest

from rosterlake.audits.lineage import reconcile_layers
from rosterlake.plans.staffing import clean_staffing
from rosterlake.reports import REPORTS
from tests.builders import (
    make_citation_row,
    make_staffing_row,
    make_drive_export,
    make_input_df,
    make_provider_row,
    write_input_tables,
)

ONE, TWO, THREE = "000001", "000002", "000003"
EARLIER = datetime(2024, 4, 20)
LATER = datetime(2024, 6, 1)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a report's rows in any order, rounding floats to nine decimals."""

    def normalize_rows(rows) -> Counter:
        return Counter(
            tuple(round(v, 9) if type(v) is float else v for v in row) for row in rows
        )

    def assert_report_rows(name: str, *expected_rows: tuple, **tables) -> None:
        actual_df = REPORTS[name](spark, write_input_tables(tmp_path, **tables))
        assert normalize_rows(actual_df.collect()) == normalize_rows(expected_rows)

    return assert_report_rows


def april(number: int, **values) -> dict:
    return make_staffing_row(workdate=f"202404{number:02d}", **values)


def test_reconciliation_breaks_down_row_counts_by_month(expect):
    rows = [april(1)] * 3 + [
        april(2, state="XA", hrs_rn="8.004"),
        april(3, mdscensus="-1"),
    ]
    expect(
        "layer_reconciliation",
        ("2024-04", 5, 1, 2, 2, 2, 64.004, 64),
        ("2024-05", 1, 1, 0, 0, 0, 0, 0),
        (None, 1, 1, 0, 0, 0, 0, 0),
        staffing_raw=[
            *rows,
            make_staffing_row(workdate="20240501", provnum=" "),
            make_staffing_row(workdate="20240230"),
        ],
    )


def test_rows_missing_from_silver_are_not_counted_as_superseded(spark):
    bronze_df = make_input_df(spark, "staffing_raw", map(april, range(1, 11)))
    incomplete_silver_df = clean_staffing(bronze_df).filter("day(workdate) > 4")
    summary = reconcile_layers(bronze_df, staffing=incomplete_silver_df).first()
    assert (summary.bronze_rows, summary.superseded_rows, summary.silver_rows) == (
        10,
        0,
        6,
    )


def test_ragged_record_check_ignores_quoted_commas(expect):
    records = ['"1,\n2",3', "1,2,", "1", "  ", "1"]
    export = make_drive_export(
        {"file_name": "t.csv", "header_line": 'a,"b,c"', "records": records}
    )
    short_records = [(record_id, "t", 2, 1, "SHORT") for record_id in (6, 12)]
    expect("csv_ragged_records", (3, "t", 2, 3, "LONG"), *short_records, **export)


def test_single_nonconforming_value_widens_inferred_type(expect):
    records = [
        "007,1,1,2024-02-29,2024-02-29,",
        "-2147483648,2147483648, 2,,2023-02-29",
    ]
    export = make_drive_export(
        {"file_name": "t", "header_line": "a,b,c,d,e,f", "records": records}
    )
    column_profiles = [
        ("int", 0),
        ("bigint", 0),
        ("double", 0),
        ("date", 1),
        ("string", 0),
        ("string", 2),
    ]
    expected_rows = [
        ("t", i + 1, "abcdef"[i], *profile) for i, profile in enumerate(column_profiles)
    ]
    expect("csv_schema_inference", *expected_rows, **export)


def test_duplicate_conflicts_ignore_formatting_differences(expect):
    equivalent_rows = [april(1), april(1, hrs_rn="8.00")]
    conflicting_rows = [
        april(2, hrs_rn="1"),
        april(2, hrs_rn="20"),
        april(2, hrs_rn="20", state=None),
    ]
    rows = [*equivalent_rows, *conflicting_rows, *[april(2, loaded=LATER)] * 2]
    expect(
        "duplicate_day_conflicts",
        (ONE, date(2024, 4, 2), 5, 4, 25, 44, 32),
        staffing_raw=rows,
    )


def test_hours_consistency_tolerance_is_one_hundredth_inclusive(expect):
    def make_rn_row(number: int, hours: str, employee_hours: str, **values) -> dict:
        return april(
            number,
            hrs_rn=hours,
            hrs_rn_emp=employee_hours,
            hrs_lpn="",
            hrs_cna="",
            **values,
        )

    rows = [
        make_rn_row(1, "8.01", "8"),
        make_rn_row(2, "8.011", "8"),
        make_rn_row(3, "-1", "-1"),
    ]
    rows += [
        make_rn_row(4, "8", "8", mdscensus="0"),
        make_rn_row(1, "8", "8", provnum="2"),
    ]
    expect("hours_consistency", (ONE, "2024-04", 4, 1, 1, 1, 1), staffing_raw=rows)


def test_quarantined_days_are_classified_as_covered_amended_or_open(expect):
    invalid_rows = [april(day, mdscensus="?") for day in (1, 2, 3, 3)]
    expect(
        "quarantine_backlog",
        (ONE, date(2024, 4, 1), 1, date(2024, 5, 1), "COVERED"),
        (ONE, date(2024, 4, 2), 1, date(2024, 5, 1), "AMENDED"),
        (ONE, date(2024, 4, 3), 3, EARLIER.date(), "OPEN"),
        staffing_raw=[
            *invalid_rows,
            april(1, loaded=EARLIER),
            april(3, loaded=EARLIER, mdscensus="-1"),
        ],
        staffing_amendments=[april(1), april(2), april(3, mdscensus="")],
    )


def test_detects_key_collisions_from_padding_and_truncation(expect):
    expect(
        "key_collision_audit",
        (ONE, 3, 5, 3, 1),
        staffing_raw=[
            make_staffing_row(provnum=key, workdate="?")
            for key in (" 1 ", "1", "2", '"2"', "")
        ],
        providers_raw=[make_provider_row(ccn='"1"'), make_provider_row(ccn=ONE)],
        citations_raw=[make_citation_row(ccn="0000019"), make_citation_row(ccn='"2"')],
    )


def test_star_integrity_reports_unmatched_facilities(expect):
    expect(
        "star_integrity",
        (TWO, "NO_PROVIDER", 2, 0, 64),
        (THREE, "NO_STAFFING", 0, 2, 0),
        ("000004", "NO_PROVIDER", 0, 1, 0),
        staffing_raw=[april(1), *(april(day, provnum="2") for day in (1, 1, 2))],
        providers_raw=[make_provider_row(), make_provider_row(ccn="3")],
        citations_raw=[make_citation_row(ccn=key) for key in "334"],
    )


def test_subtotals_are_ratios_of_sums_not_means_of_ratios(expect):
    totals = (2, 40, 64, 1.6, 12.5)
    expect(
        "weighted_staffing_rollup",
        (3, "2024Q2", "QV", "Non profit", 1, 10, 32, 3.2, 25),
        (3, "2024Q2", "QV", None, 1, 30, 32, 32 / 30, 0),
        (2, "2024Q2", "QV", None, *totals),
        (1, "2024Q2", None, None, *totals),
        (0, None, None, None, *totals),
        staffing_raw=[
            make_staffing_row(hrs_rn_ctr="8"),
            make_staffing_row(provnum="2", mdscensus="30"),
            make_staffing_row(provnum="3"),
        ],
        providers_raw=[
            make_provider_row(),
            make_provider_row(ccn="2", ownership_type=None),
        ],
    )


def test_weekend_is_saturday_and_sunday(expect):
    rows = [april(5), april(6, hrs_cna="0"), april(7, mdscensus="20"), april(8)]
    expect(
        "weekend_staffing_gap",
        (ONE, "2024Q2", 2, 2, 3.2, 1.6, 0.5),
        (ONE, "2024Q1", 0, 1, None, None, None),
        staffing_raw=[*rows, make_staffing_row(workdate="20240331", mdscensus="0")],
    )


def test_rolling_window_spans_28_calendar_days(expect):
    expect(
        "rolling_hprd",
        (ONE, date(2024, 4, 1), 1, 0, 50),
        (ONE, date(2024, 4, 28), 2, 6.4, 25),
        (ONE, date(2024, 4, 29), 2, 3.2, 0),
        staffing_raw=[
            april(1, mdscensus="0", hrs_cna_ctr="16"),
            april(28, state="XA"),
            april(29),
        ],
    )


def test_monthly_change_spans_year_boundary_but_not_missing_months(expect):
    january_row = make_staffing_row(
        workdate="20240101", state=None, mdscensus="16", hrs_rn_ctr="4"
    )
    other_rows = [
        make_staffing_row(workdate=workdate, state=None)
        for workdate in ("20231231", "20240301")
    ]
    expect(
        "facility_monthly_change",
        (ONE, None, "2023-12", 3.2, None, None, None),
        (ONE, None, "2024-01", 2, 6, -1.2, 12.5),
        (ONE, None, "2024-03", 3.2, None, None, None),
        staffing_raw=[january_row, *other_rows],
    )


def test_scorecard_joins_citations_and_staffing_without_fan_out(expect):
    provider_attributes = ("ELM HOUSE", "QV", "Non profit", None)
    undated_citation = make_citation_row(survey_date=None, scope_severity_code="GG")
    expect(
        "facility_scorecard",
        (ONE, *provider_attributes, 2, 20, 1.6, 25, 12.5, 3, 2, date(2024, 4, 15)),
        (TWO, *provider_attributes, 0, None, None, None, None, 0, 0, None),
        staffing_raw=[april(1, hrs_lpn_ctr="8"), april(2, mdscensus="30")],
        providers_raw=[make_provider_row(), make_provider_row(ccn="2")],
        citations_raw=[
            *[make_citation_row(scope_severity_code="g")] * 2,
            undated_citation,
        ],
    )


def test_top_deficiencies_break_ties_by_lowest_tag_and_compute_share_over_all_tags(
    expect,
):
    citations = [
        make_citation_row(deficiency_tag_number=tag)
        for tag in [*"6543219", "9", "9", "F9"]
    ]
    expect(
        "top_deficiencies_by_state",
        ("QV", 1, 9, 4, 2, 40),
        *(("QV", tag + 1, tag, 1, 1, 10) for tag in (1, 2, 3, 4)),
        providers_raw=[make_provider_row(), make_provider_row(ccn="2")],
        citations_raw=[
            *citations,
            *(make_citation_row(ccn=key, deficiency_tag_number="9") for key in "23"),
        ],
    )


def test_repeat_deficiencies_require_distinct_survey_dates(expect):
    cycle_by_date = {"2023-04-15": "2", "2024-04-15": "1", "2024-04-25": "?", None: "3"}
    repeat_citations = [
        make_citation_row(survey_date=survey_date, inspection_cycle=cycle)
        for survey_date, cycle in cycle_by_date.items()
    ]
    expected_row = (ONE, 700, 3, 2, date(2023, 4, 15), date(2024, 4, 25), 10)
    expect(
        "repeat_deficiencies",
        expected_row,
        citations_raw=[*repeat_citations, make_citation_row(ccn="2")] * 2,
    )


def test_kpis_exclude_nulls_only_in_filtered_columns(expect):
    overall_kpis = (2, 64, 15, 2.4, 12.5)
    state_kpis = (1, 32, 10, 3.2, 25)
    expect(
        "dash_kpis_every_filter",
        ("all", None, None, *overall_kpis),
        ("facility", None, "ELM HOUSE", *overall_kpis),
        ("state", "QV", None, *state_kpis),
        ("state_facility", "QV", "ELM HOUSE", *state_kpis),
        staffing_raw=[
            make_staffing_row(hrs_rn_ctr="8"),
            make_staffing_row(provnum="2", state=None, mdscensus="20"),
        ],
        providers_raw=[make_provider_row(), make_provider_row(ccn="2")],
    )


def test_star_rating_includes_citations_with_invalid_tag_or_cycle(expect):
    # A severity D deficiency scores 4 points; the inspection cycle weights are 1/2, 1/3 and 1/6.
    invalid_tag_rows = [
        make_citation_row(
            deficiency_tag_number="F1", deficiency_description=description
        )
        for description in "abb"
    ]
    cycle_from_same_survey_rows = [
        make_citation_row(ccn="2", inspection_cycle=n, deficiency_tag_number=n)
        for n in "39"
    ]
    cycle_from_date_rows = [
        make_citation_row(ccn="3", survey_date=survey_date)
        for survey_date in ("2024-04-15", "2023-01-01", None)
    ]
    expect(
        "inspection_star_rating",
        ("000004", "QV", 0, 0, 1, 5),
        (TWO, "QV", 2, 8 / 6, 2, 4),
        (ONE, "QV", 2, 4, 3, 3),
        (THREE, "QV", 3, 4, 3, 3),
        providers_raw=[make_provider_row(ccn=key) for key in "1234"],
        citations_raw=invalid_tag_rows
        + cycle_from_same_survey_rows
        + cycle_from_date_rows,
    )
