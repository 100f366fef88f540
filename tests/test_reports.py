"""Report tests on small synthetic datasets with hand-calculated expected results."""

import re
from datetime import date, datetime, timedelta

import pytest

from rosterlake.reports import REPORTS
from tests.builders import (
    make_citation_row,
    make_staffing_row,
    make_provider_row,
    count_values,
    write_input_tables,
)

START_DATE = datetime(2024, 4, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: REPORTS[name](
        spark, write_input_tables(tmp_path, **tables)
    )


def make_staffing_row_at_offset(offset: int, **overrides) -> dict:
    """Build a staffing row dated `offset` days from START_DATE, loaded the next day by default."""
    work_date = START_DATE + timedelta(offset)
    return make_staffing_row(
        **{"loaded": work_date + timedelta(1), "workdate": f"{work_date:%Y%m%d}"}
        | overrides
    )


def test_rejection_spikes_ignore_small_loads(report):
    def make_load(offset: int, row_count: int, rejected_count: int) -> list[dict]:
        return [make_staffing_row_at_offset(offset)] * (row_count - rejected_count) + [
            make_staffing_row_at_offset(offset, mdscensus="?")
        ] * rejected_count

    rows = (
        make_load(0, 200, 20)
        + make_load(1, 2, 1)
        + make_load(2, 200, 24)
        + make_load(3, 200, 80)
        + make_load(40, 9, 9)
    )
    spikes_df = report("load_rejection_spikes", staffing_raw=rows)
    assert count_values(spikes_df, "load_date", "rejected_pct") == {
        (date(2024, 4, 5), 40): 1
    }


def test_restatements_distinguish_late_arrivals_from_corrections(report):
    on_time = datetime(2024, 5, 15, 23, 59)
    late = datetime(2024, 5, 16)
    rows = [
        make_staffing_row_at_offset(0),
        make_staffing_row_at_offset(0, loaded=late),
        make_staffing_row_at_offset(1),
        make_staffing_row_at_offset(1, loaded=late, hrs_rn="18"),
    ]
    rows += [
        make_staffing_row_at_offset(2, loaded=on_time),
        make_staffing_row_at_offset(3, loaded=late),
        make_staffing_row_at_offset(40),
    ]
    assert count_values(report("monthly_restatements", staffing_raw=rows)) == {
        ("000001", "2024-04", 3, 1, 1, 96, 138, 3.2, 3.45): 1
    }


def test_outliers_are_detected_per_month(report):
    rows = [make_staffing_row_at_offset(offset) for offset in range(5)] + [
        make_staffing_row_at_offset(5, hrs_cna="80"),
        make_staffing_row_at_offset(6, hrs_cna="80.01"),
    ]
    rows += [
        make_staffing_row_at_offset(7, hrs_lpn="0", hrs_cna="0"),
        make_staffing_row_at_offset(8, hrs_cna="999", mdscensus="0"),
    ]
    outliers_df = report(
        "daily_hours_outliers",
        staffing_raw=[*rows, make_staffing_row_at_offset(30, hrs_cna="999")],
    )
    assert set(
        count_values(outliers_df, "total_nurse_hours", "usual_hours", "direction")
    ) == {
        (96.01, 32, "HIGH"),
        (8, 32, "LOW"),
    }


def test_role_shortfall_hours_count_toward_total_shortfall(report):
    at_minimum = make_staffing_row_at_offset(
        0, hrs_rn="5.5", hrs_lpn="4.8", hrs_cna="24.5"
    )
    below_cna_minimum = make_staffing_row_at_offset(
        1, hrs_rn="8", hrs_lpn="8", hrs_cna="16"
    )
    below_total_minimum = make_staffing_row_at_offset(
        2, hrs_rn="5", hrs_lpn="0", hrs_cna="25"
    )
    rows = [
        at_minimum,
        below_cna_minimum,
        below_total_minimum,
        make_staffing_row_at_offset(3, mdscensus="0"),
    ]
    assert count_values(report("minimum_staffing_shortfall", staffing_raw=rows)) == {
        ("000001", "2024Q2", 3, 1, 2, 1, 1, 0.5, 8.5, 13.3): 1
    }


def test_star_ratings_follow_target_distribution_and_deduplicate_citations(report):
    facility_ids = range(1, 31)
    citations = [
        make_citation_row(ccn=str(n), deficiency_tag_number=str(tag))
        for n in facility_ids
        for tag in range(1, n)
    ]
    ratings_df = report(
        "inspection_star_rating",
        providers_raw=[make_provider_row(ccn=str(n)) for n in facility_ids],
        citations_raw=[row | {"inspection_cycle": "1"} for row in citations] * 2,
    )
    assert count_values(ratings_df, "stars") == {5: 3, 4: 7, 3: 7, 2: 7, 1: 6}
    assert set(count_values(ratings_df, "state_rank", "inspection_score")) == {
        (n, 2 * (n - 1)) for n in facility_ids
    }


def test_staffing_index_reflects_increase_in_inspection_week(report):
    weekly_df = report(
        "staffing_around_inspections",
        staffing_raw=[
            make_staffing_row_at_offset(13),
            make_staffing_row_at_offset(14, hrs_cna="48"),
            make_staffing_row_at_offset(21),
        ],
        citations_raw=[
            make_citation_row(standard_deficiency="Y"),
            make_citation_row(survey_date="2024-04-16"),
        ],
    )
    assert dict(weekly_df.select("week", "staffing_index").collect()) == pytest.approx(
        {-1: 0.75, 0: 1.5, 1: 0.75}
    )


def test_ownership_change_ignores_case_and_blank_values(report):
    ownership_by_month = {1: "Non profit", 2: "NON PROFIT", 3: "", 4: "For profit"}
    changes_df = report(
        "ownership_change_effect",
        providers_raw=[
            make_provider_row(datetime(2024, month, 1), ownership_type=ownership)
            for month, ownership in ownership_by_month.items()
        ],
        staffing_raw=[
            make_staffing_row_at_offset(-91, hrs_cna="99"),
            make_staffing_row_at_offset(-90),
            make_staffing_row_at_offset(0, hrs_cna="4"),
            make_staffing_row_at_offset(90, hrs_cna="99"),
        ],
    )
    assert count_values(
        changes_df, "changed_on", "former_owner", "before_hprd", "after_hprd"
    ) == {(START_DATE.date(), "NON PROFIT", 3.2, 2): 1}


def test_length_of_stay_estimate_matches_known_duration(report):
    # A resident is admitted every other day for 21 days, so admissions and discharges never coincide.
    def get_census(offset: int) -> int:
        return sum(
            0 <= offset - admission_day < 21 for admission_day in range(-40, 40, 2)
        )

    rows = [
        make_staffing_row_at_offset(offset, mdscensus=str(get_census(offset)))
        for offset in range(-1, 30)
    ]
    assert set(
        count_values(report("length_of_stay_trend", staffing_raw=rows), "avg_stay_days")
    ) == {21}
