"""Empty-input tests for reports. Queries expressible in SQL must match their spec on DuckDB."""

import pytest

from rosterlake import reports
from rosterlake.dashboard import examples
from rosterlake.specs import list_specs

# SQL specs for queries that take a selection are written against an example selection.
REPORTS = {
    name: getattr(examples, name, report) for name, report in reports.REPORTS.items()
}
REPORTS_WITH_SPECS = sorted(set(REPORTS) & set(list_specs()))
# These are tested separately using error bounds, brute-force results or holdout accuracy.
REPORTS_WITHOUT_SPECS = [
    "approx_facility_counts",
    "approx_heavy_submitters",
    "approx_hprd_quantiles",
    "census_season_effects",
    "nurse_hours_forecast",
    "serious_citation_risk",
    "staffing_profile_clusters",
]
REPORTS_REQUIRING_FILE = ["landing_to_bronze", "landing_to_gold_run"]


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SPECS)
def test_estimates_and_models_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", REPORTS_REQUIRING_FILE)
def test_ingestion_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(FileNotFoundError):
        REPORTS[name](spark, empty_dir)


def test_profile_lists_columns_of_empty_tables(spark, empty_dir):
    rows = REPORTS["bronze_column_profile"](spark, empty_dir).collect()
    assert len(rows) == 15 + 12 + 9
    assert {tuple(row[2:]) for row in rows} == {(0, 0, 0, 0, 0, 0, None)}
