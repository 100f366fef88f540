"""Tests for rebuilds after merges, streaming, repairs and rollbacks. All rows are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from rosterlake.jobs import rollback, update
from rosterlake.jobs.workflow import run_workflow
from rosterlake.reports import REPORTS
from tests.builders import count_values, write_table

EARLY = datetime(2024, 4, 28, 23, 59, 59)
LATE = datetime(2024, 5, 13)
FIRST = datetime(2024, 4, 29)
LAST = datetime(2024, 5, 12, 23, 59, 59, 999_999)


@pytest.fixture
def build(spark, lake):
    def build_lake(*rows):
        write_table(Path(lake.bronze, "staffing_raw.parquet"), "staffing_raw", rows)
        run_workflow(spark, lake)

    return build_lake


@pytest.fixture
def contents(spark, lake):
    tables = (lake.staffing, lake.rejected, lake.fact)

    def snapshot_table(table):
        df = spark.table(table.catalog_name).drop("quarantined_at")
        return count_values(df, *sorted(df.columns))

    return lambda: list(map(snapshot_table, tables))


def test_withdraw_loads_rejects_reversed_date_range(spark, lake):
    with pytest.raises(ValueError, match="after the last"):
        rollback.withdraw_loads(spark, lake, date(2024, 5, 2), date(2024, 5, 1))
