"""Tests for quarantining and replaying rejected rows. The invalid rows are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from rosterlake.jobs.quarantine import quarantine_rejects
from rosterlake.jobs.repair import replay_quarantine
from rosterlake.plans.staffing import clean_staffing
from tests.builders import make_staffing_row, make_input_df, count_values

NO_KEY = make_staffing_row(provnum=None)
NO_DATE = make_staffing_row(workdate="soon")


@pytest.fixture
def quarantine(spark, lake):
    """Quarantine invalid rows and return the stored row count per reason."""

    def quarantine_and_count(*rows, **options):
        quarantine_rejects(make_input_df(spark, "staffing_raw", rows), lake, **options)
        return count_values(lake.rejected.read(spark), "quarantine_reason")

    return quarantine_and_count


def test_rejected_rows_are_partitioned_by_reason_and_timestamped(
    spark, lake, quarantine
):
    quarantine(NO_DATE, make_staffing_row())
    assert Path(lake.rejected.path, "quarantine_reason=INVALID_WORK_DATE").is_dir()
    stored_row = lake.rejected.read(spark).first().asDict()
    assert (
        NO_DATE.items() <= stored_row.items()
        and stored_row["quarantined_at"] is not None
    )


def test_quarantine_is_idempotent(spark, lake, quarantine):
    assert quarantine(NO_KEY, NO_KEY) == {"MISSING_PROVIDER_NUM": 2}
    before = count_values(lake.rejected.read(spark))
    quarantine(NO_KEY, NO_KEY)
    assert count_values(lake.rejected.read(spark)) == before


def test_new_rejects_are_appended_to_quarantine(quarantine):
    quarantine(NO_KEY)
    assert quarantine(NO_DATE) == {"MISSING_PROVIDER_NUM": 1, "INVALID_WORK_DATE": 1}


def test_rerun_completes_partial_quarantine_write(quarantine):
    quarantine(NO_KEY)
    assert quarantine(NO_KEY, NO_KEY, NO_KEY) == {"MISSING_PROVIDER_NUM": 3}


def test_quarantine_is_idempotent_per_stream_batch(quarantine):
    for batch_id in ("s/0", "s/1", "s/1"):
        counts_by_reason = quarantine(NO_KEY, stream_batch=batch_id)
    assert counts_by_reason == {"MISSING_PROVIDER_NUM": 2}


def test_replay_inserts_only_missing_days_and_is_idempotent(spark, lake):
    rows = [
        make_staffing_row(workdate="20240401", mdscensus="1"),
        make_staffing_row(datetime(2025, 1, 1), workdate="2024-04-01", mdscensus="99"),
        make_staffing_row(workdate="04/02/2024", mdscensus="2"),
        make_staffing_row(datetime(2024, 4, 3), workdate="2024-04-02", mdscensus="99"),
        make_staffing_row(workdate="20240403.0", mdscensus="3", state="XA"),
        make_staffing_row(workdate="2024-04-04", mdscensus="n/a"),
        make_staffing_row(workdate="02/30/2024"),
        make_staffing_row(workdate="2024-04-05.0"),
    ]
    bronze_df = make_input_df(spark, "staffing_raw", rows)
    lake.staffing.overwrite(clean_staffing(bronze_df))
    quarantine_rejects(bronze_df, lake)

    assert [replay_quarantine(spark, lake).added.count() for _ in range(2)] == [2, 0]
    silver_counts = count_values(lake.staffing.read(spark), "workdate", "mdscensus")
    assert silver_counts == {(date(2024, 4, day), day): 1 for day in (1, 2, 3)}
    assert lake.rejected.read(spark).count() == 7
