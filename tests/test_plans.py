"""Tests that the physical plans scale to large, skewed tables."""

import re

import pytest

from rosterlake.dashboard import frames
from rosterlake.dashboard.examples import FACILITY
from rosterlake.dashboard.frames import Selection
from rosterlake.operators import joins
from rosterlake.plans.layers import Layers
from rosterlake.plans.monthly import build_monthly_fact
from rosterlake.reports import REPORTS
from rosterlake.session import overriding
from rosterlake.sources import catalog
from tests.builders import columns

READ_ONLY_REPORTS = [
    name
    for name, report in REPORTS.items()
    if report.__module__.split(".")[1] in ("analytics", "audits", "dashboard")
]


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with overriding(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_global_windows(
    spark, awkward_dir, plan, name
):
    plan_text = plan(REPORTS[name](spark, awkward_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_text
    )
    # Only already aggregated data may be shuffled to a single partition.
    for shuffle_input in re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text):
        assert "Aggregate(keys=[]" in shuffle_input


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(Layers(spark, sample_dir).staffing)
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning\(ccn#\d+, workdate.*\n(.*)", plan_text
    )
    assert "partial_max" in shuffle_input


@pytest.mark.parametrize("name", ["layer_reconciliation", "nurse_hours_forecast"])
def test_bronze_is_scanned_once(spark, sample_dir, plan, name):
    assert plan(REPORTS[name](spark, sample_dir)).count("FileScan") == 1


def test_reports_prune_unused_columns(spark, sample_dir, plan):
    def get_scanned_columns(name: str) -> set[str]:
        (schema,) = re.findall(
            r"ReadSchema: struct<(.*)>", plan(REPORTS[name](spark, sample_dir))
        )
        return set(re.findall(r"(\w+):", schema))

    assert get_scanned_columns("approx_heavy_submitters") == {"provnum"}
    assert get_scanned_columns("reporting_gaps") == {"provnum", "workdate", "mdscensus"}
    assert get_scanned_columns("census_daily_trend") == get_scanned_columns(
        "reporting_gaps"
    ) | {"state", "ingestion_timestamp"}
    assert get_scanned_columns("role_mix").isdisjoint(
        {"provname", "cy_qtr", "source_file_name"}
    )


def test_selection_prunes_fact_partitions_and_pushes_down_filters(
    spark, lake, sample_dir, plan
):
    layers = Layers(spark, sample_dir)
    lake.fact.overwrite(build_monthly_fact(layers.staffing))
    lake.dimension.overwrite(layers.providers)
    gold_dfs = lake.fact.read(spark), lake.dimension.read(spark)

    plan_text = plan(frames.serving_rows(*gold_dfs, Selection("QV", FACILITY)))
    assert re.search(r"PartitionFilters: \[[^]]*state#\d+ = QV", plan_text)
    assert f"EqualTo(provider_name,{FACILITY})" in plan_text
    assert re.search(r"fact_gold_monthly_staffing.*(In|EqualTo)\(ccn,", plan_text)
    assert "TakeOrderedAndProject" in plan(
        frames.top_facilities_by_contract_hours(*gold_dfs)
    )


def test_facility_filter_is_applied_before_shuffle(spark, sample_dir, plan):
    layers = Layers(spark, sample_dir)
    selection = Selection(facility=FACILITY)
    plan_text = plan(frames.serving_rows(layers.fact, layers.providers, selection))
    (scan,) = re.findall(r"FileScan.*staffing_raw", plan_text)
    assert re.search(r"lpad\(trim\(provnum#\d+, None\), 6, 0\) (IN|=) ", scan)


def test_join_side_is_broadcast_only_within_size_limit(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)

    def is_broadcast(text: str) -> bool:
        right_df = joins.broadcast_if_small(
            columns(spark, id=[1, 2], notes=[[text], None])
        )
        with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return "BroadcastHashJoin" in plan(spark.range(10).join(right_df, "id"))

    assert is_broadcast("short") and not is_broadcast("long" * 300)
