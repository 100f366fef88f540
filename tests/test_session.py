"""Tests for session config overrides, concurrent jobs and the shared scratch directory."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterlake.session import overriding, run_concurrently
from rosterlake.sources import scratch


def test_config_overrides_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with overriding(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "77",
            "77",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def run_slow_job():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert completed


def test_scratch_data_and_checkpoints_are_under_scratch_root(spark):
    scratch_root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    assert (
        Path(scratch.create_scratch_folder(spark).removeprefix("file:")).parent
        == scratch_root
    )
    assert scratch.materialize(spark.range(5)).count() == 5
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(scratch_root) and any(
        checkpoint_dir.glob("rdd-*/part-*")
    )


def test_cluster_requires_configured_scratch_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_SETTING: "hdfs:///work"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///work"
