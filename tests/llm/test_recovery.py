"""Tests that operators return the same rows after shuffle output is lost mid-job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from rosterlake.llm import queries
from rosterlake.llm.chat import format_conversations
from tests.builders import count_values


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle output once during each job.

    Yields a list of the affected job IDs, which is updated as jobs run.
    """
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc.getConf().get("spark.executor.id")
    status_tracker = sc.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.001):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and job_id not in affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.append(job_id)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


def crowded_chats(spark: SparkSession, folder: str):
    turns_df = queries.read_table(spark, folder, "conversations")
    skewed_df = turns_df.selectExpr("conv_id % 3 AS conv_id", "turn", "role", "text")
    return format_conversations(skewed_df, turns_per_part=8).drop("loss_spans")


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.language_model_scores,
        queries.quality_scores,
        queries.packed_pieces,
        crowded_chats,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = count_values(query(spark, sample_dir))
    with losing_shuffles(spark) as affected_job_ids:
        assert count_values(query(spark, sample_dir)) == expected
    assert affected_job_ids
