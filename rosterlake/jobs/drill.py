"""Fault injection drills that fail the workflow and report the resulting table row counts."""

import uuid
from contextlib import suppress
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.silver import silver_tables
from rosterlake.jobs.workflow import FAILED, SUCCEEDED, run_log, run_workflow
from rosterlake.sources import catalog, files, scratch
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.lake import Lake
from rosterlake.sources.tables import Table


class InjectedFailure(Exception):
    """Raised by a drill to simulate a failure."""


class LakeWithOutage(Lake):
    """A lake on the same storage that simulates an outage of the silver staffing table."""

    @property
    def staffing(self) -> Table:
        raise InjectedFailure("The silver staffing table is out of reach")


def restart_drill(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return table row counts after restarting a failed run, and again after a full rerun.

    The first attempt fails in the silver job after the quarantine has been written. Both counts
    should match those of an uninterrupted run.
    """
    run_id = f"drill-{uuid.uuid4().hex[:8]}"
    with suppress(InjectedFailure):
        run_workflow(spark, LakeWithOutage(**asdict(lake)), run_id=run_id)

    tables = [*silver_tables(lake), lake.fact, lake.dimension]
    run_workflow(spark, lake, run_id=run_id)
    restart_counts = catalog.count_table_rows(spark, tables)
    run_workflow(spark, lake)
    rerun_counts = catalog.count_table_rows(spark, tables)
    return literal_frame(
        spark,
        zip((table.name for table in tables), restart_counts, rerun_counts),
        "table_name STRING, row_count BIGINT, rerun_row_count BIGINT",
    )


def input_drill(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return table row counts after runs with valid, missing and empty bronze directories.

    The last two runs should be logged as failed and leave the row counts unchanged.
    """
    empty_dir = scratch.create_scratch_folder(spark)
    tables = [*silver_tables(lake), lake.fact, lake.dimension]
    rows = []
    for attempt, bronze in enumerate(
        [lake.bronze, files.join(empty_dir, "missing"), empty_dir], start=1
    ):
        run_id = f"drill-{uuid.uuid4().hex[:8]}"
        with suppress(FileNotFoundError):
            run_workflow(spark, replace(lake, bronze=bronze), run_id=run_id)
        failures = run_log(spark, lake).filter(
            f"run_id = '{run_id}' AND outcome = '{FAILED}'"
        )
        status = SUCCEEDED if failures.isEmpty() else FAILED
        counts = catalog.count_table_rows(spark, tables)
        rows += [
            (attempt, table.name, status, count) for table, count in zip(tables, counts)
        ]
    schema = "attempt INT, table_name STRING, run_status STRING, row_count BIGINT"
    return literal_frame(spark, rows, schema)
