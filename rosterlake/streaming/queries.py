"""Replays of the streaming jobs on stored input data.

Each function streams a folder of input tables through a job into a temporary lake, and returns the
job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.plans.layers import Layers
from rosterlake.plans.monthly import FACT_COLUMNS
from rosterlake.plans.staffing import DAY_COLUMNS
from rosterlake.sources import drive
from rosterlake.sources.feeds import AMENDMENTS, LINEAGE_COLUMNS, STAFFING
from rosterlake.sources.lake import Lake
from rosterlake.sources.lookup import MONTH_COLUMN
from rosterlake.streaming.bronze import load_records
from rosterlake.streaming.monitors import monitor_quality
from rosterlake.streaming.runner import replay_in_batches


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a drive export's staffing records into bronze exactly once, and return the rows."""
    table = Lake.temporary(spark).streamed_staffing
    selected_files = drive.select_files(
        drive.read_listing(spark, data_dir), feed=STAFFING
    )
    records = drive.read_records(spark, data_dir)
    replay_in_batches(
        records,
        lambda stream: load_records(stream, selected_files, STAFFING, table.path),
    )
    return table.read(spark).drop(*LINEAGE_COLUMNS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection rates and delivery delays per load day."""
    lake = Lake.temporary(spark)
    replay_in_batches(
        Layers(spark, data_dir).bronze(STAFFING),
        lambda stream: monitor_quality(stream, lake),
    )
    return lake.load_quality.read(spark)
