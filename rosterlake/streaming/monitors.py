"""Data quality monitoring for daily loads on the staffing stream."""

from pyspark.sql import DataFrame

from rosterlake.audits.loads import load_quality
from rosterlake.sources import catalog
from rosterlake.sources.lake import Lake
from rosterlake.streaming.runner import SMALL_STATE_SETTINGS, StreamJob


def monitor_quality(stream: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that writes rejection and delay metrics per load day after every batch.

    The streaming state holds one row per day.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, _: int) -> None:
        lake.load_quality.overwrite(batch_df)
        catalog.register(spark, lake.load_quality, batch_df.schema)

    writer = load_quality(stream).writeStream.outputMode("complete")
    return StreamJob(spark, writer.foreachBatch(write_batch), SMALL_STATE_SETTINGS)
