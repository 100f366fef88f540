"""Run streaming jobs on a live folder or by replaying a stored table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rosterlake.session import overriding
from rosterlake.sources import files, scratch

# Each shuffle partition commits a state store after every batch, and adaptive query execution can't
# coalesce them.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with its own Spark config overrides."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)

    def run(self, checkpoint: str, interval: str | None = None) -> None:
        """Resume from the checkpoint, and stop once caught up unless given an ``interval``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query copies the session config when it starts.
        with _START_LOCK, overriding(self.spark, self.settings):
            query = (
                self.writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder recursively, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark ignores files more than a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def replay_in_batches(
    df: DataFrame, build_job: Callable[[DataFrame], StreamJob], batches: int = 3
) -> None:
    """Replay a stored table through a streaming job, in evenly sized batches and arbitrary order.

    The stream stops after each batch and resumes from its checkpoint, as it does when run on a
    schedule.
    """
    spark = df.sparkSession
    scratch_folder = scratch.create_scratch_folder(spark)
    staging_folder = files.join(scratch_folder, "waiting")
    source_folder = files.join(scratch_folder, "arrived")
    batched = df.selectExpr("*", f"pmod(xxhash64(*), {batches}) AS batch")

    files.make_folder(spark, source_folder)
    job = build_job(read_parquet_stream(spark, source_folder, df.schema))
    for batch in range(batches):
        # A single write partitioned by batch would make every task sort all of its input rows.
        folder = files.join(staging_folder, str(batch))
        batched.filter(f"batch = {batch}").drop("batch").write.parquet(folder)
        if not spark.read.schema(df.schema).parquet(folder).isEmpty():
            files.move(spark, folder, files.join(source_folder, str(batch)))
            job.run(files.join(scratch_folder, "checkpoint"))
