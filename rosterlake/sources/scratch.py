"""Scratch storage that survives executor loss.

All scratch data is stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rosterlake.session import is_local
from rosterlake.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one if unset."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, "file:" + tempfile.mkdtemp(prefix="rosterlake-")
    )
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.setCheckpointDir(hadoop_path.toString())
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = files.join(get_scratch_root(spark), f"rosterlake-{uuid.uuid4().hex}")
    files.make_folder(spark, folder)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint retains the size estimate, which joins multiply. In a loop the estimate soon grows
    to millions of digits and stalls query planning.
    """
    return _write_and_reload(
        df, files.join(create_scratch_folder(df.sparkSession), "rows")
    )


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_as_parquet`; delete its tables on context exit."""
    folder = create_scratch_folder(spark)
    try:
        yield lambda df: _write_and_reload(df, files.join(folder, uuid.uuid4().hex))
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
