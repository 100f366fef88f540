"""Helpers for running Python functions over Arrow batches of text on the executors."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.arrays import to_bytes_and_offsets
from rosterlake.sources import files, scratch

SLICE_BYTES = 4 * 2**20
BATCH_BYTES = 11 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, and limit the Arrow batch size.

    The JVM and the Python worker each hold several off-heap copies of a batch, so the limit is set
    well below Spark's default unless the session already configures one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)

    package = Path(__file__).parents[1]
    # If the package was imported from an archive, it was already distributed with --py-files.
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = files.join(
        scratch.create_scratch_folder(spark), f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _prepared_contexts.add(spark.sparkContext)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_expr: str = "text",
) -> Column:
    """Apply ``func`` to ``text_expr`` as an Arrow UDF, returning one result per row.

    The function receives complete texts, a few megabytes at a time, so its memory usage does not
    depend on Spark's batch size. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in bounded_slices(texts))
            # Workers are reused, and Arrow would otherwise retain each operator's peak memory.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(F.expr(to_valid_utf8(text_expr)))


def to_valid_utf8(expr: str) -> str:
    """Return a SQL expression that converts ``expr`` to non-null UTF-8 that Python can decode."""
    return f"make_valid_utf8(coalesce({expr}, ''))"


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger text gets its own slice."""
    _, offsets = to_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        end = max(int(end_within_limit), start + 1)
        yield slice(start, end)
        start = end
