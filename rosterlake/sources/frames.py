"""Build small DataFrames from driver-side job metadata, such as one row per file or table."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a plan literal. Unlike ``createDataFrame``, starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)),
        ArrayType(row_type),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Build an empty DataFrame that lets the optimizer prune dependent operators."""
    return literal_frame(spark, [], schema).filter("false")
