"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    fingerprint keep_id kept keep score spans token_ids piece length sequence_id offset row_key doc
    key run claim block bytes votes words text_hash signals both item shard _salt a.b
""".split()

_STOP_WORDS = "the of and to in is that for".split()
_SYLLABLES = "ba ker lo mi nu pre sta tion vel wor dé zü".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.3 else synthetic_word

    sentences = (
        " ".join(generate_word() for _ in range(10)) for _ in range(words // 10)
    )
    return "".join(
        text.capitalize() + rng.choice([". ", ". ", ".\n"]) for text in sentences
    )


# Covers null, duplicate and boundary IDs; null, blank and very long texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u00a0 \u2003x 中文 😀 \x00 \x1c it's 123"),
    (6, prose(1, 30_000)),
    (7, prose(2)),
    (7, prose(2)),
    (7, prose(3)),
    (None, prose(3)),
    (None, prose(4)),
    (None, None),
    (-(2**63), prose(5)),
    (2**63 - 1, prose(5)),
    (8, "a" * 20_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = (
        F.lit(None if len(n) % 2 else n).cast("string").alias(n)
        for n in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(arrow_table).select("*", *extra_columns)


def read_rows(data_dir: str, table: str = "documents", *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, defaulting to document ID and text."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=[*columns] or DOCUMENT_SCHEMA.names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def query_duckdb(statement: str, data_dir: str, table: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against one Parquet table and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
        return connection.sql(statement).fetchall()


def write_rows(
    data_dir: Path, table: str, schema: pa.Schema, rows: Iterable[tuple]
) -> str:
    """Write rows to a Parquet table in `data_dir` and return the directory path."""
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet")
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
