"""Builders for small input tables. All facilities and values are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlake.sources.feeds import AMENDMENTS, CITATIONS, PROVIDERS, STAFFING

LOADED = datetime(2024, 5, 1, 3, 30)

_LINEAGE_FIELDS = [
    ("source_file_name", pa.string()),
    ("ingestion_timestamp", pa.timestamp("us")),
    ("ingestion_date", pa.string()),
]
SCHEMAS = {
    **{
        feed.name: pa.schema(
            [(name, pa.string()) for name in feed.columns] + _LINEAGE_FIELDS
        )
        for feed in (STAFFING, AMENDMENTS, PROVIDERS, CITATIONS)
    },
    "landing_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("folder", pa.string()),
            ("file_name", pa.string()),
            ("mime_type", pa.string()),
            ("trashed", pa.bool_()),
            ("modified_time", pa.timestamp("us")),
            ("header_line", pa.string()),
        ]
    ),
    "landing_records": pa.schema(
        [
            ("record_id", pa.int64()),
            ("file_id", pa.int64()),
            ("record_text", pa.string()),
        ]
    ),
}


def make_staffing_row(loaded: datetime = LOADED, **overrides) -> dict:
    """Build a staffing row from valid defaults, with ``overrides`` applied."""
    row = {
        "provnum": "000001",
        "state": "QV",
        "workdate": "20240401",
        "mdscensus": "10",
    }
    return (
        row
        | {"hrs_rn": "8", "hrs_lpn": "8", "hrs_cna": "16"}
        | _make_lineage_columns(loaded)
        | overrides
    )


def make_provider_row(loaded: datetime = LOADED, **overrides) -> dict:
    """Build a provider row with ``overrides`` applied."""
    row = {"ccn": "000001", "provider_name": "ELM HOUSE", "state": "QV"}
    row |= {"ownership_type": "Non profit", "number_of_certified_beds": "20"}
    return row | _make_lineage_columns(loaded) | overrides


def make_citation_row(loaded: datetime = LOADED, **overrides) -> dict:
    """Build a citation row with ``overrides`` applied."""
    row = {
        "ccn": "000001",
        "survey_date": "2024-04-15",
        "deficiency_tag_number": "0700",
    }
    return (
        row | {"scope_severity_code": "D"} | _make_lineage_columns(loaded) | overrides
    )


def make_drive_export(*files: dict) -> dict[str, list[dict]]:
    """Build both drive export tables from files with a name, a header line and ``records``."""
    file_rows, record_rows = [], []
    for file_id, file in enumerate(files, start=1):
        defaults = {"folder": "inbox", "mime_type": "text/csv", "trashed": False}
        file_rows.append(
            defaults | {"file_id": file_id, "modified_time": LOADED} | file
        )
        for text in file.get("records", ()):
            record_rows.append(
                {
                    "record_id": 3 * len(record_rows),
                    "file_id": file_id,
                    "record_text": text,
                }
            )
    return {"landing_files": file_rows, "landing_records": record_rows}


def write_table(path: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the named input table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_input_tables(folder: str | Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_table(Path(folder, f"{name}.parquet"), name, tables.get(name, ()))
    return str(folder)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), schema
    )


def columns(spark: SparkSession, **data: Iterable) -> DataFrame:
    """Create a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in data.items()})
    )


def count_values(df: DataFrame, *cols: str) -> Counter:
    """Count each value of one column, or each tuple of several (all columns by default)."""
    rows = df.select(*cols or df.columns).collect()
    return Counter(row[0] if len(cols) == 1 else tuple(row) for row in rows)


def _make_lineage_columns(loaded: datetime) -> dict:
    return {
        "source_file_name": f"load_{loaded:%Y%m%d}.csv",
        "ingestion_timestamp": loaded,
        "ingestion_date": str(loaded.date()),
    }
