"""Source data audits: CSV field counts, schema inference and bronze column profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rosterlake.functions.inference import common_type, type_rank
from rosterlake.functions.numbers import number
from rosterlake.functions.sql import identifier, aliased_columns
from rosterlake.operators.multiset import union_all
from rosterlake.sources.drive import parse_data_records
from rosterlake.sources.frames import literal_frame


def find_ragged_records(records: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Find records with fewer or more fields than the header, which a load would pad or truncate."""
    field_counts = parse_data_records(records, selected_files).selectExpr(
        "record_id",
        "table_name",
        "size(header) AS expected_fields",
        "size(fields) AS found_fields",
    )
    return field_counts.filter("found_fields <> expected_fields").selectExpr(
        "*", "if(found_fields < expected_fields, 'SHORT', 'LONG') AS problem"
    )


def infer_column_types(records: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count nulls, per file and column."""
    type_ranks = (
        parse_data_records(records, selected_files)
        .selectExpr(
            "file_id", "posexplode(slice(fields, 1, size(header))) AS (position, field)"
        )
        .selectExpr("file_id", "position", "nullif(field, '') AS value")
        .selectExpr("file_id", "position", f"{type_rank('value')} AS rank")
    )
    column_stats = type_ranks.groupBy("file_id", "position").agg(
        *aliased_columns(
            fields="count(*)", filled="count(rank)", type=common_type("rank")
        )
    )
    header_columns = selected_files.selectExpr(
        "file_id", "table_name", "posexplode(header) AS (position, column_name)"
    )
    # Every record has a first field, so the largest per-column count is the file's record count.
    return (
        header_columns.join(column_stats, ["file_id", "position"], "left")
        .selectExpr("*", "max(fields) OVER (PARTITION BY file_id) AS records")
        .filter("records > 0")
        .selectExpr(
            "table_name",
            "position + 1 AS column_position",
            "coalesce(column_name, '') AS column_name",
            "coalesce(type, 'string') AS inferred_type",
            "records - coalesce(filled, 0) AS null_count",
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute profiling statistics for every column of the given string-typed tables.

    Rows are pre-aggregated by value, so each distinct value is inspected once and a single shuffle
    gives exact distinct counts for all columns.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]

    def unpivot_table(table: str) -> DataFrame:
        pairs = [
            f"{i}, {identifier(name)}"
            for i, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        return tables[table].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (id, value)"
        )

    count_exprs = {
        "row_count": "sum(copies)",
        "null_count": "sum(copies) FILTER (WHERE value IS NULL)",
        "blank_count": "sum(copies) FILTER (WHERE trim(value) = '')",
        "quoted_count": "sum(copies) FILTER (WHERE contains(value, '\"'))",
        "number_count": f"sum(copies) FILTER (WHERE {number('value')} IS NOT NULL)",
        "distinct_count": "count(value)",
    }
    profile = (
        union_all(map(unpivot_table, tables))
        .groupBy("id", "value")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("id")
        .agg(*aliased_columns(**count_exprs, max_length="max(length(value))"))
    )
    column_lookup = literal_frame(
        profile.sparkSession,
        [(i, *column) for i, column in enumerate(columns)],
        "id INT, table_name STRING, column_name STRING",
    )
    return column_lookup.join(profile, "id", "left").selectExpr(
        "table_name",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "max_length",
    )
