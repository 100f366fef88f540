"""Supplier feed definitions and their bronze-layer readers.

A bronze folder may store a feed in three forms, which are unioned on read:

* an extract ``<feed name>.parquet`` that already has the feed's column names;
* a table ``<feed name>_streamed`` with the same columns, which a stream appends to;
* one table per ingested CSV file, named after the file and using its original headers.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.sql import ddl, identifier
from rosterlake.operators.multiset import union_all
from rosterlake.sources import files
from rosterlake.sources.frames import empty_frame

LINEAGE_COLUMNS = {
    "source_file_name": "STRING",
    "ingestion_timestamp": "TIMESTAMP_NTZ",
    "ingestion_date": "STRING",
}
MODIFIED_TIME = "source_modified_time"

ROLES = ("rn", "lpn", "cna")
HOURS = tuple(
    f"hrs_{role}{suffix}" for role in ROLES for suffix in ("", "_emp", "_ctr")
)

# Reserved for columns added by downstream layers; supplier columns must not collide with these.
_DERIVED_COLUMNS = (
    "ccn",
    "year_month",
    "total_nurse_hours",
    "total_contract_hours",
    "nurse_hours_per_resident_day",
    "change_type",
    "change_version",
    "quarantine_reason",
    "quarantined_at",
    "stream_batch",
)


@dataclass(frozen=True)
class Feed:
    """A source feed's name, file name prefix and mapping of column names to CSV headers."""

    name: str
    table_prefix: str | None
    headers: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The names of the source columns, all of type string."""
        return list(self.headers)

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of every source and lineage column."""
        return dict.fromkeys(self.headers, "STRING") | LINEAGE_COLUMNS

    @property
    def schema(self) -> str:
        """The declared bronze schema as DDL."""
        return ddl(self.types)

    @property
    def streamed_name(self) -> str:
        """The name of the bronze table for record-level rather than file-level ingestion."""
        return f"{self.name}_streamed"

    def owns(self, table_name: str) -> bool:
        """Return whether a table ingested from a CSV file belongs to this feed."""
        return self.table_prefix is not None and table_name.startswith(
            self.table_prefix
        )

    def is_stored_as(self, name: str) -> bool:
        """Return whether a bronze folder entry stores this feed in any of its forms."""
        return name in (f"{self.name}.parquet", self.streamed_name) or self.owns(name)


# File names and column headers of the public CMS nursing-home exports.
STAFFING = Feed(
    "staffing_raw",
    "PBJ_Daily_Nurse_Staffing",
    {
        name: name
        for name in (
            "provnum",
            "provname",
            "state",
            "cy_qtr",
            "workdate",
            "mdscensus",
            *HOURS,
        )
    },
)
AMENDMENTS = Feed("staffing_amendments", None, STAFFING.headers)
PROVIDERS = Feed(
    "providers_raw",
    "NH_ProviderInfo",
    {
        "ccn": "CMS Certification Number (CCN)",
        "provider_name": "Provider Name",
        "city_town": "City/Town",
        "state": "State",
        "zip_code": "ZIP Code",
        "county_parish": "County/Parish",
        "ownership_type": "Ownership Type",
        "number_of_certified_beds": "Number of Certified Beds",
        "total_nursing_staff_turnover": "Total nursing staff turnover",
        "registered_nurse_turnover": "Registered Nurse turnover",
        "latitude": "Latitude",
        "longitude": "Longitude",
    },
)
CITATIONS = Feed(
    "citations_raw",
    "NH_HealthCitations",
    {
        "ccn": "CMS Certification Number (CCN)",
        "survey_date": "Survey Date",
        "deficiency_tag_number": "Deficiency Tag Number",
        "scope_severity_code": "Scope Severity Code",
        "deficiency_description": "Deficiency Description",
        "deficiency_category": "Deficiency Category",
        "inspection_cycle": "Inspection Cycle",
        "standard_deficiency": "Standard Deficiency",
        "complaint_deficiency": "Complaint Deficiency",
    },
)
FEEDS = (STAFFING, PROVIDERS, CITATIONS)


def read_feed(
    spark: SparkSession, bronze_path: str, feed: Feed, extras: bool = False
) -> DataFrame:
    """Read all rows of a feed using its column names. The result is empty if none were delivered.

    With ``extras``, undeclared columns are also kept, which requires reading the Parquet
    footers.
    """
    if not files.exists(spark, bronze_path):
        raise FileNotFoundError(f"There is no bronze folder at {bronze_path}")
    names = files.list_entries(spark, bronze_path)
    dfs = [
        read_extract(spark, files.join(bronze_path, name), feed, extras)
        for name in (f"{feed.name}.parquet", feed.streamed_name)
        if name in names
    ]
    table_paths = [files.join(bronze_path, name) for name in names if feed.owns(name)]
    if table_paths or not dfs:
        dfs.append(read_ingested(spark, table_paths, feed, extras))
    return union_all(dfs)


def read_extract(
    spark: SparkSession, path: str, feed: Feed, extras: bool = False
) -> DataFrame:
    """Read a Parquet table that already has the feed's column names."""
    if not extras:
        return spark.read.schema(feed.schema).parquet(path)
    raw_df = spark.read.parquet(path, mergeSchema=True)
    return conform_to_schema(raw_df, feed, {name: name for name in feed.columns})


def read_ingested(
    spark: SparkSession, paths: Sequence[str], feed: Feed, extras: bool = False
) -> DataFrame:
    """Read tables ingested from CSV files in a single scan.

    The source file's modification time is used as the ingestion timestamp, so deduplication does
    not depend on load order and reloading a file has no downstream effect.
    """
    if not paths:
        return empty_frame(spark, feed.schema)
    if extras:
        raw_df = spark.read.parquet(*paths, mergeSchema=True)
    else:
        source_types = dict.fromkeys(feed.headers.values(), "STRING")
        schema = ddl(source_types | LINEAGE_COLUMNS | {MODIFIED_TIME: "TIMESTAMP_NTZ"})
        raw_df = spark.read.schema(schema).parquet(*paths)
    timestamped_df = raw_df.drop("ingestion_timestamp", "ingestion_date").selectExpr(
        f"* EXCEPT ({MODIFIED_TIME})",
        f"{MODIFIED_TIME} AS ingestion_timestamp",
        f"string(date({MODIFIED_TIME})) AS ingestion_date",
    )
    return conform_to_schema(timestamped_df, feed, feed.headers)


def conform_to_schema(
    df: DataFrame, feed: Feed, headers: Mapping[str, str]
) -> DataFrame:
    """Map columns to the feed's schema by header, ignoring case and order.

    Missing columns are filled with nulls. Undeclared columns are appended with catalog-safe names.
    """
    unmatched = {name.lower(): identifier(name) for name in df.columns}
    declared_exprs = [
        f"CAST({unmatched.pop(headers.get(name, name).lower(), 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in feed.types.items()
    ]
    sanitized_names = (
        re.sub(r"[^a-z0-9]+", "_", name).strip("_") for name in unmatched
    )
    unique_names = deduplicate_column_names(
        sanitized_names, taken=[*feed.types, *_DERIVED_COLUMNS]
    )
    extra_exprs = [
        f"{old} AS {identifier(new)}"
        for old, new in zip(unmatched.values(), unique_names)
    ]
    return df.selectExpr(*declared_exprs, *extra_exprs)


def deduplicate_column_names(
    names: Iterable[str | None], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique, ignoring case, by suffixing names in use with their position."""
    used = {name.lower() for name in taken}
    result = []
    for position, name in enumerate(names, start=1):
        name = name or f"column_{position}"
        while name.lower() in used:
            name = f"{name}_{position}"
        used.add(name.lower())
        result.append(name)
    return result
