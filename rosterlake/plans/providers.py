"""Build the provider dimension and its history from registry snapshots."""

from pyspark.sql import DataFrame

from rosterlake.functions.numbers import number, parse_int
from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.text import zero_pad
from rosterlake.operators.cleaning import strip_quotes
from rosterlake.operators.dedupe import deduplicate_by_key

_ATTRIBUTES = {
    "provider_name": "provider_name",
    "city": "city_town",
    "state": "state",
    "zip_code": zero_pad("zip_code", 5),
    "county": "county_parish",
    "ownership_type": "ownership_type",
    "certified_beds": f"coalesce({parse_int('number_of_certified_beds')}, 0)",
    "total_nursing_turnover_pct": number("total_nursing_staff_turnover"),
    "rn_turnover_pct": number("registered_nurse_turnover"),
    "latitude": number("latitude"),
    "longitude": number("longitude"),
}
_DEDUP_ORDER = ("ingestion_timestamp", *_ATTRIBUTES)

PROVIDER_COLUMNS = ("ccn", *_ATTRIBUTES)
TRACKED_COLUMNS = ("provider_name", "ownership_type", "certified_beds")


def clean_providers(bronze_df: DataFrame) -> DataFrame:
    """Return the latest record for each facility, even if it is missing from later snapshots."""
    latest_df = deduplicate_by_key(
        _parse_provider_rows(bronze_df), ["ccn"], _DEDUP_ORDER
    )
    return latest_df.selectExpr(*PROVIDER_COLUMNS)


def build_provider_history(bronze_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each facility's name, ownership type and bed count.

    ``valid_to`` is exclusive and null for the current version. The window functions process at most
    one row per facility and snapshot date.
    """
    dated_df = _parse_provider_rows(bronze_df).selectExpr(
        "*", "date(ingestion_timestamp) AS valid_from"
    )
    snapshots_df = deduplicate_by_key(dated_df, ["ccn", "valid_from"], _DEDUP_ORDER)
    window = "OVER (PARTITION BY ccn ORDER BY valid_from)"
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    flagged_df = snapshots_df.selectExpr(
        "*", f"{tracked_struct} <=> lag({tracked_struct}) {window} AS unchanged"
    )
    return flagged_df.filter("NOT unchanged").selectExpr(
        "ccn",
        f"row_number() {window} AS version_number",
        *TRACKED_COLUMNS,
        "valid_from",
        f"lead(valid_from) {window} AS valid_to",
    )


def _parse_provider_rows(bronze_df: DataFrame) -> DataFrame:
    # Filter out blank keys before zero-padding, which would turn them into CCN 000000.
    valid_df = strip_quotes(bronze_df).filter("ccn <> ''")
    return valid_df.select(
        "ingestion_timestamp", *aliased_columns(ccn=zero_pad("ccn"), **_ATTRIBUTES)
    )
