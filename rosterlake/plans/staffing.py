"""Validate, cast and deduplicate raw payroll records into one row per facility and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.functions import exact
from rosterlake.functions.dates import parse_compact_date, year_month
from rosterlake.functions.numbers import is_non_negative_number, number
from rosterlake.functions.sql import identifier
from rosterlake.functions.text import CCN_WIDTH, is_blank, zero_pad
from rosterlake.operators.dedupe import deduplicate_by_key
from rosterlake.operators.validation import Rule, filter_invalid, filter_valid
from rosterlake.sources.feeds import HOURS, ROLES
from rosterlake.sources.lake import DAILY_METRICS, DAY_KEY
from rosterlake.sources.lookup import MONTH_COLUMN

# The values a facility reports each day. Rows that match on these columns are the same version.
REPORTED_COLUMNS = ("state", "mdscensus", *HOURS)
# Keep the most recently ingested row per day, breaking ties by the greatest reported values.
DEDUP_ORDER = ("ingestion_timestamp", *REPORTED_COLUMNS)
# Break any remaining ties by the greatest source file path.
LINEAGE_DEDUP_ORDER = (*DEDUP_ORDER, "source_file_name")
DAY_COLUMNS = (*DAY_KEY, "state", *DAILY_METRICS)
TOTAL_COLUMNS = (
    "total_nurse_hours",
    "total_contract_hours",
    "nurse_hours_per_resident_day",
)
DERIVED_COLUMNS = (*TOTAL_COLUMNS, MONTH_COLUMN)

CCN = zero_pad("trim(provnum)")
WORK_DATE = parse_compact_date("workdate")
WORK_MONTH = f"{year_month('workdate')} AS {MONTH_COLUMN}"

MISSING_PROVIDER = Rule("MISSING_PROVIDER_NUM", is_blank("provnum"))
INVALID_DATE = Rule("INVALID_WORK_DATE", f"{WORK_DATE} IS NULL")
INVALID_CENSUS = Rule(
    "INVALID_CENSUS_VALUE", f"NOT {is_non_negative_number('mdscensus')}"
)
RULES = (MISSING_PROVIDER, INVALID_DATE, INVALID_CENSUS)
# By default an overlong key is truncated and may collide with another facility's key.
STRICT_RULES = (
    *RULES,
    Rule("INVALID_PROVIDER_NUM", f"length(trim(provnum)) > {CCN_WIDTH}"),
)
# Maps each rule that parses a string to its equivalent on the typed column.
_TYPED_RULES = {
    INVALID_DATE: Rule(INVALID_DATE.name, "workdate IS NULL"),
    INVALID_CENSUS: Rule(INVALID_CENSUS.name, "(mdscensus >= 0) IS NOT TRUE"),
}


def get_rejected_rows(bronze_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the raw rows that fail validation, with the first failed rule as the reason."""
    return filter_invalid(bronze_df, rules)


def get_valid_rows(bronze_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return valid rows cast to silver types, keeping duplicates. Unparseable hours become 0."""
    raw_rules = [rule for rule in rules if rule not in _TYPED_RULES]
    typed_rules = [_TYPED_RULES[rule] for rule in rules if rule in _TYPED_RULES]
    typed_df = cast_to_silver_types(
        filter_valid(bronze_df, raw_rules) if raw_rules else bronze_df
    )
    # Spark inlines a column's parse expression into every filter on it, unless a generator emits it.
    parsed_df = typed_df.selectExpr(
        "* EXCEPT (workdate, mdscensus)", "inline(array(struct(workdate, mdscensus)))"
    ).selectExpr(*map(identifier, typed_df.columns))
    return filter_valid(parsed_df, typed_rules) if typed_rules else parsed_df


def cast_to_silver_types(bronze_df: DataFrame) -> DataFrame:
    """Add the silver key and cast columns to their silver types, without validating rows."""
    return with_numbers(with_silver_keys(bronze_df))


def with_silver_keys(bronze_df: DataFrame) -> DataFrame:
    """Normalize the key and state. Numeric columns, the costliest to parse, remain strings."""
    column_exprs = {
        "ccn": CCN,
        "workdate": WORK_DATE,
        "state": "nullif(trim(state), '')",
        **{name: name for name in ("mdscensus", *HOURS)},
    }
    return bronze_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        *(identifier(name) for name in bronze_df.columns if name not in column_exprs),
    )


def with_numbers(keyed: DataFrame) -> DataFrame:
    """Parse the census and hours columns in the output of :func:`with_silver_keys`."""
    parse_exprs = {name: f"coalesce({number(name)}, 0d) AS {name}" for name in HOURS}
    parse_exprs["mdscensus"] = f"{number('mdscensus')} AS mdscensus"
    return keyed.selectExpr(
        *(parse_exprs.get(name, identifier(name)) for name in keyed.columns)
    )


def select_day_keys(daily_df: DataFrame) -> DataFrame:
    """Select the facility, date and month used to look up a day in a stored table."""
    return daily_df.selectExpr(*DAY_KEY, WORK_MONTH)


def with_derived_columns(daily_df: DataFrame) -> DataFrame:
    """Add the total columns and the month column."""
    return with_totals(daily_df).selectExpr("*", WORK_MONTH)


def with_totals(daily_df: DataFrame) -> DataFrame:
    """Add total nurse hours, contract hours and hours per resident day (0 if the census is 0)."""
    return daily_df.selectExpr(
        "*",
        f"{exact.add(*(f'hrs_{role}' for role in ROLES))} AS total_nurse_hours",
        f"{exact.add(*(f'hrs_{role}_ctr' for role in ROLES))} AS total_contract_hours",
    ).selectExpr(
        "*",
        f"{exact.ratio('total_nurse_hours', 'mdscensus')} AS nurse_hours_per_resident_day",
    )


def clean_staffing(bronze_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the latest valid row per facility day, with totals and all other bronze columns."""
    return deduplicate_days(get_valid_rows(bronze_df, rules))


def deduplicate_days(valid_df: DataFrame) -> DataFrame:
    """Like :func:`clean_staffing`, for rows that are already validated and typed."""
    return with_derived_columns(
        deduplicate_by_key(valid_df, DAY_KEY, LINEAGE_DEDUP_ORDER)
    )


def clean_staffing_metrics(
    bronze_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Like :func:`clean_staffing`, but drop name and lineage columns before the shuffle."""
    deduped_df = _deduplicate_leading_columns(
        get_valid_rows(bronze_df, rules), DEDUP_ORDER
    )
    return with_derived_columns(deduped_df).selectExpr(*DAY_COLUMNS, MONTH_COLUMN)


def clean_census_metrics(bronze_df: DataFrame) -> DataFrame:
    """Return the latest state and census per facility day, without reading the hours columns."""
    return _deduplicate_leading_columns(
        get_valid_rows(bronze_df), DEDUP_ORDER[: -len(HOURS)]
    ).drop("ingestion_timestamp")


def _deduplicate_leading_columns(
    valid_df: DataFrame, leading_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate using only a prefix of the sort order; later columns can't affect its values."""
    return deduplicate_by_key(
        valid_df.selectExpr(*DAY_KEY, *leading_cols), DAY_KEY, leading_cols
    )
