"""Strict date parsing and formatting, independent of time zone and parser settings."""

from rosterlake.functions.text import ends_in_digit


def parse_iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\d\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS DATE) END"


def parse_compact_date(text: str) -> str:
    """Parse a date in strict ``yyyyMMdd`` format, returning null if it is invalid."""
    # The cast validates the rest, but would accept year 0 and a one-digit day with a suffix.
    matches_format = (
        f"octet_length({text}) = 8 AND {text} >= '0001' AND {ends_in_digit(text)}"
    )
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"CASE WHEN {matches_format} THEN try_cast({iso_date} AS DATE) END"


def year_month(date: str) -> str:
    """Format a date as its calendar month, such as ``2024-04``."""
    return f"substr(CAST({date} AS STRING), 1, 7)"


def month_start(month: str) -> str:
    """Return the first day of a month in :func:`year_month` format."""
    return f"CAST(concat({month}, '-01') AS DATE)"


def year_quarter(date: str) -> str:
    """Format a date as its calendar quarter, such as ``2024Q2``."""
    return f"concat(substr(CAST({date} AS STRING), 1, 4), 'Q', quarter({date}))"


def to_utc_timestamp_ntz(timestamp: str) -> str:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
