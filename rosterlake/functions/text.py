"""String cleaning expressions for source data."""

CCN_WIDTH = 6


def is_blank(value: str) -> str:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return f"coalesce(trim({value}) = '', true)"


def ends_in_digit(value: str) -> str:
    """Check whether a non-empty string ends in 0-9. This is much cheaper than a regex."""
    return f"contains('0123456789', substr({value}, -1))"


def unquoted(value: str) -> str:
    """Remove all double quotes, then trim spaces. Tabs and line breaks are preserved."""
    return f"trim(replace({value}, '\"', ''))"


def zero_pad(value: str, width: int = CCN_WIDTH) -> str:
    """Restore leading zeros dropped by spreadsheets. Longer values are truncated to ``width``."""
    return f"lpad({value}, {width}, '0')"
