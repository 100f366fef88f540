"""Numeric parsing and display formatting."""

_DECIMAL_CHARS_PATTERN = r"^[0123456789.eE+\- \t\n\x0B\f\r]+\z"
# Checking ten suffixes is cheaper than extracting the last character of every value.
_DIGIT_SUFFIX_PATTERNS = ", ".join(f"'%{digit}'" for digit in range(10))


def number(text: str) -> str:
    """Parse ``text`` as a double, returning null unless it is a finite decimal number.

    A sign, an exponent and surrounding ASCII whitespace are allowed.
    """
    parsed = _parse_double(text)
    # The sum preserves finite values, normalizes -0 to 0 and converts infinity to NaN. Its three
    # terms are a common subexpression, so a projection parses the string only once.
    return f"nanvl({parsed} + ({parsed} - {parsed}), NULL)"


def is_non_negative_number(text: str) -> str:
    """Check whether :func:`number` would return a non-negative value. Never returns null.

    Filters re-evaluate repeated subexpressions, so this references the parsed value only once. The
    modulo preserves finite values and converts infinity to NaN.
    """
    return f"coalesce(nanvl({_parse_double(text)} % double('inf'), NULL) >= 0, false)"


def parse_int(text: str) -> str:
    """Parse a number and truncate it to a 32-bit int, returning null if invalid or out of range."""
    return f"try_cast({_parse_double(text)} AS INT)"


def label(value: str, places: int, thousands: bool = False) -> str:
    """Format a number with fixed decimal places and HALF_EVEN rounding, independent of locale."""
    formatted = f"format_number(bround({value}, {places}), {places})"
    return formatted if thousands else f"replace({formatted}, ',', '')"


def _parse_double(text: str) -> str:
    """Cast to double, rejecting the 'NaN', 'Infinity', '8d' and hexadecimal forms Spark accepts.

    A character allowlist excludes these and leaves syntax validation to the cast. None of them
    starts with 1-9 or '0.' and ends in a digit, so most values can skip the regex.
    """
    is_plain = f"({text} >= '1' OR startswith({text}, '0.')) AND {text} LIKE ANY ({_DIGIT_SUFFIX_PATTERNS})"
    is_decimal = f"{is_plain} OR {text} RLIKE r'{_DECIMAL_CHARS_PATTERN}'"
    return f"CASE WHEN {text} = '0' THEN 0d WHEN {is_decimal} THEN try_cast({text} AS DOUBLE) END"
