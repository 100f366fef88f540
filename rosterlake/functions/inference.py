"""Infer the narrowest data type that can represent every value in a string column."""

from rosterlake.functions.dates import parse_iso_date

# The first three types are in numeric widening order.
_TYPES = "array('int', 'bigint', 'double', 'date', 'string')"
_INTEGER = r"^[+-]?\d++\z"
_DOUBLE = r"^ *+([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN) *+\z"


def type_rank(text: str) -> str:
    """Return the ``_TYPES`` index of the narrowest type for a value, or null for null input."""
    as_bigint = f"try_cast({text} AS BIGINT)"
    return (
        f"CASE WHEN {text} RLIKE r'{_INTEGER}'"
        f" THEN coalesce(int({as_bigint} NOT BETWEEN {-(2**31)} AND {2**31 - 1}), 2)"
        f" WHEN {text} RLIKE r'{_DOUBLE}' THEN 2 WHEN {parse_iso_date(text)} IS NOT NULL THEN 3"
        f" WHEN {text} IS NOT NULL THEN 4 END"
    )


def common_type(rank: str) -> str:
    """Aggregate :func:`type_rank` values into a type name, using ``string`` if all are null."""
    return f"if(max({rank}) <= 2 OR min({rank}) = max({rank}), {_TYPES}[max({rank})], 'string')"
