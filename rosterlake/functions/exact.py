"""Decimal-exact arithmetic on double columns.

Floating-point sums depend on row order, so a monthly metric on a rounding boundary can differ
between runs. Decimal columns avoid this, but cost several times as much per row and overflow on
a single extreme value.

Instead, each value is split into an integer number of millionths and a remainder. Integers sum
exactly in a double regardless of order, and one final division gives the double nearest to the
exact decimal result. This holds for totals up to nine billion. The remainder is zero unless a
value has more than six decimal places or exceeds one billion; it is summed separately so it is
not lost. Beyond these bounds, the arithmetic falls back to ordinary double precision.
"""

from fractions import Fraction

_SCALE_FACTOR = "1e6d"
_MAX_SPLIT_VALUE = "1e9d"
_DECIMAL = "DECIMAL(26, 10)"


def _to_scaled_units(value: str) -> str:
    return (
        f"if(abs({value}) < {_MAX_SPLIT_VALUE}, rint(({value}) * {_SCALE_FACTOR}), 0d)"
    )


def _remainder(value: str) -> str:
    return f"({value} - {_to_scaled_units(value)} / {_SCALE_FACTOR})"


def _to_decimal(value: str) -> str:
    return f"try_cast({value} AS {_DECIMAL})"


def add(*terms: str) -> str:
    """Sum values within a row. Pass ``"-name"`` to subtract a column."""
    units = " + ".join(map(_to_scaled_units, terms))
    remainders = " + ".join(map(_remainder, terms))
    return f"(({units}) / {_SCALE_FACTOR} + ({remainders}))"


def multiply(value: str, factor: float) -> str:
    """Multiply by a short decimal constant without floating-point error: 3.48 * 25 gives 87."""
    num, denom = Fraction(str(factor)).as_integer_ratio()
    return (
        f"({_to_scaled_units(value)} * {num}d / ({denom}d * {_SCALE_FACTOR})"
        f" + {_remainder(value)} * {factor}d)"
    )


def total(value: str, window_spec: str | None = None) -> str:
    """Sum over a group, or over ``window_spec`` if given. Return null if there are no values."""
    window = f" OVER ({window_spec})" if window_spec else ""
    return f"(sum({_to_scaled_units(value)}){window} / {_SCALE_FACTOR} + sum({_remainder(value)}){window})"


def mean(value: str, count_expr: str | None = None) -> str:
    """Compute a group's mean. Equal means produce the same double, so they tie when sorted.

    If the rows hold partial sums, ``count_expr`` is the aggregate counting the underlying values.
    """
    count = f"nullif({count_expr or f'count({value})'}, 0)"
    return f"(sum({_to_scaled_units(value)}) / ({count} * {_SCALE_FACTOR}) + sum({_remainder(value)}) / {count})"


def ratio(numerator: str, divisor: str, otherwise: str = "0d") -> str:
    """Return the quotient if the divisor is positive, else ``otherwise``."""
    return f"if({divisor} > 0, ({numerator}) / ({divisor}), {otherwise})"


def percent(numerator: str, divisor: str, otherwise: str = "0d") -> str:
    """Return the quotient as a percentage if the divisor is positive, else ``otherwise``."""
    return ratio(f"100d * ({numerator})", divisor, otherwise)


def rounded(value: str, places: int = 2) -> str:
    """Round the value as a decimal using HALF_UP (ties away from zero)."""
    return f"coalesce(double(round({_to_decimal(value)}, {places})), {value})"


def rounded_ratio(
    numerator: str, divisor: str, places: int = 2, times: int = 1, otherwise: str = "0d"
) -> str:
    """Multiply the exact quotient by ``times`` and round using HALF_UP (ties away from zero).

    For example, 269.4 / 120 = 2.245 rounds to 2.25, although the double quotient is just below it.
    """
    scale = 10**places
    num = _to_decimal(f"abs({numerator})")
    denom = _to_decimal(divisor)
    scaled_quotient = f"({num} * {2 * times * scale} + {denom}) div ({denom} * 2)"
    float_quotient = f"{times} * ({numerator}) / ({divisor})"
    return (
        f"CASE WHEN NOT coalesce({divisor} > 0, false) THEN {otherwise}"
        f" WHEN {_fits_decimal_division(numerator, divisor)}"
        f" THEN signum({numerator}) * ({scaled_quotient}) / {scale} + 0d"
        f" ELSE round({float_quotient}, {places}) END"
    )


def floored_ratio(numerator: str, divisor: str, steps_per_one: int) -> str:
    """Floor the exact quotient to a multiple of ``1 / steps_per_one``. Requires ``divisor > 0``."""
    num = f"({_to_decimal(numerator)} * {steps_per_one})"
    denom = _to_decimal(divisor)
    float_quotient = f"({steps_per_one} * ({numerator}) / ({divisor}))"
    return (
        f"(CASE WHEN {_fits_decimal_division(numerator, divisor)}"
        f" THEN ({num} - pmod({num}, {denom})) div {denom}"
        f" ELSE {float_quotient} - pmod({float_quotient}, 1d) END / {steps_per_one})"
    )


def _fits_decimal_division(numerator: str, divisor: str) -> str:
    """Check that both operands fit the decimal type and the scaled quotient fits in 64 bits."""
    return (
        f"({divisor} >= 1e-6d AND {divisor} < 1e15d"
        f" AND abs({numerator}) < least(1e15d, ({divisor}) * 1e12d))"
    )
