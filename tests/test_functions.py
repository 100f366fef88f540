"""Tests for SQL expression helpers against Python references. Malformed inputs are synthetic."""

import csv
import io
import math
import random
import re
from contextlib import suppress
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from rosterlake.functions import dates, exact, numbers, statistics, text
from rosterlake.functions.csv_fields import split_csv_fields
from rosterlake.functions.sql import identifier, is_in, literal
from tests.builders import columns


def evaluate(spark, expression, **values):
    return [row[0] for row in columns(spark, **values).selectExpr(expression).collect()]


def assert_evaluates_to(spark, expression, expected: dict):
    assert dict(zip(expected, evaluate(spark, expression, v=expected))) == expected


def round_half_up(value: Fraction, places: int) -> float:
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**places


def test_number_accepts_exactly_the_decimal_grammar(spark):
    decimal_pattern = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII
    )
    inputs = [
        "".join(c) for size in range(5) for c in product("10.e+- \n\x01d", repeat=size)
    ]
    expected = {s: float(s) if decimal_pattern.fullmatch(s) else None for s in inputs}
    assert_evaluates_to(spark, numbers.number("v"), expected)
    expected_non_negative = {
        s: value is not None and value >= 0 for s, value in expected.items()
    }
    assert_evaluates_to(
        spark,
        numbers.is_non_negative_number("v"),
        expected_non_negative | {"1e999": False, "NaN": False, None: False},
    )


def test_number_rejects_non_finite_and_non_decimal_input(spark):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "8f",
        "0x1p3",
        "1,234.5",
        "٣",
        "5 ",
        None,
    ]
    assert_evaluates_to(
        spark,
        numbers.number("v"),
        dict.fromkeys(invalid_inputs) | {"1e300": 1e300, "\v5\f": 5.0},
    )


def test_negative_zero_becomes_zero(spark):
    assert str(evaluate(spark, numbers.number("v"), v=["-0"])) == "[0.0]"


def test_parse_int_truncates_within_int32_range(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "0703": 703,
        "1e2": 100,
        "F0703": None,
        "1e999": None,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648.9": -(2**31),
    }
    assert_evaluates_to(spark, numbers.parse_int("v"), expected | boundary_cases)


def test_labels_round_half_to_even(spark):
    assert_evaluates_to(
        spark, numbers.label("v", 0, thousands=True), {1234567.5: "1,234,568", 2.5: "2"}
    )
    assert_evaluates_to(
        spark, numbers.label("v", 2), {3.4: "3.40", 1234.125: "1234.12", 2.675: "2.68"}
    )


def test_date_parsing_requires_exact_format_and_valid_date(spark):
    invalid_dates = [
        "20230229",
        "20241301",
        "2024011",
        "202404010",
        " 20240401",
        "20240401\n",
        "00000101",
    ]
    valid_dates = {"20240229": date(2024, 2, 29), "15821010": date(1582, 10, 10)}
    assert_evaluates_to(
        spark, dates.parse_compact_date("v"), dict.fromkeys(invalid_dates) | valid_dates
    )
    invalid_dates = [
        "2024-1-5",
        "2024-02-30",
        "2024-01-05 00:00:00",
        "2024-01",
        "20240105",
    ]
    assert_evaluates_to(
        spark,
        dates.parse_iso_date("v"),
        dict.fromkeys(invalid_dates) | {"2024-01-05": date(2024, 1, 5)},
    )


def test_compact_date_requires_exactly_eight_digits(spark):
    def parse_strict(date_str: str) -> date | None:
        with suppress(ValueError):
            return (
                date.fromisoformat(date_str)
                if re.fullmatch("[0-9]{8}", date_str)
                else None
            )

    parts = ["".join(chars) for chars in product("013-+ T\né", repeat=4)]
    inputs = [f"2024{part}" for part in parts] + [f"{part}0101" for part in parts]
    inputs += [date_str[:7] for date_str in inputs]
    assert_evaluates_to(
        spark,
        dates.parse_compact_date("v"),
        {date_str: parse_strict(date_str) for date_str in inputs},
    )


def test_formats_year_month_and_year_quarter(spark):
    assert_evaluates_to(
        spark,
        dates.year_month("v"),
        {date(2024, 12, 31): "2024-12", date(999, 1, 1): "0999-01"},
    )
    assert_evaluates_to(
        spark, dates.year_quarter("v"), {date(2024, 6, 30): "2024Q2", None: None}
    )


def test_text_cleaning(spark):
    assert_evaluates_to(
        spark,
        text.unquoted("v"),
        {'" a ""b" ': "a b", '""': "", "\ta\n": "\ta\n", None: None},
    )
    assert_evaluates_to(
        spark,
        text.zero_pad("v"),
        {"45A12": "045A12", "1234567": "123456", "😀": "00000😀"},
    )
    assert_evaluates_to(
        spark, text.is_blank("v"), {"": True, "  ": True, None: True, "\t": False}
    )


@pytest.mark.parametrize(
    "value", ["O'Neil", "a\\", "`x`.y", "' OR 1=1 --", "${env:HOME}"]
)
def test_literal_escapes_special_characters(spark, value):
    assert evaluate(spark, literal(value), v=[1]) == [value]


def test_is_in_handles_nulls_and_empty_list(spark):
    assert_evaluates_to(
        spark, is_in("v", ["O'K", None]), {"O'K": True, None: True, "o'k": False}
    )
    assert_evaluates_to(spark, is_in("v", []), {"a": False, None: False})


def test_identifier_escapes_special_characters(spark):
    assert evaluate(spark, identifier("a`. b"), **{"a`. b": [1]}) == [1]


def test_split_csv_fields_parses_csv_writer_output(spark):
    rng, expected = random.Random(1), {}
    for _ in range(2000):
        sizes = rng.choices(range(5), k=rng.randint(1, 4))
        fields = ["".join(rng.choices('a,"\n\r \\é', k=size)) for size in sizes]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = [
            field or None for field in fields
        ]
    expected['"' + 'x""' * 50_000 + '",1'] = ['x"' * 50_000, "1"]
    assert_evaluates_to(
        spark,
        f"transform({split_csv_fields('v')}, field -> nullif(field, ''))",
        expected,
    )


def test_totals_and_means_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(2)
    amounts = [Decimal(rng.randint(-(10**8), 10**9)).scaleb(-6) for _ in range(5000)]
    df = columns(spark, v=map(float, amounts))
    expected = (float(sum(amounts)), float(Fraction(sum(amounts)) / len(amounts)))
    for num_partitions in (1, 7):
        result_df = df.repartition(num_partitions).selectExpr(
            exact.total("v"), exact.mean("v")
        )
        assert tuple(result_df.first()) == expected


def test_sums_and_rounding_handle_extreme_magnitudes(spark):
    assert evaluate(spark, exact.total("v"), v=[1e-9, 2e-9]) == [
        pytest.approx(3e-9, rel=1e-12)
    ]
    assert evaluate(spark, exact.total("v"), v=[1e305, 1e305, 1.0]) == [2e305]
    assert_evaluates_to(
        spark, exact.rounded("v"), {1e305: 1e305, 1.005: 1.01, -1.005: -1.01}
    )
    assert_evaluates_to(spark, exact.rounded_ratio("v", "2d"), {1e305: 5e304})


def test_row_arithmetic_is_exact(spark):
    assert evaluate(spark, exact.add("a", "b", "-c"), a=[0.1], b=[0.2], c=[0.3]) == [
        0.0
    ]
    assert_evaluates_to(spark, exact.multiply("v", 3), {0.1: 0.3, 1.1: 3.3})
    assert_evaluates_to(spark, exact.multiply("v", 0.55), {100.0: 55.0})


@pytest.mark.parametrize("places, times", [(2, 1), (2, 100), (1, 1)])
def test_rounded_ratio_matches_fractions(spark, places, times):
    pairs = list(product(range(-300, 3000, 7), (8, 40, 120, 1200, 3)))
    actual = evaluate(
        spark,
        exact.rounded_ratio("a", "b", places, times),
        a=[a / 100 for a, _ in pairs],
        b=[b / 10 for _, b in pairs],
    )
    assert actual == [
        round_half_up(Fraction(times * a, 10 * b), places) for a, b in pairs
    ]


def test_ratios_return_default_unless_divisor_is_positive(spark):
    assert_evaluates_to(
        spark,
        exact.rounded_ratio("269.4d", "v"),
        {120.0: 2.25, 0.0: 0.0, -1.0: 0.0, None: 0.0},
    )
    assert_evaluates_to(
        spark,
        exact.percent("1d", "v", otherwise="NULL"),
        {4.0: 25.0, 0.0: None, -4.0: None},
    )


def test_floored_ratio_is_exact_at_step_boundaries(spark):
    expected = {0.3: 3.0, 0.34: 3.0, 0.35: 3.5, -0.01: -0.5, 1e20: 1e21}
    assert_evaluates_to(
        spark, exact.floored_ratio("v", "0.1d", steps_per_one=2), expected
    )


def test_correlation_with_a_constant_is_null(spark):
    pearson = statistics.correlation("x", "y")
    assert evaluate(spark, pearson, x=[1.0, 2.0, 3.0], y=[3.0, 0.3 / 0.1, 3.0]) == [
        None
    ]
    assert evaluate(spark, pearson, x=[1.0], y=[2.0]) == [None]
    assert evaluate(spark, pearson, x=[1.0, 2.0], y=[5.0, 1.0]) == [pytest.approx(-1)]
