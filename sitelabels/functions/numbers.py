"""Parsing, formatting and comparison of laboratory values as exact decimals.

Screening thresholds are inclusive, so rounding error must not affect a value that equals its level: as doubles,
1.005 mg/l is less than 1005 ug/l. Values remain decimals until they are output or used in a statistic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(18,8)"

# An optional minus sign, 1-10 digits and optionally 1-8 decimal places. Surrounding spaces are allowed.
NUMBER_PATTERN = r"\A *-?[0-9]{1,10}(?:\.[0-9]{1,8})? *\z"

# Matches each digit group that needs a trailing comma. \G keeps matches contiguous, so the fraction is never matched.
_THOUSANDS_PATTERN = r"\G(-?[0-9]{1,3})(?=(?:[0-9]{3})+(?:\.|\z))"

# Unit-converted values use Spark's maximum precision of 38, so further arithmetic rounds. These types leave headroom.
_ADDITION_TYPE = "decimal(37,17)"
_MULTIPLICATION_TYPE = "decimal(32,17)"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_number(text: Column | str) -> Column:
    return as_column(text).rlike(NUMBER_PATTERN)


def parse_number(text: Column | str) -> Column:
    """Parse a string as a decimal, returning null for invalid input such as `n/a`, `<0.5` or `1,200`."""
    text = as_column(text)
    return F.when(is_number(text), text.try_cast(NUMBER_TYPE))


def format_plain_decimal(value: Column | str) -> Column:
    """Format a decimal without an exponent, trailing fractional zeros or a trailing point: 0.9, 1200."""
    # Unlike cast, try_cast formats very small values without an exponent regardless of ANSI mode.
    return F.rtrim(F.rtrim(as_column(value).try_cast("string"), F.lit("0")), F.lit("."))


def add_thousands_separators(number_text: Column | str) -> Column:
    """Insert commas into the integer part of a numeric string, leaving the fraction unchanged: 1,234.50."""
    return F.regexp_replace(number_text, _THOUSANDS_PATTERN, "$1,")


def cast_for_addition(value: Column | str) -> Column:
    """Cast a unit-converted value to a type in which the sum or difference of two values is exact."""
    return as_column(value).cast(_ADDITION_TYPE)


def is_scaled_greater(
    left: Column | str,
    left_factor: Column | int,
    right: Column | str,
    right_factor: Column | int,
) -> Column:
    """Check whether `left * left_factor > right * right_factor`, for integer factors below 100,000.

    The comparison is exact when both values are below 10^15; larger values are compared to 11 decimal places.
    """
    left, right = as_column(left), as_column(right)
    left_factor = F.lit(left_factor).cast("decimal(5,0)")
    right_factor = F.lit(right_factor).cast("decimal(5,0)")
    exact_check = (
        left.try_cast(_MULTIPLICATION_TYPE) * left_factor
        > right.try_cast(_MULTIPLICATION_TYPE) * right_factor
    )
    return F.coalesce(exact_check, left * left_factor > right * right_factor)


def as_double(name: str) -> Column:
    """Cast a decimal column to double for output, keeping its name."""
    return F.expr(f"CAST({name} AS DOUBLE) AS {name}")
