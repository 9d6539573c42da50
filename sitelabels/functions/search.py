"""Binary search as column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the largest integer in [1, `limit`] that satisfies a monotonic (true, then false) predicate, or 0."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + power_of_two(bit)
        return F.when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    return F.aggregate(
        F.sequence(bit_width(limit), F.lit(0), F.lit(-1)), F.lit(0), try_set_bit
    )


def count_less_than(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`."""
    return binary_search_max(
        F.size(sorted_array), lambda count: F.get(sorted_array, count - 1) < value
    )


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is passed to Spark as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def bit_width(count: Column) -> Column:
    return F.ceil(F.log2(count + 1)).cast("int")


def power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)
