"""Building blocks for algorithms written as Spark array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelabels.functions.search import bit_width, power_of_two


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Like `let`, but for inner loops: aggregating over an empty array avoids allocating an array for `value`."""
    return F.aggregate(
        F.array(), value, lambda bound, _: bound, lambda bound: body(bound)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using `combine`, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = power_of_two(level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), bit_width(F.size(initial))), initial, scan_step
        ),
    )
