"""Exact planar geometry using fixed-point coordinates.

Coordinates have eight decimal places, so they are integers when expressed in *ticks* of 10^-8 feet. This avoids
rounding errors in boundary cases, such as two points exactly 150 feet apart or two boxes that just touch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_FOOT = 10**8


def to_ticks(feet: str) -> Column:
    return F.expr(f"CAST({feet} * {TICKS_PER_FOOT} AS BIGINT)")


def to_feet(ticks: Column) -> Column:
    return ticks / float(TICKS_PER_FOOT)


def to_square_feet(square_ticks: Column) -> Column:
    return square_ticks / float(TICKS_PER_FOOT**2)


def grid_index(position: str, cell_size: int) -> Column:
    """Return the grid cell index of an integer position, using floor division for negative positions too."""
    return F.expr(f"(({position}) - pmod({position}, {cell_size})) div {cell_size}")


def squared_length(dx: str, dy: str) -> Column:
    """Return the exact squared length of an offset in ticks. Uses decimals, as BIGINT overflows beyond 30 feet."""
    dx = f"CAST({dx} AS DECIMAL(19,0))"
    dy = f"CAST({dy} AS DECIMAL(19,0))"
    return F.expr(f"{dx} * {dx} + {dy} * {dy}")


def is_within_radius(dx: str, dy: str, radius: int) -> Column:
    """Check whether an offset is at most `radius` ticks long, using slower exact arithmetic only near the boundary."""
    squared_ratio = F.expr(
        f"(double({dx}) * double({dx}) + double({dy}) * double({dy})) / {float(radius) ** 2}D"
    )
    exact_check = squared_length(dx, dy) <= F.expr(f"{radius**2}BD")
    return (
        F.when(squared_ratio < 0.999999, True)
        .when(squared_ratio > 1.000001, False)
        .otherwise(exact_check)
    )
