"""Convex hulls of point groups and point-in-hull joins. Coordinates are in ticks, and geometric predicates are exact.

A hull is an array `corners` of structs `x`, `y`, ordered counter-clockwise from the lowest `x`, then the lowest `y`.
It has one vertex if its points coincide, or two if they are collinear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import join_group_summary

# Each group is hash-partitioned into parts of about this many points, whose hulls are then merged in a tree reduction.
POINTS_PER_PARTITION = 2048
_PARTITIONS_PER_MERGE = 64

# A hull is indexed in the finest grid on which it is under 2^3 cells across. The finest cells are 172 feet wide.
_LEVEL_BITS = 3
_FINEST_SHIFT = 34


def compute_convex_hulls(
    points: DataFrame,
    keys: Sequence[str],
    size_col: str,
    part_points: int = POINTS_PER_PARTITION,
) -> DataFrame:
    """Return one row per group with its hull in `corners`. For large groups, only partial hull vertices are merged.

    Args:
        points: Points `x`, `y`, possibly with duplicates. This DataFrame is read twice.
        size_col: The column that holds the number of points in each point's group.
    """
    partition_count = F.ceil(F.col(size_col) / part_points)
    max_partitions = points.agg(F.max(partition_count)).first()[0] or 1
    hulls = points.withColumns(
        {
            "part": F.pmod(F.xxhash64("x", "y"), partition_count),
            "corners": F.expr("array(struct(x, y))"),
        }
    )
    while max_partitions > 1:
        hulls = _merge_hulls(hulls, [*keys, "part"]).withColumn(
            "part", F.expr(f"part div {_PARTITIONS_PER_MERGE}")
        )
        max_partitions /= _PARTITIONS_PER_MERGE
    return _merge_hulls(hulls, keys)


def hull_area() -> Column:
    """Return the area enclosed by `corners` in square ticks, rounding only after the exact sum."""
    lhs, rhs = _cross_product_terms_sql(
        "corners[0]", "corners[greatest(i - 1, 0)]", "corner"
    )
    cross_products = f"transform(corners, (corner, i) -> {lhs} - {rhs})"
    return F.expr(
        f"double(aggregate({cross_products}, CAST(0 AS DECIMAL(38,0)), (total, triangle) -> total + triangle)) / 2"
    )


def join_enclosing_hulls(
    points: DataFrame, hulls: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point `x`, `y` to the hulls with the same `keys` that contain it, boundary included. Drops `corners`.

    A point is tested only against hulls whose bounding box overlaps its grid cell, and only against their edges in
    that cell's column. `hulls` is read twice.
    """
    extent = "greatest(east - west, north - south, 1)"
    level = f"greatest(floor((log2({extent}) - {_FINEST_SHIFT}) / {_LEVEL_BITS}), 0)"
    hull_bounds = hulls.selectExpr(
        "*",
        "corners[0].x AS west",
        "array_max(corners.x) AS east",
        "array_min(corners.y) AS south",
        "array_max(corners.y) AS north",
    ).withColumn("shift", F.expr(f"int({_FINEST_SHIFT} + {_LEVEL_BITS} * {level})"))
    shifts = hull_bounds.agg(F.collect_set("shift")).first()[0] or [_FINEST_SHIFT]

    edges = "transform(corners, (a, i) -> named_struct('a', a, 'b', corners[(i + 1) % size(corners)]))"
    in_column = "cell_x BETWEEN shiftright(least(e.a.x, e.b.x), shift) AND shiftright(greatest(e.a.x, e.b.x), shift)"
    hull_cells = (
        hull_bounds.withColumn(
            "cell_x",
            F.expr(
                "explode(sequence(shiftright(west, shift), shiftright(east, shift)))"
            ),
        )
        .withColumn("edges", F.expr(f"filter({edges}, e -> {in_column})"))
        .withColumn(
            "cell_y",
            F.expr(
                "explode(sequence(shiftright(south, shift), shiftright(north, shift)))"
            ),
        )
    )
    point_cells = points.withColumn("shift", F.explode(F.lit(shifts)))
    point_cells = point_cells.selectExpr(
        "*", "shiftright(x, shift) AS cell_x", "shiftright(y, shift) AS cell_y"
    )
    lhs, rhs = _cross_product_terms_sql("e.a", "e.b", "struct(x, y)")
    return (
        join_group_summary(
            point_cells, hull_cells, [*keys, "shift", "cell_x", "cell_y"]
        )
        .filter(
            f"x BETWEEN west AND east AND y BETWEEN south AND north AND forall(edges, e -> {lhs} >= {rhs})"
        )
        .select(*points.columns, *hulls.drop(*keys, "corners").columns)
    )


def _merge_hulls(hulls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's hulls with Andrew's monotone chain: the lower hull west to east, then the upper hull back."""
    sorted_points = hulls.groupBy(*keys).agg(
        F.expr("sort_array(flatten(collect_set(corners))) AS points")
    )
    corners = f"IF(size(points) = 1, points, concat({_half_hull_sql('points')}, {_half_hull_sql('reverse(points)')}))"
    return sorted_points.select(*keys, F.expr(corners).alias("corners"))


def _half_hull_sql(points_sql: str) -> str:
    """Return SQL for the half hull (left turns only) of sorted, distinct points, excluding its last point."""
    lhs, rhs = _cross_product_terms_sql("chain[i - 1]", "corner", "point")
    extended_chain = f"concat(filter(chain, (corner, i) -> IF(i = 0, true, {lhs} > {rhs})), array(point))"
    drop_last = "chain -> slice(chain, 1, size(chain) - 1)"
    return f"aggregate({points_sql}, slice({points_sql}, 1, 0), (chain, point) -> {extended_chain}, {drop_last})"


def _cross_product_terms_sql(a: str, b: str, c: str) -> tuple[str, str]:
    """Return SQL for the two exact terms of the cross product. The first is greater if `a`, `b`, `c` turn left."""

    def delta(point: str, axis: str) -> str:
        return f"CAST({point}.{axis} - {a}.{axis} AS DECIMAL(19,0))"

    return f"{delta(b, 'x')} * {delta(c, 'y')}", f"{delta(b, 'y')} * {delta(c, 'x')}"
