"""Exact nearest-neighbour search that avoids a cross join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import join_group_summary

# Refine the grid until no cell has more targets than this, then join queries to individual targets.
MAX_LEAF_POINTS = 64

# Each level subdivides a cell into a 2^3 by 2^3 grid.
_BITS_PER_LEVEL = 3


def find_nearest_candidates(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Join each query to a small set of targets with the same `keys` that includes all its nearest neighbours.

    Targets are aggregated into progressively finer grid cells. At each level, a query prunes cells whose bounding
    box is farther away than a known target. This works regardless of how dense or distant the targets are.

    Args:
        queries: Points `from_x`, `from_y` in ticks, unique within each group.
        targets: Points `x`, `y` in ticks, unique within each group. Scanned once per level.
    """
    query_columns = queries.columns
    query_window = Window.partitionBy(*keys, "from_x", "from_y")
    bbox_distance = F.expr(
        "hypot(greatest(west - from_x, from_x - east, 0), greatest(south - from_y, from_y - north, 0))"
    )
    # Allow for floating-point error so that ties are never pruned.
    known_target_distance = F.expr("hypot(west - from_x, west_y - from_y) * (1 + 1e-9)")

    candidates, parent_cell = queries, F.lit(0)
    candidates = candidates.withColumn("parent", parent_cell)
    for shift in _compute_grid_levels(targets, keys, leaf_points):
        bounding_boxes = targets.groupBy(
            *keys, parent_cell.alias("parent"), _grid_cell(shift).alias("cell")
        ).agg(
            F.min("x").alias("west"),
            F.max("x").alias("east"),
            F.min("y").alias("south"),
            F.max("y").alias("north"),
            F.min_by("y", "x").alias("west_y"),
        )
        candidates = (
            join_group_summary(candidates, bounding_boxes, [*keys, "parent"])
            .withColumn("bound", F.min(known_target_distance).over(query_window))
            .filter(bbox_distance <= F.col("bound"))
            .select(*query_columns, F.col("cell").alias("parent"))
        )
        parent_cell = _grid_cell(shift)
    return join_group_summary(
        candidates, targets.withColumn("parent", parent_cell), [*keys, "parent"]
    ).drop("parent")


def _grid_cell(shift: int) -> Column:
    return F.expr(
        f"named_struct('column', shiftright(x, {shift}), 'row', shiftright(y, {shift}))"
    )


def _compute_grid_levels(
    targets: DataFrame, keys: Sequence[str], leaf_points: int
) -> list[int]:
    """Return log2 cell sizes, decreasing from the largest group extent until no cell exceeds `leaf_points`."""
    group_stats = targets.groupBy(*keys).agg(
        F.expr("count(*) AS points"),
        F.expr("greatest(max(x) - min(x), max(y) - min(y)) AS extent"),
    )
    max_points, max_extent = group_stats.agg(
        F.expr("coalesce(max(points), 0)"), F.expr("coalesce(max(extent), 0)")
    ).first()
    shifts, shift = [], max_extent.bit_length()
    while max_points > leaf_points and shift > 0:
        shift = max(shift - _BITS_PER_LEVEL, 0)
        shifts.append(shift)
        max_points = (
            targets.groupBy(*keys, _grid_cell(shift))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    return shifts
