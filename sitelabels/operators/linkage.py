"""Single-linkage clustering: points share a cluster if a chain of links, each no longer than `reach`, connects them.

Points are bucketed into a grid fine enough that all points in a cell are linked. Only cells then need connecting,
which avoids generating all pairs of points in dense areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.geometry import grid_index, is_within_radius
from sitelabels.operators.components import connected_components
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.proximity import find_nearest_candidates
from sitelabels.sources.workspace import materialize

# The side length of a square tile, in cells. The edges within a tile are contracted in one task.
TILE_CELLS = 256

# Cell IDs are assigned in column-major order, with this stride between columns.
_COLUMN_STEP = 2**32

# ID offsets of the cells that a link can reach, on one side only so that each pair of cells is tested once.
_NEIGHBOUR_STEPS = [
    dx * _COLUMN_STEP + dy
    for dx in range(3)
    for dy in range(-2, 3)
    if (dx, dy) > (0, 0)
]

_DIRECTIONS = ("x", "x + y", "y", "y - x", "-x", "-x - y", "-y", "x - y")


def cluster_points(points: DataFrame, reach: int) -> DataFrame:
    """Add `cluster`, an ID shared by the connected points within a facility. `x`, `y` and `reach` are in ticks."""
    cell_size = reach * 7 // 10
    grid_cols = {
        "node": _grid_cell_id(cell_size),
        "tile": _grid_cell_id(cell_size * TILE_CELLS),
    }
    gridded = materialize(points.withColumns(grid_cols))
    components = connected_components(_find_linked_cell_pairs(gridded, reach))
    labelled = join_group_summary(gridded, components, ["facility_id", "node"], "left")
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def _grid_cell_id(size: int) -> Column:
    return grid_index("x", size) * _COLUMN_STEP + grid_index("y", size)


def _find_linked_cell_pairs(points: DataFrame, reach: int) -> DataFrame:
    """Return the linked cell pairs. The exact search runs only on pairs that their extreme points do not confirm."""
    edge_cols = ["facility_id", "tile", "node", "other"]
    pairs = materialize(_find_candidate_cell_pairs(points, reach))
    distinct_points = points.select("facility_id", "node", "x", "y").distinct()
    queries = join_group_summary(
        distinct_points, pairs.filter("NOT surely_linked"), ["facility_id", "node"]
    )
    candidates = find_nearest_candidates(
        queries.selectExpr(*edge_cols, "x AS from_x", "y AS from_y"),
        distinct_points.withColumnRenamed("node", "other"),
        ["facility_id", "other"],
    )
    verified_pairs = (
        candidates.filter(is_within_radius("x - from_x", "y - from_y", reach))
        .select(*edge_cols)
        .distinct()
    )
    return pairs.filter("surely_linked").select(*edge_cols).unionByName(verified_pairs)


def _find_candidate_cell_pairs(points: DataFrame, reach: int) -> DataFrame:
    """Return cell pairs whose bounding boxes are within `reach`, flagging those linked by their extreme points."""
    extreme_points = ", ".join(
        f"max_by(struct(x, y), {direction})" for direction in _DIRECTIONS
    )
    cells = points.groupBy("facility_id", "tile", "node").agg(
        F.expr(f"array_distinct(array({extreme_points})) AS rim")
    )
    neighbours = cells.withColumn(
        "step", F.explode(F.lit(_NEIGHBOUR_STEPS))
    ).selectExpr("*", "node + step AS other")
    other_cells = cells.selectExpr("facility_id", "node AS other", "rim AS other_rim")

    bbox_gap = "greatest(array_min(rim.{0}) - array_max(other_rim.{0}), array_min(other_rim.{0}) - array_max(rim.{0}), 0)"
    # The tolerances defer borderline cases, which floating-point rounding could affect, to the exact search.
    extremes_linked = f"exists(rim, a -> exists(other_rim, b -> hypot(a.x - b.x, a.y - b.y) < {reach} * (1 - 1e-9)))"
    return (
        neighbours.join(other_cells, ["facility_id", "other"])
        .filter(
            f"hypot({bbox_gap.format('x')}, {bbox_gap.format('y')}) <= {reach} * (1 + 1e-9)"
        )
        .selectExpr(
            "facility_id",
            "tile",
            "node",
            "other",
            f"{extremes_linked} AS surely_linked",
        )
    )
