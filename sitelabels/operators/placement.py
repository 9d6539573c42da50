"""Greedy label placement, parallelised by tile with the same result as a sequential pass over each site.

Each label takes the first of its four corners that does not overlap a higher-priority label. A task processes one
tile plus a margin and resolves every label whose placement cannot depend on labels outside that input. Unresolved
labels are updated with the corners covered by placed labels and retried in the next pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.functions.geometry import grid_index
from sitelabels.operators.hot_groups import repartition_and_group
from sitelabels.sources.workspace import materialize

# Candidate positions in order of preference, mapped to the lower-left corner's offset from the point in box units.
CORNER_OFFSETS = {"NE": (0, 0), "NW": (-1, 0), "SE": (0, -1), "SW": (-1, -1)}

# Maximum labels per tile in one pass, highest priority first. Spark applies this limit before the shuffle.
LABELS_PER_TASK = 1000

# Tile size and margin in box units. A label can conflict with labels up to two boxes away.
TILE_SIZE_IN_BOXES = 48
TILE_MARGIN_IN_BOXES = 10
_CONFLICT_RANGE_IN_BOXES = 2

_LABEL_KEYS = ["facility_id", "priority"]
_ALL_CORNERS_MASK = 2 ** len(CORNER_OFFSETS) - 1
_HIDDEN, _UNSETTLED = -1, -2


def place_labels(
    labels: DataFrame, width: int, height: int, labels_per_task: int = LABELS_PER_TASK
) -> DataFrame:
    """Return `placement`, `box_x` and `box_y` for each label that can be placed without overlap.

    Args:
        labels: `facility_id`, a `priority` unique within the facility, and the point `x`, `y`. Should be materialised.
        width, height: Label box size, in the same integer units as the points.
    """
    pending = labels.selectExpr(*_LABEL_KEYS, "x", "y", "0 AS covered")
    box_dfs = []
    while True:
        resolved = materialize(
            _resolve_placements(pending, width, height, labels_per_task)
        )
        box_dfs.append(_to_label_boxes(resolved, width, height))
        pending = pending.join(resolved, _LABEL_KEYS, "left_anti")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, box_dfs)
        pending = materialize(
            _mark_covered_corners(pending, box_dfs[-1], width, height).filter(
                f"covered != {_ALL_CORNERS_MASK}"
            )
        )


def _resolve_placements(
    pending: DataFrame, width: int, height: int, labels_per_task: int
) -> DataFrame:
    tiled = pending
    in_own_tile = F.lit(True)
    all_neighbours_visible = F.lit(True)
    for axis, box_size in (("x", width), ("y", height)):
        tile_size = TILE_SIZE_IN_BOXES * box_size
        margin = TILE_MARGIN_IN_BOXES * box_size
        inner_margin = (TILE_MARGIN_IN_BOXES - _CONFLICT_RANGE_IN_BOXES) * box_size
        tile_indices = F.sequence(
            grid_index(f"{axis} - {margin}", tile_size),
            grid_index(f"{axis} + {margin}", tile_size),
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(tile_indices))
        offset = F.expr(f"{axis} - tile_{axis} * {tile_size}")
        in_own_tile &= offset.between(0, tile_size - 1)
        all_neighbours_visible &= offset.between(
            -inner_margin, tile_size + inner_margin
        )

    tile_keys = ["facility_id", "tile_x", "tile_y"]
    batch = (
        tiled.withColumns(
            {"at_home": in_own_tile, "in_full_view": all_neighbours_visible}
        )
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy(*tile_keys).orderBy("priority")),
        )
        .filter(F.col("turn") <= labels_per_task)
    )

    def resolve_tile(labels: pa.Table) -> pa.Table:
        labels = labels.sort_by("priority")
        corners = _choose_corners(
            {name: labels[name].to_numpy() for name in labels.column_names},
            width,
            height,
        )
        placements = labels.select([*_LABEL_KEYS, "x", "y"]).append_column(
            "corner", pa.array(corners, pa.int32())
        )
        return placements.filter(labels["at_home"].to_numpy() & (corners != _UNSETTLED))

    schema = "facility_id long, priority long, x long, y long, corner int"
    return repartition_and_group(batch, tile_keys).applyInArrow(resolve_tile, schema)


def _choose_corners(
    labels: dict[str, np.ndarray], width: int, height: int
) -> np.ndarray:
    """Choose corners for one tile's labels in priority order, tracking definitely and possibly covered corners."""
    offsets = np.array(list(CORNER_OFFSETS.values()))
    lefts = labels["x"][:, None] + offsets[:, 0] * width
    bottoms = labels["y"][:, None] + offsets[:, 1] * height
    covered = (labels["covered"][:, None] >> np.arange(len(CORNER_OFFSETS)) & 1).astype(
        bool
    )
    maybe_covered = np.repeat(
        ~labels["in_full_view"][:, None], len(CORNER_OFFSETS), axis=1
    )

    def get_overlap_mask(label_idx: int, corner: int) -> np.ndarray:
        return (np.abs(lefts - lefts[label_idx, corner]) < width) & (
            np.abs(bottoms - bottoms[label_idx, corner]) < height
        )

    chosen_corners = np.full(len(lefts), _UNSETTLED)
    for label_idx in range(len(chosen_corners)):
        candidate_corners = np.flatnonzero(~covered[label_idx])
        if len(candidate_corners) == 0:
            chosen_corners[label_idx] = _HIDDEN
        elif not maybe_covered[label_idx, candidate_corners[0]]:
            chosen_corners[label_idx] = candidate_corners[0]
            covered |= get_overlap_mask(label_idx, candidate_corners[0])
        else:
            # The label could take any candidate corner up to and including the first that is definitely free.
            for corner in candidate_corners:
                is_definitely_free = not maybe_covered[label_idx, corner]
                maybe_covered |= get_overlap_mask(label_idx, corner)
                if is_definitely_free:
                    break
    return chosen_corners


def _to_label_boxes(resolved: DataFrame, width: int, height: int) -> DataFrame:
    corner_structs = ", ".join(
        f"named_struct('name', '{name}', 'dx', {dx}, 'dy', {dy})"
        for name, (dx, dy) in CORNER_OFFSETS.items()
    )
    placed = resolved.filter(f"corner != {_HIDDEN}").withColumn(
        "choice", F.expr(f"get(array({corner_structs}), corner)")
    )
    return placed.selectExpr(
        *_LABEL_KEYS,
        "choice.name AS placement",
        f"x + choice.dx * {width} AS box_x",
        f"y + choice.dy * {height} AS box_y",
    )


def _mark_covered_corners(
    pending: DataFrame, boxes: DataFrame, width: int, height: int
) -> DataFrame:
    """Update each label's `covered` bitmask. Placed boxes never overlap, so each label joins to only a few."""
    boxes = boxes.select("facility_id", "box_x", "box_y")
    for axis, box_size in (("x", width), ("y", height)):
        cell = grid_index(f"box_{axis}", box_size)
        boxes = boxes.withColumn(
            f"cell_{axis}",
            F.explode(F.sequence(cell - 1, cell + _CONFLICT_RANGE_IN_BOXES)),
        )
        pending = pending.withColumn(f"cell_{axis}", grid_index(axis, box_size))
    overlap_mask_expr = " | ".join(
        f"IF(abs(x + {dx * width} - box_x) < {width} AND abs(y + {dy * height} - box_y) < {height}, {1 << corner}, 0)"
        for corner, (dx, dy) in enumerate(CORNER_OFFSETS.values())
    )
    joined = pending.join(boxes, ["facility_id", "cell_x", "cell_y"], "left")
    return joined.groupBy(*_LABEL_KEYS, "x", "y").agg(
        F.expr(f"bit_or(covered | {overlap_mask_expr}) AS covered")
    )
