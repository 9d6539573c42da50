"""Compute Thiessen (Voronoi) cells within each group of points, clipped to a maximum radius.

Only points less than two radii apart can share an edge, so the plane is partitioned into overlapping tiles. Groups
with a dense tile are first processed using smaller tiles and a smaller search radius. Cells fully determined at that
radius are final and their points are removed from the search, so only a cluster's boundary points reach larger tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.geometry import grid_index
from sitelabels.operators.hot_groups import join_group_summary, repartition_and_group
from sitelabels.sources.workspace import materialize

# A tile is considered dense if it contains more points than this, excluding its overlap margin.
POINTS_PER_TILE = 512

# Tile width in search radii. Each finer level divides the search radius by the same factor.
_TILE_SIZE_IN_SEARCH_RADII = 4

_DISTANCES_PER_BLOCK = 1 << 18


class _CellEdges(NamedTuple):
    """Segments of the perpendicular bisectors between points and their neighbours.

    Relative to the point at index `owner`, an edge is `offset * (1/2 + it)` for t from `low` to `high`, where
    `offset` is the neighbour's relative position as a complex number.
    """

    owner: np.ndarray
    offset: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_thiessen_areas(
    points: DataFrame,
    keys: Sequence[str],
    radius: int,
    tile_points: int = POINTS_PER_TILE,
) -> DataFrame:
    """Add `area`, the area of each point's Thiessen cell in square ticks.

    Args:
        points: Points `x`, `y` in ticks, unique within each group. Scanned twice per level.
        radius: Maximum distance a cell extends from its point, in ticks.
    """
    initial_cells = points.select(
        *keys,
        F.struct(*points.drop(*keys).columns).alias("point"),
        F.expr("0D AS searched"),
        F.expr("CAST(array() AS ARRAY<DOUBLE>) AS neighbours"),
    )
    cells = _search(initial_cells, keys, 2 * radius, radius, tile_points)
    return cells.select(*keys, "point.*", "area")


def _search(
    points: DataFrame,
    keys: Sequence[str],
    search_radius: int,
    radius: int,
    tile_points: int,
) -> DataFrame:
    """Clip each cell against all points closer than `search_radius`, returning `neighbours`, `area` and `extent`."""
    tile_counts = points.groupBy(
        *keys,
        *(
            grid_index(f"point.{axis}", search_radius * _TILE_SIZE_IN_SEARCH_RADII)
            for axis in "xy"
        ),
    ).count()
    dense_groups = materialize(
        tile_counts.filter(F.col("count") > tile_points).select(*keys).distinct()
    )
    if search_radius < _TILE_SIZE_IN_SEARCH_RADII or dense_groups.isEmpty():
        return _clip_cells_by_tile(points, keys, search_radius, radius)

    dense_points, sparse_points = (
        join_group_summary(points, dense_groups, keys, how)
        for how in ("left_semi", "left_anti")
    )
    fine_cells = materialize(
        _search(
            dense_points,
            keys,
            search_radius // _TILE_SIZE_IN_SEARCH_RADII,
            radius,
            tile_points,
        )
    )
    is_final = F.expr("2 * extent < searched")
    pending = (
        fine_cells.filter(~is_final).drop("area", "extent").unionByName(sparse_points)
    )
    return fine_cells.filter(is_final).unionByName(
        _clip_cells_by_tile(pending, keys, search_radius, radius)
    )


def _clip_cells_by_tile(
    points: DataFrame, keys: Sequence[str], search_radius: int, radius: int
) -> DataFrame:
    tile_size = search_radius * _TILE_SIZE_IN_SEARCH_RADII
    tiled, in_own_tile = points, F.lit(True)
    for axis in "xy":
        first_tile, own_tile, last_tile = (
            grid_index(f"point.{axis} + {delta}", tile_size)
            for delta in (-search_radius, 0, search_radius)
        )
        tiled = tiled.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first_tile, last_tile))
        )
        in_own_tile &= F.col(f"tile_{axis}") == own_tile
    member = F.struct("point", "searched", "neighbours", in_own_tile.alias("is_own"))
    tiles = repartition_and_group(tiled, [*keys, "tile_x", "tile_y"]).agg(
        F.collect_list(member).alias("members")
    )
    schema = points.selectExpr("*", "0D AS area", "0D AS extent").schema
    return tiles.select(*keys, "members").mapInArrow(
        lambda batches: _clip_cell_batches(batches, search_radius, radius), schema
    )


def _clip_cell_batches(
    batches: Iterable[pa.RecordBatch], search_radius: int, radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        x, y = (members["point"].field(axis).to_numpy() for axis in "xy")
        tile_counts = batch["members"].value_lengths().to_numpy()
        tile_ids = np.repeat(np.arange(len(tile_counts)), tile_counts)
        tile_ends = np.cumsum(tile_counts)
        owned_indices = np.flatnonzero(members["is_own"].to_numpy(zero_copy_only=False))
        block_ids = (
            np.cumsum(tile_counts[tile_ids[owned_indices]]) // _DISTANCES_PER_BLOCK
        )
        for block in np.split(owned_indices, np.flatnonzero(np.diff(block_ids)) + 1):
            block_tiles = tile_ids[block]
            owner = np.repeat(np.arange(len(block)), tile_counts[block_tiles])
            neighbour = (
                np.arange(len(owner))
                + (tile_ends[block_tiles] - np.cumsum(tile_counts[block_tiles]))[owner]
            )
            offset = (x[neighbour] - x[block][owner]) + 1j * (
                y[neighbour] - y[block][owner]
            )
            key_columns = {
                name: batch[name].take(block_tiles) for name in batch.schema.names[:-1]
            }
            yield pa.record_batch(
                key_columns
                | _clip_cells(
                    members.take(block),
                    owner,
                    offset,
                    float(search_radius),
                    float(radius),
                )
            )


def _clip_cells(
    cells: pa.RecordBatch,
    owner: np.ndarray,
    offset: np.ndarray,
    search_radius: float,
    radius: float,
) -> dict:
    """Clip cells against their known neighbours and any points newly within `search_radius`."""
    cell_count, distance = len(cells), np.abs(offset)
    is_new = (
        (distance > 0)
        & (distance >= cells["searched"].to_numpy()[owner])
        & (distance < search_radius)
    )
    owner = np.concatenate(
        [owner[is_new], cells["neighbours"].value_parent_indices().to_numpy()[::2]]
    )
    offset = np.concatenate(
        [offset[is_new], cells["neighbours"].flatten().to_numpy().view(complex)]
    )
    edges = _clip_edges(owner, offset, cell_count, radius)
    area, extent = _measure_cells(edges, cell_count, radius)
    list_offsets = 2 * np.searchsorted(edges.owner, np.arange(cell_count + 1))
    return {
        "point": cells["point"],
        "searched": np.full(cell_count, search_radius),
        "neighbours": pa.ListArray.from_arrays(list_offsets, edges.offset.view(float)),
        "area": area,
        "extent": extent,
    }


def _clip_edges(
    owner: np.ndarray, offset: np.ndarray, cell_count: int, radius: float
) -> _CellEdges:
    """Initialise each edge as a chord of the circle, then clip it against the point's neighbours, nearest first.

    A neighbour whose own edge has been eliminated cannot clip another, so few iterations are needed.
    """
    order = np.lexsort((np.abs(offset), owner))
    owner, offset = owner[order], offset[order]
    high = np.sqrt((radius / np.abs(offset)) ** 2 - 0.25)
    low, is_pending = -high, np.ones(len(owner), bool)
    while is_pending.any():
        pending_indices = np.flatnonzero(is_pending)
        nearest = pending_indices[np.diff(owner[pending_indices], prepend=-1) != 0]
        is_pending[nearest] = False
        clip_offset_by_cell = np.zeros(cell_count, complex)
        clip_offset_by_cell[owner[nearest]] = offset[nearest]
        clip_offset = clip_offset_by_cell[owner]
        delta = clip_offset - offset
        # Keep the part of each edge inside the half-plane t * slope <= bound.
        slope = offset.real * delta.imag - offset.imag * delta.real
        bound = (clip_offset.real * delta.real + clip_offset.imag * delta.imag) / 2
        high = np.minimum(
            high, np.divide(bound, slope, out=high.copy(), where=slope > 0)
        )
        low = np.maximum(low, np.divide(bound, slope, out=low.copy(), where=slope < 0))
        keep_mask = (low < high) & ((slope != 0) | (bound >= 0))
        owner, offset, low, high, is_pending = (
            values[keep_mask] for values in (owner, offset, low, high, is_pending)
        )
    return _CellEdges(owner, offset, low, high)


def _measure_cells(
    edges: _CellEdges, cell_count: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's area (one triangle per edge plus the circular sectors between them) and maximum extent."""
    owner, offset, low, high = edges
    distance = np.abs(offset)
    extent = np.where(np.bincount(owner, minlength=cell_count) > 0, 0.0, radius)
    np.maximum.at(extent, owner, distance * np.hypot(0.5, np.maximum(-low, high)))
    triangle_area = np.bincount(owner, distance**2 * (high - low) / 4, cell_count)
    sector_angle = 2 * np.pi - np.bincount(
        owner, np.arctan(2 * high) - np.arctan(2 * low), cell_count
    )
    # Closed cells get zero sector area, since rounding error in the angle could dominate a very small cell's area.
    sector_area = np.where(
        extent < radius * (1 - 1e-12), 0, np.maximum(sector_angle, 0) * radius**2 / 2
    )
    return triangle_area + sector_area, extent
