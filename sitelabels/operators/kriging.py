"""Ordinary kriging in a moving neighbourhood, and contours of the kriged surface. Distances are in feet.

Points are first declustered by averaging within small cells. This bounds the number of resulting *supports* in a
neighbourhood or tile, regardless of how dense the locations are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import join_group_summary, repartition_and_group
from sitelabels.sources.workspace import materialize

TILE_NODES = 32

# Candidate practical ranges for a site's exponential variogram: the distance at which correlation becomes negligible.
CANDIDATE_RANGES = (50, 100, 150, 200, 300, 400, 600, 800, 1200, 1600, 2400)

# The weight, in pairs per lag, given to the variogram pooled over all sites. It stabilises the fit for sparse sites.
POOLED_PAIRS = 5

# Variance floor, so that the kriging system is still solvable when all of a site's values are equal.
MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class KrigingScales:
    """Distance parameters for kriging a surface.

    Attributes:
        support_cell: The side length of the cells in which points are averaged.
        node_spacing: The distance between the grid nodes that are estimated.
        search_radius: The maximum distance from a node to the supports used to estimate it.
        lag_width: The width of each of the variogram's `lag_count` distance bins.
    """

    support_cell: int = 50
    node_spacing: int = 100
    search_radius: int = 400
    lag_width: int = 50
    lag_count: int = 12


def decluster(points: DataFrame, scales: KrigingScales = KrigingScales()) -> DataFrame:
    """Average the `x`, `y` and `value` of the points in each support cell of a facility."""
    cell_keys = [F.floor(F.col(axis) / scales.support_cell) for axis in "xy"]
    means = [F.round(F.avg(name), 8).alias(name) for name in ("x", "y", "value")]
    return (
        points.groupBy("facility_id", *cell_keys)
        .agg(*means)
        .select("facility_id", "x", "y", "value")
    )


def compute_empirical_variograms(
    supports: DataFrame, scales: KrigingScales = KrigingScales()
) -> DataFrame:
    """Return the number of `pairs` and the semivariance `gamma` for each facility and `lag` bin."""
    max_distance = scales.lag_width * scales.lag_count
    gridded = supports.selectExpr(
        "*",
        f"floor(x / {max_distance}) AS cell_x",
        f"floor(y / {max_distance}) AS cell_y",
    )
    neighbours = gridded.selectExpr(
        "facility_id", "cell_x", "cell_y", "struct(x, y, value) AS other"
    )
    neighbours = neighbours.withColumn(
        "cell_x", F.expr("explode(sequence(cell_x - 1, cell_x))")
    )
    neighbours = neighbours.withColumn(
        "cell_y", F.expr("explode(sequence(cell_y - 1, cell_y + 1))")
    )
    return (
        gridded.join(neighbours, ["facility_id", "cell_x", "cell_y"])
        .filter("x < other.x OR (x = other.x AND y < other.y)")
        .withColumn(
            "lag", F.expr(f"int(hypot(x - other.x, y - other.y) / {scales.lag_width})")
        )
        .filter(f"lag < {scales.lag_count}")
        .groupBy("facility_id", "lag")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(pow(value - other.value, 2)) / 2 AS gamma"),
        )
    )


def fit_variograms(
    supports: DataFrame, scales: KrigingScales = KrigingScales()
) -> DataFrame:
    """Fit each facility's exponential variogram (`nugget`, `partial_sill`, `range_ft`) by weighted least squares."""
    empirical = materialize(compute_empirical_variograms(supports, scales))
    pooled = empirical.groupBy("lag").agg(
        F.expr("sum(pairs * gamma) / sum(pairs) AS gamma")
    )
    sites = supports.select("facility_id").distinct()
    all_lags = sites.withColumn(
        "lag", F.expr(f"explode(sequence(0, {scales.lag_count - 1}))")
    )
    prior = all_lags.join(pooled, "lag", "left")
    prior = prior.selectExpr(
        "facility_id",
        "lag",
        f"IF(gamma IS NULL, NULL, {POOLED_PAIRS}) AS pairs",
        "gamma",
    )

    # For a fixed range, gamma is linear in `rise`, which increases from 0 at zero distance toward 1.
    terms = {
        "rise": "rise",
        "gamma": "gamma",
        "rise_rise": "rise * rise",
        "rise_gamma": "rise * gamma",
    }
    weighted_means = (
        empirical.unionByName(prior)
        .withColumn("range_ft", F.explode(F.lit(list(CANDIDATE_RANGES))))
        .withColumn(
            "rise",
            F.expr(f"1 - exp(-3 * (lag + 0.5D) * {scales.lag_width} / range_ft)"),
        )
        .groupBy("facility_id", "range_ft")
        .agg(
            *(
                F.expr(f"sum(pairs * {term}) / sum(pairs) AS {name}")
                for name, term in terms.items()
            )
        )
    )
    unconstrained_slope = (
        "try_divide(rise_gamma - rise * gamma, rise_rise - rise * rise)"
    )
    slope_without_nugget = "rise_gamma / rise_rise"
    fits = weighted_means.selectExpr(
        "*",
        f"greatest(least({unconstrained_slope}, {slope_without_nugget}), 0) AS partial_sill",
    )
    fits = fits.selectExpr(
        "*", f"greatest(gamma - partial_sill * rise, {MIN_VARIANCE}) AS nugget"
    )

    # The mean squared error, omitting a term that is constant across ranges.
    loss = """nugget * (nugget - 2 * gamma)
                + partial_sill * (partial_sill * rise_rise + 2 * nugget * rise - 2 * rise_gamma)"""
    best_fit_agg = F.expr(
        f"min(struct(round({loss}, 9), range_ft, nugget, partial_sill)) AS fit"
    )
    best_fits = fits.groupBy("facility_id").agg(best_fit_agg)
    return best_fits.selectExpr(
        "facility_id",
        "fit.nugget",
        "fit.partial_sill",
        "double(fit.range_ft) AS range_ft",
    )


def krige(
    supports: DataFrame, variograms: DataFrame, scales: KrigingScales = KrigingScales()
) -> DataFrame:
    """Return the `estimate`, its standard error `estimate_sd` and the `support_count` at every node near a support."""
    tile_size = TILE_NODES * scales.node_spacing
    radius = scales.search_radius
    tiled = join_group_summary(supports, variograms, ["facility_id"])
    for axis in "xy":
        tile_indices = f"sequence(floor(({axis} - {radius}) / {tile_size}), floor(({axis} + {radius}) / {tile_size}))"
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(F.expr(tile_indices)))
    schema = "facility_id long, node_x long, node_y long, support_count long, estimate double, estimate_sd double"
    by_tile = repartition_and_group(tiled, ["facility_id", "tile_x", "tile_y"])
    return by_tile.applyInArrow(lambda tile: _krige_tile(tile, scales), schema)


def _krige_tile(supports: pa.Table, scales: KrigingScales) -> pa.Table:
    tile_params = supports.slice(0, 1).to_pylist()[0]
    points = supports["x"].to_numpy() + 1j * supports["y"].to_numpy()
    values = supports["value"].to_numpy()
    x_indices, y_indices = (
        tile_params[f"tile_{axis}"] * TILE_NODES + np.arange(TILE_NODES)
        for axis in "xy"
    )
    nodes = (x_indices[:, None] + 1j * y_indices).ravel() * scales.node_spacing
    within_radius = np.abs(nodes[:, None] - points) <= scales.search_radius
    support_counts = within_radius.sum(axis=1)

    def covariance(offsets: np.ndarray) -> np.ndarray:
        return tile_params["partial_sill"] * np.exp(
            -3 * np.abs(offsets) / tile_params["range_ft"]
        )

    # Nodes with the same number of supports have linear systems of the same size, so solve them as one batch.
    estimates = np.zeros(len(nodes))
    variances = np.zeros(len(nodes))
    for count in np.unique(support_counts[support_counts > 0]):
        batch = np.flatnonzero(support_counts == count)
        neighbours = np.nonzero(within_radius[batch])[1].reshape(-1, count)
        system = np.ones((len(batch), count + 1, count + 1))
        system[:, :count, :count] = covariance(
            points[neighbours][:, :, None] - points[neighbours][:, None, :]
        )
        system[:, :count, :count] += tile_params["nugget"] * np.eye(count)
        system[:, count, count] = 0
        rhs = np.column_stack(
            [covariance(points[neighbours] - nodes[batch, None]), np.ones(len(batch))]
        )
        weights = np.linalg.solve(system, rhs[:, :, None])[:, :, 0]
        estimates[batch] = (weights[:, :count] * values[neighbours]).sum(axis=1)
        variances[batch] = (
            tile_params["nugget"]
            + tile_params["partial_sill"]
            - (weights * rhs).sum(axis=1)
        )

    surface = {
        "facility_id": np.full(len(nodes), tile_params["facility_id"]),
        "node_x": nodes.real.astype(np.int64),
        "node_y": nodes.imag.astype(np.int64),
        "support_count": support_counts,
        "estimate": estimates,
        "estimate_sd": np.sqrt(np.maximum(variances, 0)),
    }
    return pa.table(surface).filter(support_counts > 0)


def trace_contour(
    surface: DataFrame, level: float, scales: KrigingScales = KrigingScales()
) -> DataFrame:
    """Return the contour where the estimate equals `level`, as segments oriented with higher values on their left.

    Each grid square is split into two triangles, within which the contour is unambiguous. `estimate_sd` is the
    standard error along the segment.
    """
    corners = surface.selectExpr(
        "facility_id",
        f"struct(node_x AS x, node_y AS y, estimate - {level}D AS height, estimate_sd AS sd) AS node",
        f"explode(array(node_x - {scales.node_spacing}, node_x)) AS square_x",
        f"explode(array(node_y - {scales.node_spacing}, node_y)) AS square_y",
    )
    squares = (
        corners.groupBy("facility_id", "square_x", "square_y")
        .agg(F.expr("sort_array(collect_list(node)) AS n"))
        .filter("size(n) = 4 AND array_min(n.height) < 0 AND array_max(n.height) >= 0")
    )
    # The sorted corners are SW, NW, SE and NE. Both triangles list their edges counter-clockwise.
    triangles = squares.selectExpr(
        "*",
        "posexplode(array(array(n[0], n[2], n[3]), array(n[0], n[3], n[1]))) AS (half, corners)",
    ).withColumn(
        "edges",
        F.expr("transform(corners, (a, i) -> struct(a, corners[(i + 1) % 3] AS b))"),
    )
    crossings = triangles.selectExpr(
        "*",
        "get(filter(edges, e -> e.a.height >= 0 AND e.b.height < 0), 0) AS falling",
        "get(filter(edges, e -> e.a.height < 0 AND e.b.height >= 0), 0) AS rising",
    ).filter("falling IS NOT NULL")

    def interpolate(high: str, low: str, field: str) -> str:
        return f"({high}.{field} + ({low}.{field} - {high}.{field}) * {high}.height / ({high}.height - {low}.height))"

    start_edge = ("falling.a", "falling.b")
    end_edge = ("rising.b", "rising.a")
    return crossings.selectExpr(
        "facility_id",
        "square_x",
        "square_y",
        "half",
        f"{interpolate(*start_edge, 'x')} AS start_x",
        f"{interpolate(*start_edge, 'y')} AS start_y",
        f"{interpolate(*end_edge, 'x')} AS end_x",
        f"{interpolate(*end_edge, 'y')} AS end_y",
        f"({interpolate(*start_edge, 'sd')} + {interpolate(*end_edge, 'sd')}) / 2 AS estimate_sd",
    )
