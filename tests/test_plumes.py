"""Tests for plume outlines and yearly plume areas against hand-computed and brute-force results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pytest import approx

from sitelabels.functions.geometry import TICKS_PER_FOOT
from sitelabels.operators.hulls import compute_convex_hulls, join_enclosing_hulls
from sitelabels.operators.thiessen import compute_thiessen_areas
from sitelabels.plans.spatial.plumes import plume_outlines, plume_stability
from tests.support.compare import read_json_lines, to_sorted_rows

Point = tuple[int, int]

DISC_AREA = math.pi * 250**2


def turn(a: Point, b: Point, c: Point) -> int:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def reference_convex_hull(points: set[Point]) -> list[Point]:
    """Compute the convex hull with the gift wrapping algorithm."""
    vertices = [min(points)]
    while True:
        current = candidate = vertices[-1]
        for point in points:
            orientation = turn(current, candidate, point)
            if orientation < 0 or (
                orientation == 0
                and math.dist(current, point) > math.dist(current, candidate)
            ):
                candidate = point
        if candidate == vertices[0]:
            return vertices
        vertices.append(candidate)


def ray_cast_cell_area(
    point: Point, layer_points: set[Point], radius: int, num_rays: int = 20_000
) -> float:
    """Estimate the area of a point's Thiessen cell, clipped to `radius`, by casting rays to the cell boundary."""
    offsets = np.array(
        [complex(x - point[0], y - point[1]) for x, y in layer_points - {point}]
    )
    directions = np.exp(2j * np.pi * (np.arange(num_rays) + 0.5) / num_rays)
    inverse_distances = (directions[:, None] * (2 / offsets)).real.max(
        axis=1, initial=1 / radius
    )
    return np.pi * np.mean(inverse_distances**-2.0)


def test_outlines_are_points_lines_or_polygons_and_rerun_overwrites_output(
    spark, lab, output_dir
):
    exceeding = {
        "A": (0, 0),
        "A2": (0, 0),
        "EDGE": (50, 0),
        "B": (100, 0),
        "C": (0, 100),
        "INNER": (10, 10),
    }
    exceeding |= {
        "L1": (1000.3, 0.9),
        "L2": (1000.1, 0.3),
        "L3": (1000.2, 0.6),
        "P1": (-900, -5),
        "P2": (-900, -5),
    }
    inside = [(20, 20), (20, 20), (50, 50), (0, 100), (1000.15, 0.45), (-900, -5)]
    outside = [(50, "50.00000001"), (1000.4, 1.2), (-900, "-5.00000001")]
    for name, (x, y) in exceeding.items():
        lab.point(name, x, y, 2)
    for i, (x, y) in enumerate(inside + outside):
        lab.point(f"LOW-{i}", x, y, 0.5)
    lab.point("ELSEWHERE", 20, 20, 0.5, facility=2)
    source = lab.write()

    plume_outlines(spark, source, link_ft=20, output_dir=output_dir)
    assert to_sorted_rows(plume_outlines(spark, source, output_dir=output_dir)) == [
        (1, "A", 6, "polygon", [0, 100, 0], [0, 0, 100], 5000, 4),
        (1, "L1", 3, "line", [1000.1, 1000.3], [0.3, 0.9], 0, 1),
        (1, "P1", 2, "point", [-900], [-5], 0, 1),
    ]
    features = sorted(
        read_json_lines(f"{output_dir}/outlines/facility_id=1"),
        key=lambda f: f["properties"]["plume_code"],
    )
    assert [feature["geometry"] for feature in features] == [
        {"type": "Polygon", "coordinates": [[[0, 0], [100, 0], [0, 100], [0, 0]]]},
        {"type": "LineString", "coordinates": [[1000.1, 0.3], [1000.3, 0.9]]},
        {"type": "Point", "coordinates": [-900, -5]},
    ]


def test_merged_partial_hulls_match_gift_wrapping_at_every_scale(spark, many_tasks):
    rng = random.Random(3)

    def generate_points(count: int, span: int, step: int) -> list[Point]:
        return [
            (rng.randint(-span, span) * step, rng.randint(-span, span) * step)
            for _ in range(count)
        ]

    steps = [1, 10**9, 10**11, 10**13, 10**17 - 1]
    groups = dict(
        enumerate(
            generate_points(count, 7, step)
            for step in steps
            for count in (1, 2, 3, 9, 300)
        )
    )
    rows = [
        (0, group, len(points), *point)
        for group, points in groups.items()
        for point in points
    ]
    points_df = spark.createDataFrame(
        rows, "site int, hull int, size long, x long, y long"
    )
    hulls_df = compute_convex_hulls(points_df, ["site", "hull"], "size", part_points=4)
    expected = {
        group: reference_convex_hull(set(points)) for group, points in groups.items()
    }
    assert {
        row.hull: [tuple(vertex) for vertex in row.corners]
        for row in hulls_df.collect()
    } == expected

    queries = {point for step in steps for point in generate_points(60, 9, step)}
    queries_df = spark.createDataFrame(
        [(0, *query) for query in queries], "site int, x long, y long"
    )
    assert to_sorted_rows(
        join_enclosing_hulls(queries_df, hulls_df, ["site"]), "hull", "x", "y"
    ) == sorted(
        (group, *query)
        for group, vertices in expected.items()
        for query in queries
        if min(vertices) <= query <= max(vertices)
        and all(
            turn(vertices[i - 1], vertex, query) >= 0
            for i, vertex in enumerate(vertices)
        )
    )


def test_plume_stability_computes_yearly_areas_means_and_centroid_shifts(spark, lab):
    lab.level("A", "5")
    for location, x in (("WEST", 0), ("WEST-DEEP", 0), ("EAST", 250), ("FAR", 750)):
        lab.place(location, x, 40)
    readings_by_year = {
        2018: {"WEST": "2", "WEST-DEEP": "6", "EAST": "<9", "UNMAPPED": "99"},
        2019: {"WEST": "<1", "EAST": "-3"},
        2020: {"EAST": "1", "FAR": "3"},
        2021: {"EAST": "1", "FAR": "3.00001"},
    }
    for year, readings in readings_by_year.items():
        for location, result_text in readings.items():
            lab.reading(
                lab.sample(location=location, date=f"{year}-12-31T23:59"),
                "A",
                result_text,
            )

    clipped_disc_area = DISC_AREA - 250**2 * (math.pi / 3 - math.sqrt(3) / 4)
    assert [row[3:] for row in to_sorted_rows(plume_stability(spark, lab.write()))] == [
        approx(
            (2018, 2, 2 * clipped_disc_area, clipped_disc_area, 3, 0, 40, None, None)
        ),
        approx((2020, 2, 2 * DISC_AREA, 0, 2, 625, 40, 2018, 625)),
        approx((2021, 2, 2 * DISC_AREA, 0, 2.000005, 625.0003125, 40, 2020, 0)),
    ]


@pytest.fixture(scope="module")
def layers() -> dict[str | None, set[Point]]:
    rng = random.Random(5)

    def generate_points(count: int, stddev_ft: float) -> set[Point]:
        stddev = stddev_ft * TICKS_PER_FOOT
        return {
            (round(rng.gauss(0, stddev)), round(rng.gauss(0, stddev)))
            for _ in range(count)
        }

    step = 30 * TICKS_PER_FOOT
    return {
        "crowd": generate_points(90, 8) | generate_points(30, 600),
        "lattice": {(x * step, y * step) for x in range(-2, 5) for y in range(-2, 5)},
        "line": {(3 * i * step, i * step) for i in range(-6, 6)},
        None: {(0, 0)},
    }


def compute_cell_areas(
    spark, layers: dict[str | None, set[Point]], **options: int
) -> dict[tuple, float]:
    rows = [(layer, *point) for layer, points in layers.items() for point in points]
    points_df = spark.createDataFrame(rows, "layer string, x long, y long")
    area_rows = compute_thiessen_areas(
        points_df, ["layer"], 250 * TICKS_PER_FOOT, **options
    ).collect()
    assert len(area_rows) == len(rows)
    return {(row.layer, row.x, row.y): row.area for row in area_rows}


def test_cell_areas_match_ray_casting_with_and_without_dense_tile_pruning(
    spark, layers
):
    radius = 250 * TICKS_PER_FOOT
    expected = {
        (name, *point): ray_cast_cell_area(point, layer, radius)
        for name, layer in layers.items()
        for point in layer
    }
    unpruned_areas = compute_cell_areas(spark, layers)
    assert unpruned_areas == approx(expected, rel=1e-4)
    assert compute_cell_areas(spark, layers, tile_points=20) == approx(
        unpruned_areas, rel=1e-10
    )


def test_smallest_possible_cell_has_unit_area(spark):
    assert compute_cell_areas(
        spark, {"A": {(x, y) for x in range(3) for y in range(3)}}
    )["A", 1, 1] == approx(1)
