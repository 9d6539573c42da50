"""Tests for spatial operators against brute-force results, on layouts that a naive grid index handles poorly."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from sitelabels.operators import kriging, linkage
from sitelabels.operators.components import connected_components
from sitelabels.operators.placement import CORNER_OFFSETS, place_labels
from sitelabels.operators.proximity import find_nearest_candidates
from sitelabels.plans.spatial.callout_boxes import label_placement
from sitelabels.plans.spatial.duckdb_sql import (
    NEAREST_CLEAN_LOCATION_SQL,
    PLUME_CLUSTERS_SQL,
)
from sitelabels.plans.spatial.extent import nearest_clean_location
from sitelabels.plans.spatial.grids import legacy_coordinate_fit
from sitelabels.plans.spatial.plumes import plume_clusters
from sitelabels.plans.spatial.surfaces import kriged_contours, kriged_surface
from sitelabels.plans.summaries.duckdb_sql import CLASSIFIED_LOCATIONS_SQL
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql

SCALES = kriging.KrigingScales()

SUPPORTS_SCHEMA = "facility_id long, x double, y double, value double"


def test_candidate_pruning_keeps_all_nearest_neighbours_for_distant_clusters(spark):
    rng = random.Random(1)
    targets = {(rng.randrange(60), rng.randrange(60)) for _ in range(1500)} | {
        (-(10**6), 5)
    }
    queries = {(500 + rng.randrange(60), rng.randrange(60)) for _ in range(100)} | {
        (x, 30) for x in range(60)
    }
    candidates_df = find_nearest_candidates(
        spark.createDataFrame(
            [(1, *point) for point in queries], "site long, from_x long, from_y long"
        ),
        spark.createDataFrame(
            [(1, *point) for point in targets], "site long, x long, y long"
        ),
        ["site"],
        leaf_points=16,
    )
    pairs = set(to_sorted_rows(candidates_df, "from_x", "from_y", "x", "y"))
    for query in queries:
        min_distance = min(math.dist(query, target) for target in targets)
        assert {
            (*query, *target)
            for target in targets
            if math.dist(query, target) == min_distance
        } <= pairs
    assert len(pairs) < len(queries) * len(targets) / 10


def test_dense_sites_match_brute_force(spark, lab):
    rng = random.Random(2)
    for cluster_id, (min_x, ratio) in enumerate(
        [(0, 2), (155, 3), (316, 4), (900, 0.5)]
    ):
        for i in range(90):
            lab.point(
                f"C{cluster_id}-{i}",
                min_x + rng.randrange(40) / 4,
                rng.randrange(40) / 4,
                ratio,
            )
    for i in range(5):
        lab.point(f"CHAIN-{i}", -90 * i - 1000, 120 * i - 240, 1)
    lab.point("JUST-OUT", "-849.99999999", -240, 1)
    lab.point("ALONE", 0, 0, 1, facility=2)
    source = lab.write()

    plumes = plume_clusters(spark, source).toArrow()
    assert_same_rows(plumes, run_sql(PLUME_CLUSTERS_SQL, source))
    plume_sizes = dict(to_sorted_rows(plumes, "plume_code", "plume_size"))
    assert plume_sizes == {
        "C0-0": 180,
        "C2-0": 90,
        "CHAIN-0": 5,
        "JUST-OUT": 1,
        "ALONE": 1,
    }
    assert_same_rows(
        nearest_clean_location(spark, source),
        run_sql(NEAREST_CLEAN_LOCATION_SQL, source),
    )


def test_clustering_finds_links_between_interior_points_and_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(linkage, "TILE_CELLS", 4)
    rng = random.Random(6)
    points = {
        (rng.randrange(-1200, 1200), rng.randrange(-1200, 1200)) for _ in range(700)
    }
    # Two parallel lines of points that are within the link distance (exactly 100) only at their midpoints.
    points |= {(7000, y) for y in range(0, 70, 2)} | {
        (7100, y) for y in [*range(1, 70, 2), 34]
    }
    expected = {point: frozenset([point]) for point in points}
    for first, second in itertools.combinations(points, 2):
        if math.dist(first, second) <= 100:
            merged = expected[first] | expected[second]
            expected.update(dict.fromkeys(merged, merged))

    points_df = spark.createDataFrame(
        [(1, *point) for point in points], "facility_id long, x long, y long"
    )
    clusters = {}
    for x, y, cluster_id in to_sorted_rows(
        linkage.cluster_points(points_df, 100), "x", "y", "cluster"
    ):
        clusters.setdefault(cluster_id, set()).add((x, y))
    assert set(map(frozenset, clusters.values())) == set(expected.values())


def test_connected_components_merges_long_chains_across_tiles(spark):
    nodes = random.Random(3).sample(range(-50, 50), 60)
    chains_by_facility = {1: [nodes[:45], nodes[45:]], 2: [nodes[40:50]]}
    edges = [
        (facility, chain[i], chain[i + 1], i // 3)
        for facility, chains in chains_by_facility.items()
        for chain in chains
        for i in range(len(chain) - 1)
    ]
    components_df = connected_components(
        spark.createDataFrame(
            edges, "facility_id long, node long, other long, tile long"
        )
    )
    assert to_sorted_rows(components_df) == sorted(
        (facility, node, min(chain))
        for facility, chains in chains_by_facility.items()
        for chain in chains
        for node in chain
    )


def reference_label_placement(labels, width, height):
    """Place labels sequentially in priority order, greedily choosing the first corner with no overlap."""
    boxes = []
    for facility, priority, x, y in sorted(labels):
        occupied = [box[3:] for box in boxes if box[0] == facility]
        for corner, (dx, dy) in CORNER_OFFSETS.items():
            left, bottom = x + dx * width, y + dy * height
            if not any(
                abs(box_x - left) < width and abs(box_y - bottom) < height
                for box_x, box_y in occupied
            ):
                boxes.append((facility, priority, corner, left, bottom))
                break
    return boxes


def scattered(draw):
    return [(draw.randrange(-250, 250), draw.randrange(-20, 20)) for _ in range(900)]


def chain_across_tiles(draw):
    return [(step * 3 // 2, draw.randrange(2)) for step in range(-100, 250)]


def crowd_on_few_points(draw):
    return [(draw.randrange(3), 0) for _ in range(150)] + [
        (draw.randrange(40), draw.randrange(20)) for _ in range(150)
    ]


@pytest.mark.parametrize(
    ("layout", "labels_per_task"),
    [(scattered, 1000), (chain_across_tiles, 1000), (crowd_on_few_points, 40)],
)
def test_tiled_placement_matches_sequential_placement(spark, layout, labels_per_task):
    labels = [
        (1, priority, *point)
        for priority, point in enumerate(layout(random.Random(4)), 1)
    ] + [(2, 1, 0, 0)]
    labels_df = spark.createDataFrame(
        labels, "facility_id long, priority long, x long, y long"
    )
    assert to_sorted_rows(
        place_labels(labels_df, 4, 3, labels_per_task)
    ) == reference_label_placement(labels, 4, 3)


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_labels_are_placed_in_descending_peak_ratio_order(spark, request, data):
    source = request.getfixturevalue(data)
    ranked_locations = run_sql(
        f"""SELECT facility_id, row_number() OVER (
                PARTITION BY facility_id ORDER BY peak_ratio DESC NULLS LAST, sys_loc_code) AS priority,
                x_coord, y_coord, sys_loc_code
            FROM ({CLASSIFIED_LOCATIONS_SQL}) WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL""",
        source,
    )
    boxes = reference_label_placement(
        [row[:4] for row in to_sorted_rows(ranked_locations)], 240, 90
    )
    placements = {
        (facility, priority): (corner, float(x), float(y))
        for facility, priority, corner, x, y in boxes
    }
    assert to_sorted_rows(label_placement(spark, source)) == sorted(
        (
            facility,
            location_code,
            priority,
            *placements.get((facility, priority), ("hidden", None, None)),
        )
        for facility, priority, _, _, location_code in to_sorted_rows(ranked_locations)
    )


def test_legacy_fit_recovers_known_transformation(spark, lab):
    for i, point in enumerate([0, 10, 10j, 7 + 3j]):
        transformed = (1.2 + 1.6j) * point + (1_200_000 + 400_000j)
        for facility, legacy_point, control_count in (
            (1, point, 3),
            (2, point, 2),
            (3, 5 + 5j, 3),
        ):
            lab.place(
                f"P{i}", legacy_point.real, legacy_point.imag, "LEGACY-FT", facility
            )
            if i < control_count:
                lab.place(
                    f"P{i}", transformed.real, transformed.imag, facility=facility
                )
    fits_df = legacy_coordinate_fit(spark, lab.write()).filter("sys_loc_code = 'P3'")
    assert to_sorted_rows(
        fits_df, "facility_id", "is_control", "control_count", "fitted_x", "fitted_y"
    ) == [
        (
            1,
            False,
            3,
            pytest.approx(1_200_003.6, abs=1e-6),
            pytest.approx(400_014.8, abs=1e-6),
        ),
        (2, False, 2, None, None),
        (3, False, 3, None, None),
    ]


@pytest.fixture(scope="module")
def random_field():
    """Generate points around a tile corner, with values whose variogram has nugget 0.1, partial sill 1 and range 600."""
    rng = np.random.default_rng(5)
    points = rng.uniform(-1500, 1500, 900) + 1j * rng.uniform(-1500, 1500, 900)
    covariance = np.exp(-3 * np.abs(points[:, None] - points) / 600) + 0.1 * np.eye(
        len(points)
    )
    return points, np.linalg.cholesky(covariance) @ rng.normal(size=len(points))


def create_supports_df(spark, points, values):
    rows = [
        (1, point.real, point.imag, value)
        for point, value in zip(points.tolist(), values.tolist(), strict=True)
    ]
    return spark.createDataFrame(rows, SUPPORTS_SCHEMA)


def test_variogram_counts_each_nearby_pair_once_and_recovers_parameters(
    spark, random_field
):
    points, values = random_field
    left_idx, right_idx = np.triu_indices(len(points), 1)
    lags = np.abs(points[left_idx] - points[right_idx]) // SCALES.lag_width
    semivariances = (values[left_idx] - values[right_idx]) ** 2 / 2
    supports_df = create_supports_df(spark, points, values)
    assert to_sorted_rows(kriging.compute_empirical_variograms(supports_df)) == [
        (1, lag, (lags == lag).sum(), pytest.approx(semivariances[lags == lag].mean()))
        for lag in range(SCALES.lag_count)
    ]
    (fit,) = kriging.fit_variograms(supports_df).collect()
    assert 400 <= fit.range_ft <= 800
    assert (fit.nugget, fit.partial_sill) == pytest.approx((0.1, 1), abs=0.25)


def test_tiled_kriging_matches_per_node_solution(spark, random_field):
    points, values = random_field
    variogram_df = spark.sql(
        "SELECT 1L AS facility_id, 0.1D AS nugget, 1D AS partial_sill, 600D AS range_ft"
    )
    expected = []
    for x in range(-2000, 2001, 100):
        for y in range(-2000, 2001, 100):
            in_radius = np.abs(points - complex(x, y)) <= SCALES.search_radius
            if in_radius.any():
                gamma = 1.1 - np.exp(
                    -3
                    * np.abs(
                        points[in_radius][:, None] - [*points[in_radius], complex(x, y)]
                    )
                    / 600
                )
                kriging_matrix = np.pad(gamma[:, :-1], (0, 1), constant_values=1) * (
                    1 - np.eye(in_radius.sum() + 1)
                )
                weights = np.linalg.solve(kriging_matrix, [*gamma[:, -1], 1])
                estimate = weights[:-1] @ values[in_radius]
                sd = math.sqrt(weights @ [*gamma[:, -1], 1])
                expected.append(
                    (
                        1,
                        x,
                        y,
                        in_radius.sum(),
                        pytest.approx(estimate),
                        pytest.approx(sd),
                    )
                )
    assert (
        to_sorted_rows(
            kriging.krige(create_supports_df(spark, points, values), variogram_df)
        )
        == expected
    )


def test_contour_forms_closed_ring_around_circular_plume(spark, lab):
    for x in range(-620, 621, 80):
        for y in range(-620, 621, 80):
            lab.point(
                f"P{x}/{y}", x, y, f"{10 ** ((330 - math.hypot(x, y)) / 200):.6f}"
            )
    lab.point("ONLY", 0, 0, 5, facility=2)
    source = lab.write()

    segments = np.array(
        to_sorted_rows(
            kriged_contours(spark, source), "start_x", "start_y", "end_x", "end_y"
        )
    )
    starts = segments[:, 0] + 1j * segments[:, 1]
    ends = segments[:, 2] + 1j * segments[:, 3]
    assert set(starts) == set(ends)
    assert np.abs(starts) == pytest.approx(330, abs=20)
    signed_area = (starts.conjugate() * ends).imag.sum() / 2
    assert signed_area == pytest.approx(math.pi * 330**2, rel=0.08)

    single_point_surface_df = kriged_surface(spark, source).filter(
        "facility_id = 2 AND node_y = 0 AND node_x >= 0"
    )
    _, ratios, std_errors = zip(
        *to_sorted_rows(
            single_point_surface_df, "node_x", "estimated_ratio", "log10_sd"
        ),
        strict=True,
    )
    assert ratios == pytest.approx([5] * 5)
    assert list(std_errors) == sorted(set(std_errors))
