from __future__ import annotations

from datetime import date
from itertools import combinations

from pytest import approx

from sitelabels.plans.reports import depth, dimensions, history, subfacility
from sitelabels.plans.spatial import callout_boxes, extent, surfaces
from sitelabels.spec import WATER
from tests.support.compare import to_sorted_rows


def test_adjacent_boxes_do_not_overlap(spark, lab):
    for location, x, y in (
        ("A", 0.1, 0.1),
        ("BESIDE", 240.1, 0.1),
        ("ABOVE", 0.1, 30.1),
        ("C", -229.9, -27.9),
    ):
        lab.point(location, x, y, 1)
    assert to_sorted_rows(callout_boxes.label_overlaps(spark, lab.write())) == [
        (1, "Q1", "A", "C", approx(20))
    ]


def test_colocated_labels_produce_no_duplicate_pairs(spark, lab, monkeypatch):
    monkeypatch.setattr(callout_boxes, "CORNERS_PER_KEY", 7)
    locations = [f"W{i:02}" for i in range(60)]
    for location in locations:
        lab.point(location, 5, 5, 1)
    overlaps_df = callout_boxes.label_overlaps(spark, lab.write())
    assert to_sorted_rows(overlaps_df, "loc_a", "loc_b", "overlap_area") == [
        (*pair, 240 * 30) for pair in combinations(locations, 2)
    ]


def test_merges_adjacent_depth_intervals_into_one_zone(spark, lab):
    lab.level("A", "5", "ug/kg", "SOIL-2019")
    for depths, result_text in (
        ((0, 2), "9"),
        ((4, 2), "9"),
        ((4.25, None), "9"),
        ((4, 6), "1"),
    ):
        lab.reading(
            lab.sample(depths=depths, depth_unit="FT"), "A", result_text, unit="ug/kg"
        )
    assert to_sorted_rows(extent.exceeding_depth_zones(spark, lab.write())) == [
        (1, "MW-1", "ft", 0, 4, 2, 4),
        (1, "MW-1", "ft", 4.25, 4.25, 1, None),
    ]


def test_grid_uses_inclusive_250_ft_radius_and_exact_value_at_coincident_node(
    spark, lab
):
    lab.point("A", 0, 0, 1)
    lab.point("B", 150, 0, 6)
    x_axis_df = surfaces.concentration_grid(spark, lab.write()).filter(
        "node_y = 0 AND node_x >= 0"
    )
    assert to_sorted_rows(x_axis_df, "node_x", "point_count", "estimated_ratio") == [
        (0, 2, 1),
        (100, 2, approx(5)),
        (200, 2, approx(5.7058824)),
        (300, 1, 6),
        (400, 1, 6),
    ]


def test_depth_report_interval_labels_dimensions_and_long_table(spark, lab):
    lab.level("Zinc", "0.001", "mg/l")
    deep_sample = lab.sample(depths=("2.50", 10), depth_unit="FT", task="Q2")
    lab.reading(
        deep_sample,
        "Zinc",
        "1234",
        reporting_qualifier="J+",
        interpreted_qualifiers="J",
    )
    lab.reading(deep_sample, "Tin", "<1")
    lab.reading(lab.sample(depths=(None, 1), date=None), "Tin", "2")
    source = lab.write()
    assert to_sorted_rows(
        depth.depth_interval_labels(spark, source),
        "interval_no",
        "depth_label",
        "last_sampled",
    ) == [
        (1, "1", None),
        (2, "2.5-10 (ft)", "03/05/2017"),
    ]
    assert to_sorted_rows(dimensions.report_dimensions(spark, source)) == [
        (1, "MW-1", 2, 1, 2, 4, 7, 2)
    ]
    columns = (
        "task_id",
        "slot",
        "result_label",
        "reporting_qualifier",
        "interpreted_qualifiers",
        "action_level_unit",
    )
    assert to_sorted_rows(depth.depth_long_table(spark, source, WATER), *columns) == [
        (1, 1, "2", None, None, None),
        (2, 1, "< 1", None, None, None),
        (2, 2, "1,234 J", "J+", "J", "ug/l"),
    ]


def test_history_labels_show_peak_and_leave_unsampled_tasks_empty(spark, lab):
    lab.level("A", "5")
    lab.series("A", "7", "7.0", "<99")
    lab.reading(lab.sample(task="Q2"), "B", "<1")
    source = lab.write()
    assert [
        row[7:] for row in to_sorted_rows(history.latest_and_peak_labels(spark, source))
    ] == [(3, date(2020, 1, 3), "< 99", False, date(2020, 1, 2), "<bol>7.0</bol>")]
    labels_df = history.task_history_labels(spark, source)
    assert to_sorted_rows(labels_df, "cas_rn", "task_codes", "label_cells") == [
        ("A", ["Q1", "Q2"], ["<bol>7</bol>", ""])
    ]


def test_subfacility_flat_table_includes_location_name_without_coordinates(spark, lab):
    lab.add(
        "locations",
        facility_id=1,
        sys_loc_code="MW-1",
        loc_name="Well one ",
        subfacility_code="n",
    )
    lab.add(
        "subfacilities", facility_id=1, subfacility_code="N", subfacility_name="North"
    )
    lab.reading(lab.sample("S"), "Zinc", "2.50", fraction="D")
    header = (
        1,
        1,
        "North",
        "Q1",
        "AROMATICS",
        "S",
        "MW-1",
        "Well one",
        "primary",
        "03/05/2017",
        None,
        None,
        "ug/l",
    )
    flat_df = subfacility.subfacility_flat_table(spark, lab.write())
    assert to_sorted_rows(flat_df) == [
        (*header, "Zinc   ", "2.50", "2.5", "NL", "1", "0")
    ]
