from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from sitelabels.plans.reports.detects import detected_samples
from sitelabels.plans.summaries import analytes, level_sets, locations, portfolio
from tests.support.compare import to_sorted_rows
from tests.support.lab import Lab


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    """Write a dataset with three wells and one analyte whose action level was lowered from 8 to 3."""
    lab = Lab(tmp_path_factory.mktemp("site"))
    lab.level("A", "3")
    lab.level("A", "0.008", "mg/l", "WATER-2016")
    lab.place("HIGH", "1.5", "2")
    lab.add("locations", facility_id=1, sys_loc_code="HIGH", subfacility_code="north")
    lab.series("A", "3", "4", "<9", location="HIGH")
    lab.series("A", "1", "2", location="LOW")
    lab.series("A", "<1", location="NONE")
    return lab.write()


def test_each_location_has_status_and_rounded_peak_ratio(spark, site):
    assert to_sorted_rows(locations.location_status(spark, site)) == [
        (1, "HIGH", "exceeding", 1.333333, "A", 3, date(2020, 1, 3), 1.5, 2),
        (1, "LOW", "detected", 0.666667, "A", 2, date(2020, 1, 2), None, None),
        (1, "NONE", "clean", None, None, 1, date(2020, 1, 1), None, None),
    ]


def test_rollup_distinguishes_null_area_from_subtotal(spark, site):
    assert to_sorted_rows(locations.area_rollup(spark, site)) == [
        ("all", None, None, None, 6, 2, 6, 4, 3, 1),
        ("area", 1, None, None, 3, 0, 3, 2, 2, 0),
        ("area", 1, "NORTH", None, 3, 2, 3, 2, 1, 1),
        ("facility", 1, None, None, 6, 2, 6, 4, 3, 1),
        ("task", 1, None, "Q1", 3, 0, 3, 2, 2, 0),
        ("task", 1, "NORTH", "Q1", 3, 2, 3, 2, 1, 1),
    ]


def test_analyte_summary_aggregates_detects_and_limits_separately(spark, site):
    assert to_sorted_rows(analytes.analyte_summary(spark, site)) == [
        (1, "A", "T", "ug/l", 6, 4, 2, 3, approx(2 / 3), 1, 2.5, 2.5, 4, "HIGH", 1, 9)
    ]


def test_level_sets_are_screened_independently(spark, site):
    assert to_sorted_rows(level_sets.all_level_sets_screening(spark, site)) == [
        (1, "WATER-2016", "A", 6, 0, 0, 0),
        (1, "WATER-2021", "A", 6, 2, 2, 1),
    ]
    assert [
        row[2:]
        for row in to_sorted_rows(level_sets.level_set_change_impact(spark, site))
    ] == [
        ("HIGH", "A", 3, 8, 3, "newly_exceeding", True),
        ("HIGH", "A", 4, 8, 3, "newly_exceeding", True),
    ]


def test_frequent_exceedances_and_detected_samples(spark, site):
    assert to_sorted_rows(portfolio.frequent_exceedances(spark, site)) == [
        (1, "HIGH", "A", 2, 2)
    ]
    detected_df = detected_samples(spark, site)
    assert (
        to_sorted_rows(detected_df, "sys_loc_code", "detect_count")
        == [("HIGH", 1)] * 2 + [("LOW", 1)] * 2
    )


def test_top_five_exceedance_locations_break_ties_by_code(spark, lab):
    lab.level("A", "1")
    for location, texts in {
        "P": ["2"],
        "Q": ["2"],
        "R": ["3"],
        "S": ["4"],
        "T": ["1", "9"],
        "U": ["4"],
    }.items():
        lab.series("A", *texts, location=location)
    top_df = locations.top_exceedance_locations(spark, lab.write())
    expected = [(1, "T", 2), (2, "S", 1), (3, "U", 1), (4, "R", 1), (5, "P", 1)]
    assert to_sorted_rows(top_df, "place", "sys_loc_code", "exceed_count") == expected


def test_toxic_equivalents_count_each_analyte_once(spark, lab):
    lab.analyte("A", equivalence_factor=Decimal("0.1"))
    lab.analyte("B", equivalence_factor=Decimal("1"))
    sample = lab.sample()
    for cas_rn, text in (
        ("A", "10"),
        ("A", "30"),
        ("B", "<4"),
        ("B", "<8"),
        ("C", "99"),
    ):
        lab.reading(sample, cas_rn, text, unit="ug/kg")
    equivalents_df = analytes.toxic_equivalents(spark, lab.write())
    assert to_sorted_rows(equivalents_df) == [
        (1, 1, "MW-1", 2, 1, approx(3), approx(5), approx(7))
    ]
