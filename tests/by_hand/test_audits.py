from __future__ import annotations

from datetime import datetime

from pytest import approx

from sitelabels.plans.audits import losses, units
from sitelabels.plans.core.results import screened_results
from sitelabels.plans.loading.revisions import result_history
from sitelabels.plans.requests import parameters
from tests.support.compare import read_and_verify_table, to_sorted_rows


def test_micro_sign_matching_is_case_insensitive(spark, lab):
    lab.factor("µg/l", "ug/l", "1")
    lab.level("A", "5", "µg/l".upper())
    lab.level("B", "5", "µg/kg")
    sample = lab.sample()
    lab.result(sample, "A", "5", unit="µg/l".upper())
    lab.result(sample, "B", "5", unit="µg/kg".upper())
    assert to_sorted_rows(
        screened_results(spark, lab.write()), "cas_rn", "result_unit", "exceeds"
    ) == [
        ("A", "ug/l", True),
        ("B", "\N{GREEK SMALL LETTER MU}g/kg", True),
    ]


def test_unit_mismatch_audit_counts_false_positives_from_unconverted_level(spark, lab):
    lab.level("A", "0.005", "mg/l")
    lab.series("A", "0.001", "4", "5", "<9")
    assert to_sorted_rows(units.unit_mismatch_audit(spark, lab.write())) == [
        (1, "A", "ug/l", "mg/l", True, 3, 1, 1, 0)
    ]


def test_chained_conversion_uses_shortest_path_with_smallest_factor(spark, lab):
    for step in (
        ("g/l", "mg/l", "1000"),
        ("g/l", "ppm", "999"),
        ("ppm", "ug/l", "1000"),
        ("ug/l", "g/l", "0.000001"),
    ):
        lab.factor(*step)
    for unit in ("G/L ", "mg/l", "%"):
        lab.result(lab.sample(), "A", "2", unit=unit)
    assert to_sorted_rows(units.chained_unit_conversion(spark, lab.write())) == [
        (3, 1, "g/l", 2, 999_000, 1_998_000)
    ]


def test_broken_references_distinguishes_null_keys_from_orphans(spark, lab):
    lab.add("locations", facility_id=1, sys_loc_code="mw-1 ")
    sample = lab.sample()
    lab.sample(location="GONE")
    for test_id in (None, 98, 98):
        lab.result(sample, "A", "1", test_id=test_id)
    assert to_sorted_rows(losses.broken_references(spark, lab.write())) == [
        ("location_area", 1, 1, 1, 0, 0),
        ("result_analyte", 1, 3, 0, 0, 0),
        ("result_test", 1, 3, 1, 2, 1),
        ("sample_location", 1, 2, 0, 1, 1),
        ("test_sample", 1, 3, 0, 0, 0),
    ]


def test_selection_funnel_reports_first_failing_rule(spark, lab):
    lab.reading(lab.sample(task=None, kind="TB"), "A", "1")
    lab.reading(lab.sample(), "A", "<1", reportable_result="Y")
    lab.reading(lab.sample(), "A", "<1", method="OTHER")
    lab.series("A", "<1", "1")
    outcomes = ("listed", "no_task", "not_detected", "not_in_group", "not_reportable")
    funnel_df = losses.selection_funnel(spark, lab.write())
    assert to_sorted_rows(funnel_df) == [
        (1, outcome, 1, approx(0.2)) for outcome in outcomes
    ]


def test_unmapped_locations_reports_cause_per_location(spark, lab):
    lab.place("FINE", 1, 2)
    lab.place("TEXT", "n/a", 2)
    lab.place("OLD", 1, 2, "legacy-ft")
    for location in ("FINE", "TEXT", "OLD", "BARE", None):
        lab.reading(lab.sample(location=location), "A", "1")
    assert to_sorted_rows(
        losses.unmapped_locations(spark, lab.write()),
        "sys_loc_code",
        "cause",
        "other_types",
    ) == [
        (None, "no_location_code", ""),
        ("BARE", "no_coordinates", ""),
        ("OLD", "other_type_only", "LEGACY-FT"),
        ("TEXT", "bad_number", ""),
    ]


def test_resolves_and_validates_each_request_parameter(spark, lab):
    lab.analyte("A", "1,4-Dioxane")
    for task in ("Q2", "q2", "Q10", "Q3"):
        lab.reading(lab.sample(task=task), "A", "1", fraction="N")
    params = {
        "task_codes": " q2 ||Q10|Q2|Q9",
        "chemical_names": "1,4-dioxane|Benzine",
        "units": "UG/L",
    }
    lab.add(
        "report_requests",
        request_id=7,
        report_kind="Depth",
        facility_id=1,
        grp_name="water",
        **params,
    )
    source = lab.write()
    assert to_sorted_rows(parameters.request_tasks(spark, source)) == [
        (7, "Q10", 1, 1),
        (7, "Q2", 2, 2),
    ]
    assert to_sorted_rows(parameters.request_group_members(spark, source)) == [
        (7, "M1", "D", "A", "1,4-Dioxane", 0),
        (7, "M1", "T", "A", "1,4-Dioxane", 4),
    ]
    assert to_sorted_rows(
        parameters.request_checks(spark, source), "problem", "item"
    ) == [
        ("unknown_chemical", "BENZINE"),
        ("unknown_coord_type", ""),
        ("unknown_level_set", ""),
        ("unknown_task", "Q9"),
    ]


def test_result_history_deduplicates_versions_and_sets_valid_to(spark, lab, output_dir):
    revised_result, _ = lab.series("A", "1", "5")
    lab.revise(revised_result, "2020-02-01", "delete")
    lab.add(
        "result_revisions", **lab.revise(revised_result, "2020-01-01", result_text="2")
    )
    for _ in range(2):
        result_history(spark, lab.write(), output_dir)
    history_df = read_and_verify_table(spark, f"{output_dir}/result_history")
    assert to_sorted_rows(
        history_df, "version_no", "result_text", "valid_to", "is_deleted"
    ) == [
        (1, "1", datetime(2020, 1, 1), False),
        (2, "2", datetime(2020, 2, 1), False),
        (3, None, None, True),
    ]
