from __future__ import annotations

from datetime import datetime

from pytest import approx

from sitelabels.plans.quality import agreement, completeness, validation
from tests.support.compare import to_sorted_rows


def test_field_duplicate_passes_at_exactly_30_percent_difference(spark, lab):
    primary = lab.sample("P")
    duplicate = lab.sample(kind="FD", parent_sample_code="p ")
    pairs = {
        "A": ("0.17", "0.23"),
        "B": ("0.17", "0.23000001"),
        "C": ("<1", "2"),
        "D": ("<1", "<1"),
    }
    for cas_rn, (primary_text, duplicate_text) in pairs.items():
        lab.reading(primary, cas_rn, primary_text)
        lab.reading(duplicate, cas_rn, duplicate_text)
    precision_df = agreement.field_duplicate_precision(spark, lab.write())
    assert to_sorted_rows(precision_df, "cas_rn", "percent_difference", "outcome") == [
        ("A", approx(30), "pass"),
        ("B", approx(30), "fail"),
        ("C", None, "one_sided"),
    ]


def test_dissolved_exactly_20_percent_above_total_is_plausible(spark, lab):
    sample = lab.sample()
    for cas_rn, dissolved, total in (
        ("A", "0.84", "0.7"),
        ("B", "0.84000001", "<0.7"),
        ("C", "<9", "1"),
    ):
        lab.reading(sample, cas_rn, dissolved, fraction="D")
        lab.reading(sample, cas_rn, total, fraction="N")
    result_df = agreement.dissolved_above_total(spark, lab.write())
    assert to_sorted_rows(result_df, "cas_rn", "total_detected", "implausible") == [
        ("A", True, False),
        ("B", False, True),
    ]


def test_detect_at_exactly_five_times_blank_is_suspect(spark, lab):
    for text in ("0.02", "0.07"):
        highest_blank = lab.result(lab.sample(kind="TB", location=None), "A", text)
    for date, text in (
        ("2017-03-05T23:00", "0.35"),
        ("2017-03-05", "0.35000001"),
        ("2017-03-06", "0.1"),
    ):
        lab.result(lab.sample(date=date), "A", text)
    assert to_sorted_rows(
        agreement.blank_contamination(spark, lab.write()),
        "suspect",
        "result_value",
        "blank_result_id",
    ) == [
        (False, 0.35000001, highest_blank["result_id"]),
        (True, 0.35, highest_blank["result_id"]),
    ]


def test_competing_results_are_compared_after_unit_conversion(spark, lab):
    lab.level("B", "2")
    sample = lab.sample()
    latest = lab.result(sample, "A", "0.90", loaded_at=datetime(2018, 1, 1))
    lab.result(sample, "A", "0.0009", unit="mg/l", test_id=latest["test_id"])
    lab.result(sample, "B", "1")
    rerun = lab.result(sample, "B", "2")
    lab.result(sample, "C", "1")
    columns = (
        "cas_rn",
        "test_count",
        "cause",
        "agree",
        "flag_conflict",
        "newest_result_id",
    )
    assert to_sorted_rows(
        agreement.competing_results(spark, lab.write()), *columns
    ) == [
        ("A", 1, "reloaded", True, False, latest["result_id"]),
        ("B", 2, "rerun", False, True, rerun["result_id"]),
    ]


def test_result_exactly_a_factor_of_100_from_median_is_suspect(spark, lab):
    lab.series("A", "0.011", "0.01100001", "1", "1.2", "109.99999999", "110")
    lab.series("B", "1", "1", "1", "9999")
    assert to_sorted_rows(
        agreement.suspect_results(spark, lab.write()),
        "direction",
        "result_value",
        "median_value",
    ) == [
        ("high", 110, 1.1),
        ("low", 0.011, 1.1),
    ]


def test_flags_only_limits_strictly_above_action_level(spark, lab):
    sample = lab.sample()
    for cas_rn in "ABC":
        lab.level(cas_rn, "2")
    for cas_rn, text in (
        ("A", "<2"),
        ("B", "<5"),
        ("B", "<1"),
        ("C", "<3"),
        ("C", "<3"),
    ):
        lab.reading(sample, cas_rn, text)
    assert to_sorted_rows(completeness.limits_above_level(spark, lab.write())) == [
        (1, 1, "MW-1", 3, "B|C", 2.5, 1, True)
    ]


def test_unreportable_result_counts_as_missing_group_member(spark, lab):
    sample = lab.sample()
    lab.analyte("c ")
    lab.reading(sample, "A", "<1")
    lab.result(sample, "B", "1", reportable_result="No")
    assert to_sorted_rows(completeness.missing_group_members(spark, lab.write())) == [
        (1, "M1", "T", 1, "Q1", 3, 1, "B|C")
    ]


def test_validation_backlog_counts_calendar_days_to_latest_load(spark, lab):
    lab.level("A", "5")
    pending_sample = lab.sample()
    lab.result(
        pending_sample, "A", "9", validated_yn=None, loaded_at=datetime(2017, 4, 1, 23)
    )
    lab.result(
        pending_sample, "B", "1", validated_yn="N", loaded_at=datetime(2017, 4, 2)
    )
    lab.result(lab.sample(task="Q2"), "A", "9", loaded_at=datetime(2017, 4, 11, 1))
    assert to_sorted_rows(validation.validation_backlog(spark, lab.write())) == [
        (1, "Q1", 2, 2, 1, 1, 10, False),
        (1, "Q2", 1, 0, 0, 0, None, True),
    ]
