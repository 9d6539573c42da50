from __future__ import annotations

import math
from datetime import date

from pytest import approx

from sitelabels.plans.core.results import daily_values
from sitelabels.plans.series import timelines, trends
from sitelabels.plans.statistics import correlations, distributions
from tests.support.compare import to_sorted_rows


def january_date(day: int) -> date:
    return date(2020, 1, day)


def test_daily_value_is_highest_detect_or_else_lowest_limit(spark, lab):
    lab.level("A", "3")
    morning = lab.sample(date="2020-01-01T08:00")
    evening = lab.sample(date="2020-01-01T23:59", kind="FD", task="Q2")
    lab.reading(morning, "A", "<50")
    first_tied_detect = lab.result(evening, "A", "0.003", unit="mg/l", fraction="N")
    lab.reading(morning, "A", "3.0")
    lab.reading(morning, "B", "<2")
    lowest_limit = lab.reading(morning, "B", "<1")
    lab.reading(morning, "B", "n/a")
    lab.reading(lab.sample(date=None), "B", "7")
    assert to_sorted_rows(daily_values(spark, lab.write())) == [
        (
            1,
            "MW-1",
            "A",
            "T",
            january_date(1),
            first_tied_detect["result_id"],
            "Q2",
            3,
            3,
            True,
            True,
            3,
        ),
        (
            1,
            "MW-1",
            "B",
            "T",
            january_date(1),
            lowest_limit["result_id"],
            "Q1",
            1,
            None,
            False,
            False,
            2,
        ),
    ]


def test_monitoring_gap_requires_more_than_365_days(spark, lab):
    lab.level("A", "5")
    for day, text in (("2021-01-01", "1"), ("2022-01-01", "9"), ("2023-01-02", "1")):
        lab.reading(lab.sample(date=day), "A", text)
    lab.reading(lab.sample(location="OLD", date="2021-01-02"), "A", "1")
    assert to_sorted_rows(timelines.monitoring_gaps(spark, lab.write())) == [
        (1, "MW-1", date(2022, 1, 1), date(2023, 1, 2), 366, True),
        (1, "OLD", date(2021, 1, 2), None, 730, False),
    ]


def test_annual_average_window_includes_364_preceding_days(spark, lab):
    lab.level("A", "0.4")
    for day, text in (
        ("2021-01-01", "0.7"),
        ("2021-12-31", "<0.2"),
        ("2022-01-01", "<3"),
    ):
        lab.reading(lab.sample(date=day), "A", text)
    averages_df = timelines.running_annual_average(spark, lab.write())
    assert to_sorted_rows(
        averages_df, "sample_day", "window_count", "annual_average", "average_exceeds"
    ) == [
        (date(2021, 1, 1), 1, approx(0.7), True),
        (date(2021, 12, 31), 2, approx(0.4), True),
        (date(2022, 1, 1), 2, approx(0.8), False),
    ]


def test_change_flags_and_exceedance_episodes_for_single_series(spark, lab):
    lab.level("A", "5")
    lab.series("A", "<1", "5", "7", "<9", "2", "7")
    source = lab.write()
    flags = ("first_detection", "new_maximum", "became_exceeding", "stopped_exceeding")
    assert to_sorted_rows(
        timelines.changes_since_last_visit(spark, source),
        "sample_day",
        "previous_value",
        *flags,
    ) == [
        (january_date(2), 1, True, False, True, False),
        (january_date(3), 5, False, True, False, False),
        (january_date(4), 7, False, False, False, True),
        (january_date(6), 2, False, False, True, False),
    ]
    assert [
        row[4:] for row in to_sorted_rows(timelines.exceedance_episodes(spark, source))
    ] == [
        (january_date(2), january_date(3), 2, 7, january_date(4), 2),
        (january_date(6), january_date(6), 1, 7, None, 0),
    ]


def test_attenuation_rate_for_one_day_half_life(spark, lab):
    lab.level("A", "1")
    lab.series("A", "64", "32", "16", "8", "<1")
    lab.series("B", "3", "3", "3", "3")
    (row,) = to_sorted_rows(trends.attenuation_rates(spark, lab.write()))
    assert row[4:] == approx((4, 365.25 * math.log(2), 8, 1 / 365.25, 3 / 365.25))


def test_censored_mean_redistributes_non_detect_weight_to_lower_detects(spark, lab):
    lab.series("A", "1", "2", "<3", "6")
    lab.series("B", "<1")
    assert to_sorted_rows(distributions.censored_means(spark, lab.write())) == [
        (1, "A", "T", 4, 3, approx(2.625), 2.625)
    ]


def test_background_thresholds_trim_outliers_iteratively(spark, lab):
    lab.series("A", *["2"] * 8, "20", "2000000")
    lab.series("B", *["2"] * 7)
    thresholds_df = distributions.background_thresholds(spark, lab.write())
    assert to_sorted_rows(thresholds_df) == [
        (1, "A", "T", 10, 8, 2, approx(2), approx(2))
    ]


def test_correlations_require_five_common_visits(spark, lab):
    lab.series("A", "1", "2", "4", "8", "16", "3")
    lab.series("B", "16", "8", "4", "2", "1")
    lab.series("C", "<1", "5", "5", "5", "5", "5")
    assert to_sorted_rows(correlations.analyte_correlations(spark, lab.write())) == [
        (1, "A", "B", 5, 6, approx(5 / 6), approx(-1)),
        (1, "A", "C", 5, 6, approx(5 / 6), None),
    ]
