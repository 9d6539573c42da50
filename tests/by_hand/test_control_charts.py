from __future__ import annotations

import pytest
from pytest import approx

from sitelabels.plans.series.control_charts import release_control_charts
from tests.support.compare import to_sorted_rows


def test_signals_jump_and_drift_only_for_detects_above_limit(spark, lab):
    lab.series("A", "0", "<2", "2", "-1", "3", "1", "7", "4", "4", "<20", "7.1", "1")
    chart = release_control_charts(spark, lab.write(), baseline_days=3).toArrow()
    assert set(
        to_sorted_rows(chart, "baseline_mean", "baseline_sd", "control_limit")
    ) == {(2, 1, 7)}
    assert [
        row[1:]
        for row in to_sorted_rows(chart, "sample_day", "chart_value", "cusum", "signal")
    ] == [
        (1, 2, "none"),
        (7, 6, "none"),
        (4, 7, "none"),
        (4, 8, "drift"),
        (10, 15, "none"),
        (7.1, approx(19.1), "jump"),
        (1, approx(17.1), "drift"),
    ]


def test_baseline_requires_a_detect_and_nonzero_variance(spark, lab):
    lab.series("UNDETECTED", "<1", "<2", "9")
    lab.series("CONSTANT", "0.1", "<0.20", "9")
    lab.series("SHORT", "1", "2")
    lab.series("NEARLY", "9999999999.00000001", "9999999999.00000002", "9")
    chart_df = release_control_charts(spark, lab.write(), baseline_days=2)
    assert to_sorted_rows(chart_df, "cas_rn", "baseline_sd") == [
        ("NEARLY", approx(1e-8 / 2**0.5, abs=1e-20))
    ]


def test_rejects_single_day_baseline(spark, lab):
    with pytest.raises(ValueError, match="at least 2 days"):
        release_control_charts(spark, lab.write(), baseline_days=1)
