"""Test iterative and approximate statistics against brute-force reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitelabels import LabTables
from sitelabels.operators.kaplan_meier import compute_kaplan_meier_means
from sitelabels.operators.lognormal import fit_lognormal
from sitelabels.operators.trimming import trim_high_outliers
from sitelabels.plans.audits.units import find_shortest_conversion_paths
from sitelabels.plans.core.duckdb_sql import DAILY_ROWS_SQL, SCREENED_ROWS_SQL, code
from sitelabels.plans.quality.validation import validation_sample
from sitelabels.plans.series.trends import concentration_trends
from sitelabels.plans.statistics.distributions import censored_lognormal_fit
from sitelabels.plans.summaries.portfolio import (
    approx_class_breaks,
    approx_detected_locations,
)
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql

OBSERVATIONS_SCHEMA = "site string, result_value double, detected boolean"


def test_kaplan_meier_matches_hand_computed_means(spark, many_tasks):
    rows = [("mixed", value, True) for value in (2.0, 4.0)] + [
        ("mixed", limit, False) for limit in (1.0, 3.0, 9.0)
    ]
    rows += [
        ("plain", 1.0, True),
        ("plain", 1.0, True),
        ("plain", 4.0, True),
        ("unseen", 1.0, False),
    ]
    means_df = compute_kaplan_meier_means(
        spark.createDataFrame(rows, OBSERVATIONS_SCHEMA), ["site"]
    )
    assert to_sorted_rows(means_df) == [
        ("mixed", 5, 2, 2.5, 2.5),
        ("plain", 3, 3, pytest.approx(2.0), 2.0),
    ]


def reference_trim_outliers(values):
    log_values, num_trims = [math.log(value) for value in values], 0
    while True:
        cutoff = statistics.mean(log_values) + 2 * statistics.stdev(log_values)
        inliers = [log_value for log_value in log_values if log_value <= cutoff + 1e-9]
        if len(inliers) == len(log_values):
            return (
                len(values),
                len(log_values),
                num_trims,
                pytest.approx(cutoff, rel=1e-10),
            )
        log_values, num_trims = inliers, num_trims + 1


@pytest.mark.parametrize("values_per_pass", [1000, 12])
def test_outlier_trimming_matches_reference(spark, many_tasks, values_per_pass):
    rng = random.Random(1)
    groups = {
        "equal": [0.1] * 9,
        "heavy": [round(math.exp(rng.paretovariate(3)), 2) for _ in range(120)],
        "nearly equal": [1000.0] * 20 + [1000.0001, 5e6],
    }
    rows = [
        (site, value, True) for site, values in groups.items() for value in values
    ] + [("few", 1.0, True)]
    trimmed_df = trim_high_outliers(
        spark.createDataFrame(rows, OBSERVATIONS_SCHEMA), ["site"], 8, values_per_pass
    )
    expected = [
        (site, *reference_trim_outliers(values)) for site, values in groups.items()
    ]
    assert expected[1][1] - expected[1][2] > 12
    assert (
        to_sorted_rows(
            trimmed_df, "site", "value_count", "kept_count", "trims", "cutoff"
        )
        == expected
    )


def assert_maximizes_likelihood(observations, mean, sd):
    def log_likelihood(mean, sd):
        z_scores = [
            ((math.log(value) - mean) / sd, detected)
            for value, detected in observations
        ]
        return math.fsum(
            (
                -math.log(sd) - z * z / 2
                if detected
                else math.log(math.erfc(-z / math.sqrt(2)))
            )
            for z, detected in z_scores
        )

    epsilon = sd * 1e-5
    for mean_step, sd_step in (
        (epsilon, 0),
        (-epsilon, 0),
        (0, epsilon),
        (0, -epsilon),
    ):
        assert log_likelihood(mean + mean_step, sd + sd_step) < log_likelihood(mean, sd)


def test_lognormal_fit_maximizes_likelihood(spark, medium_data):
    groups = run_sql(
        f"""SELECT facility_id, cas_rn, match_fraction, list(result_value::DOUBLE) AS amounts, list(detected) AS flags
            FROM ({DAILY_ROWS_SQL}) WHERE result_value > 0 GROUP BY ALL
            HAVING count(DISTINCT result_value) FILTER (detected) >= 5""",
        medium_data,
    )
    fits = sorted(censored_lognormal_fit(spark, medium_data).collect())
    for fit, (*key, values, flags) in zip(fits, to_sorted_rows(groups), strict=True):
        assert fit[:5] == (*key, len(flags), sum(flags))
        assert_maximizes_likelihood(
            list(zip(values, flags, strict=True)),
            math.log(fit.geometric_mean),
            fit.log_sd,
        )
        assert fit.upper_95 == pytest.approx(
            fit.geometric_mean * math.exp(1.645 * fit.log_sd)
        )


def test_lognormal_fit_handles_edge_cases_regardless_of_partitioning(
    spark, configure, monkeypatch
):
    rng = random.Random(1)
    close_values = [100 + step / 1000 for step in range(5)]
    groups = {
        "far limit": [(value, True) for value in close_values] * 100 + [(0.001, False)],
        "high limits": [(value, True) for value in close_values] + [(1e6, False)] * 50,
        "mostly unseen": [(float(value), True) for value in range(2, 7)]
        + [(1.0, False)] * 3000,
        "varied": [(rng.lognormvariate(1, 2), rng.random() < 0.6) for _ in range(200)],
    }
    df = spark.createDataFrame(
        [(site, *row) for site, rows in groups.items() for row in rows],
        OBSERVATIONS_SCHEMA,
    )
    single_task_fits = fit_lognormal(df, ["site"], 5).toArrow()
    assert len(single_task_fits) == len(groups)
    for site, mean, sd in to_sorted_rows(
        single_task_fits, "site", "log_mean", "log_sd"
    ):
        assert_maximizes_likelihood(groups[site], mean, sd)

    # Much coarser bins affect only the initial estimate for the exact iterations.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("sitelabels.operators.lognormal._BIN_WIDTH", 1)
    assert_same_rows(fit_lognormal(df, ["site"], 5), single_task_fits)


def test_lognormal_fit_distinguishes_values_beyond_double_precision(spark, lab):
    for year in range(1, 6):
        lab.result(
            lab.sample(date=f"202{year}-01-01"), "A", f"9999999999.0000000{year}"
        )
    (fit,) = censored_lognormal_fit(spark, lab.write()).collect()
    assert (fit.geometric_mean, fit.log_sd * 1e18) == pytest.approx(
        (9999999999, math.sqrt(2))
    )


def test_lognormal_fit_handles_detection_limit_in_extreme_tail(spark):
    num_detects = 20_000_000
    detects_df = spark.range(num_detects).selectExpr(
        "'site' AS site", "100 + id % 5 / 1e6 AS result_value", "true AS detected"
    )
    df = detects_df.unionByName(
        spark.createDataFrame([("site", 1e-6, False)], OBSERVATIONS_SCHEMA)
    )
    (fit,) = fit_lognormal(df, ["site"], 5).collect()
    # This far into the tail, a left-censored value is nearly equivalent to an observation at the limit.
    assert fit.log_sd == pytest.approx(math.log(1e8) / math.sqrt(num_detects), rel=1e-4)


def test_trend_distinguishes_values_beyond_double_precision(spark, lab):
    for year in range(1, 6):
        lab.result(
            lab.sample(date=f"202{year}-01-01"), "A", f"9999999999.0000000{year}"
        )
    assert to_sorted_rows(
        concentration_trends(spark, lab.write()), "s_statistic", "trend"
    ) == [(10, "increasing")]


def test_class_breaks_rank_error_is_within_half_a_percent(spark, medium_data):
    groups = run_sql(
        f"""SELECT cas_rn, match_fraction, list(result_value::VARCHAR::DOUBLE) AS amounts FROM ({SCREENED_ROWS_SQL})
            WHERE detected AND result_value IS NOT NULL AND result_unit = 'ug/l' GROUP BY ALL""",
        medium_data,
    )
    breaks = sorted(approx_class_breaks(spark, medium_data).collect())
    for row, (*key, values) in zip(breaks, to_sorted_rows(groups), strict=True):
        assert (*row[:4], row.max_value) == (
            *key,
            len(values),
            min(values),
            max(values),
        )
        for percentile in (25, 50, 75, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (percentile + 0.5) / 100 * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (percentile - 0.5) / 100 * len(values) - 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, medium_data):
    exact_counts = run_sql(
        f"""SELECT cas_rn, coalesce(year(sample_day)::VARCHAR, 'all') AS period, count(*) AS detects,
                   count(DISTINCT (facility_id, sys_loc_code)) AS places, count(DISTINCT sample_id) AS samples
            FROM ({SCREENED_ROWS_SQL}) WHERE detected AND sys_loc_code IS NOT NULL AND sample_day IS NOT NULL
            GROUP BY cas_rn, ROLLUP (year(sample_day))""",
        medium_data,
    )
    for actual, expected in zip(
        to_sorted_rows(approx_detected_locations(spark, medium_data)),
        to_sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_validation_sample_is_unbiased_deterministic_ten_percent_per_stratum(
    spark, many_tasks, medium_data
):
    strata = run_sql(
        f"""SELECT facility_id, {code("analytic_method")} AS method, list(test_id ORDER BY test_id) AS ids FROM tests
            SEMI JOIN (FROM results WHERE {code("validated_yn")} IS DISTINCT FROM 'Y') USING (facility_id, test_id)
            GROUP BY ALL""",
        medium_data,
    )
    sampled_rows = to_sorted_rows(validation_sample(spark, medium_data))
    assert Counter(row[:2] for row in sampled_rows) == {
        tuple(key): math.ceil(len(ids) / 10) for *key, ids in to_sorted_rows(strata)
    }
    relative_ranks = []
    for *key, ids in to_sorted_rows(strata):
        stratum_rows = [row for row in sampled_rows if list(row[:2]) == key]
        sorted_ids = sorted({row[3] for row in stratum_rows})
        assert [row[2:] for row in stratum_rows] == [
            (n, test_id, len(ids)) for n, test_id in enumerate(sorted_ids, 1)
        ]
        relative_ranks += [
            (ids.index(test_id) + 0.5) / len(ids) for test_id in sorted_ids
        ]
    assert statistics.mean(relative_ranks) == pytest.approx(0.5, abs=0.05)

    tables = LabTables(spark, medium_data)
    assert (
        to_sorted_rows(
            validation_sample(
                spark, tables.substitute(tests=tables.raw("tests").repartition(5))
            )
        )
        == sampled_rows
    )
    assert to_sorted_rows(validation_sample(spark, medium_data, seed=2)) != sampled_rows


@given(
    st.dictionaries(
        st.tuples(*[st.sampled_from("abcde")] * 2), st.integers(-3, 3), max_size=12
    )
)
def test_shortest_conversion_paths_match_exhaustive_search(factors):
    expected = {}
    for length in range(5):
        for units in permutations("bcde", length):
            path = (*units, "a")
            if all(edge in factors for edge in pairwise(path)):
                candidate = (
                    length,
                    Fraction(math.prod(factors[edge] for edge in pairwise(path))),
                )
                expected[path[0]] = min(candidate, expected.get(path[0], candidate))
    assert (
        find_shortest_conversion_paths(
            [(*edge, Decimal(factor)) for edge, factor in factors.items()], "a"
        )
        == expected
    )
