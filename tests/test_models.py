"""Tests for the ML models using holdout dates, synthetic data with known structure and model invariants."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelabels import LabTables
from sitelabels.operators.logistic import fit_logistic_from_counts
from sitelabels.plans.core.duckdb_sql import (
    DAILY_ROWS_SQL,
    SERIES_KEYS_SQL,
    screened_rows_sql,
)
from sitelabels.plans.models.forecast import exceedance_forecast
from sitelabels.plans.models.mixtures import fingerprint_clusters, source_apportionment
from tests.support.compare import (
    assert_same_rows,
    read_and_verify_table,
    to_sorted_rows,
    run_sql,
)

TRAINING_EXAMPLES_SQL = f"""
SELECT {SERIES_KEYS_SQL}, sample_day, lag(exceeds) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY sample_day) AS previous_exceeds, exceeds
FROM ({DAILY_ROWS_SQL}) WHERE action_level IS NOT NULL QUALIFY previous_exceeds IS NOT NULL
"""

ANALYTE_SHARES_SQL = f"""
SELECT sample_id, cas_rn, amount / sum(amount) OVER (PARTITION BY sample_id) AS share
FROM (
    SELECT sample_id, cas_rn, max(result_value)::DOUBLE AS amount FROM ({screened_rows_sql("VOLATILES")})
    WHERE detected AND result_value > 0 AND result_unit = 'ug/l' GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY sample_id) >= 3
"""


def test_forecast_beats_both_naive_baselines_on_holdout(spark, medium_data):
    predictions = exceedance_forecast(spark, medium_data).toArrow()
    holdout_set = run_sql(
        f"FROM ({TRAINING_EXAMPLES_SQL}) WHERE sample_day >= '2022-01-01'", medium_data
    )
    assert_same_rows(predictions.drop_columns("probability"), holdout_set)

    train_set = run_sql(
        f"FROM ({TRAINING_EXAMPLES_SQL}) WHERE sample_day < '2022-01-01'", medium_data
    )
    y_true = predictions["exceeds"].to_numpy().astype(float)
    y_prob = predictions["probability"].to_numpy()
    assert ((y_prob >= 0) & (y_prob <= 1)).all()
    for baseline in (
        predictions["previous_exceeds"].to_numpy(),
        train_set["exceeds"].to_numpy().mean(),
    ):
        assert np.mean((y_prob - y_true) ** 2) < 0.85 * np.mean(
            (baseline - y_true) ** 2
        )


def test_forecast_does_not_leak_same_day_or_future_data(spark, lab):
    lab.level("A", "5")
    for year, text in enumerate(["9", "8", "1", "7", "2", "6", "3"], 2017):
        last_result = lab.result(lab.sample(date=f"{year}-06-01"), "A", text)
    tables = LabTables(spark, lab.write())
    spiked_text = F.when(
        F.col("result_id") == last_result["result_id"], "900"
    ).otherwise(F.col("result_text"))
    spiked_tables = tables.substitute(
        results=tables.raw("results").withColumn("result_text", spiked_text)
    )

    forecasts = to_sorted_rows(
        exceedance_forecast(spark, tables), "sample_day", "probability"
    )
    assert [day for day, _ in forecasts] == [date(2022, 6, 1), date(2023, 6, 1)]
    assert (
        to_sorted_rows(
            exceedance_forecast(spark, spiked_tables), "sample_day", "probability"
        )
        == forecasts
    )


def test_logistic_fit_recovers_extreme_probabilities_from_large_counts():
    rng = np.random.default_rng(0)
    for _ in range(200):
        features = np.column_stack([np.ones(100), rng.integers(-8, 9, (100, 3))])
        totals = np.ceil(10 ** rng.uniform(0, 11, 100))
        true_probs = (
            1 + np.tanh(features @ rng.normal(size=4) * rng.choice([0.1, 20]))
        ) / 2
        fitted_probs = (
            1
            + np.tanh(
                features
                @ fit_logistic_from_counts(features, totals, totals * true_probs)
                / 2
            )
        ) / 2
        assert np.average(np.abs(fitted_probs - true_probs), weights=totals) < 1e-4


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_data, output_dir
):
    assignments = fingerprint_clusters(
        spark, medium_data, output_dir=output_dir
    ).toArrow()
    samples = assignments.to_pandas().set_index("sample_id").sort_index()
    shares = run_sql(ANALYTE_SHARES_SQL, medium_data).to_pandas()
    shares = shares.pivot(index="sample_id", columns="cas_rn", values="share").fillna(0)
    assert list(samples.index) == list(shares.index)
    assert list(samples.top_cas_rn) == list(shares.idxmax(axis=1))
    assert list(samples.analyte_count) == list((shares > 0).sum(axis=1))

    cluster_sizes = samples.cluster_no.value_counts().sort_index()
    assert list(cluster_sizes.index) == [1, 2, 3, 4, 5]
    assert cluster_sizes.is_monotonic_decreasing
    centroids = shares.groupby(samples.cluster_no).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(samples)), samples.cluster_no - 1]
    assert list(samples.centre_distance) == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()

    stored_centroids = read_and_verify_table(
        spark, f"{output_dir}/cluster_fingerprints"
    ).toPandas()
    stored_centroids = stored_centroids.pivot(
        index="cluster_no", columns="cas_rn", values="share"
    )
    assert stored_centroids[centroids.columns].to_numpy() == pytest.approx(
        centroids.to_numpy()
    )

    tables = LabTables(spark, medium_data)
    repartitioned_tables = tables.substitute(
        results=tables.raw("results").repartition(7)
    )
    assert to_sorted_rows(
        fingerprint_clusters(spark, repartitioned_tables, output_dir=output_dir)
    ) == to_sorted_rows(assignments)
    assert (
        read_and_verify_table(spark, f"{output_dir}/cluster_fingerprints").count()
        == stored_centroids.size
    )


def test_proportional_samples_share_a_cluster(spark, lab):
    for amounts in (
        ("1", "2", "3"),
        ("0.1", "0.2", "0.3"),
        ("0.7", "1.4", "2.1"),
        ("5", "5", "1"),
        ("9", "9"),
    ):
        sample = lab.sample()
        for cas_rn, text in zip("ABC", amounts, strict=False):
            lab.result(sample, cas_rn, text)
    clusters_df = fingerprint_clusters(spark, lab.write())
    assert to_sorted_rows(clusters_df, "cluster_no", "top_cas_rn") == [
        (1, "C"),
        (1, "C"),
        (1, "C"),
        (2, "A"),
    ]


def test_apportionment_recovers_synthetic_sources_and_source_count(
    spark, lab, output_dir
):
    profiles = np.array([[0.6, 0.3, 0.1, 0, 0], [0, 0, 0.2, 0.3, 0.5]])
    rng = np.random.default_rng(1)
    first_source_shares = np.clip(rng.uniform(-0.2, 1.6, 150), 0, 1)
    for share in first_source_shares:
        sample = lab.sample()
        for cas_rn, amount in zip(
            "ABCDE", [share, 1 - share] @ profiles * rng.uniform(10, 1000), strict=True
        ):
            lab.result(sample, cas_rn, f"{amount:.6f}")

    sources = source_apportionment(spark, lab.write(), output_dir=output_dir).toPandas()
    shares = sources.pivot(
        index="sample_id", columns="source_no", values="source_share"
    )
    assert list(shares[1]) == pytest.approx(first_source_shares, abs=0.02)
    assert list(shares.sum(axis=1)) == pytest.approx([1] * len(shares))
    assert set(zip(sources.source_no, sources.marker_cas_rn, strict=True)) == {
        (1, "A"),
        (2, "E"),
    }
    assert sources.misfit.max() < 0.02
    stored_profiles = to_sorted_rows(
        read_and_verify_table(spark, f"{output_dir}/source_profiles")
    )
    assert [share for *_, share in stored_profiles] == pytest.approx(
        profiles.ravel(), abs=0.02
    )


def test_apportionment_selects_fewest_sources_explaining_95_percent_of_sum_of_squares(
    spark, many_tasks, medium_data
):
    squared_norms = dict(
        to_sorted_rows(
            run_sql(
                f"SELECT sample_id, sum(share * share) FROM ({ANALYTE_SHARES_SQL}) GROUP BY ALL",
                medium_data,
            )
        )
    )

    def compute_unexplained_fraction(sources) -> float:
        misfits = dict(to_sorted_rows(sources, "sample_id", "misfit"))
        return sum(
            misfits[sample_id] ** 2 * squared_norm
            for sample_id, squared_norm in squared_norms.items()
        ) / sum(squared_norms.values())

    selected_sources = source_apportionment(spark, medium_data).toArrow()
    fewer_sources = source_apportionment(
        spark,
        medium_data,
        source_count=max(selected_sources["source_no"].to_pylist()) - 1,
    )
    assert (
        compute_unexplained_fraction(selected_sources)
        <= 0.05
        < compute_unexplained_fraction(fewer_sources)
    )
