"""Test text statistics against a reference implementation and the boosted-tree model on held-out rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitelabels.llm import queries
from sitelabels.llm.boosting import fit_forest
from sitelabels.llm.documents import read_documents, read_labels
from sitelabels.llm.quality import filter_by_quality, score_quality, train_quality_model
from sitelabels.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(statistics: tuple) -> bool:
    return statistics[0] < 20 or 100 * statistics[4] > 30 * statistics[0]


def label_table(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def passive_model(spark):
    return train_quality_model(create_documents_df(spark, []), label_table(spark, []))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a a ", "é#\n", "\n", "\x0b", "\xa0", "<😀 "])
        ),
        min_size=1,
    )
)
def test_statistics_match_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = compute_text_statistics(pa.array(texts))
    assert list(zip(*(actual[name] for name in BASE_METRICS))) == list(
        map(plain_statistics, texts)
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark, passive_model):
    documents = [
        *make_edge_case_documents(),
        (9, generate_text(random.Random(1), 200_000)),
        (10, "spam " * 100_000),
    ]
    docs_df = create_documents_df(spark, documents, ["kept", "n_words", "good"])
    expected_statistics = [plain_statistics(text) for _, text in documents]
    scored_rows = (
        score_quality(docs_df, passive_model)
        .select(*BASE_METRICS, "base_failed", "kept", "good")
        .collect()
    )
    assert scored_rows == [
        (*row, fails_base_rules(row), not fails_base_rules(row), "mine")
        for row in expected_statistics
    ]
    expected_rows = [
        row
        for row, statistics in zip(docs_df.collect(), expected_statistics)
        if not fails_base_rules(statistics)
    ]
    assert filter_by_quality(docs_df, passive_model).collect() == expected_rows


def test_base_rules_at_threshold_boundaries(spark, passive_model):
    def make_text(n_unique: int, n_repeated: int = 0) -> str:
        return " ".join([f"w{n}" for n in range(n_unique)] + ["again"] * n_repeated)

    docs_df = create_documents_df(
        spark,
        enumerate([make_text(19), make_text(20), make_text(70, 30), make_text(69, 31)]),
    )
    assert [
        row.base_failed for row in score_quality(docs_df, passive_model).collect()
    ] == [True, False, False, True]


def test_handles_empty_input(spark, passive_model):
    assert score_quality(create_documents_df(spark, []), passive_model).collect() == []


def test_model_is_unaffected_by_null_or_duplicate_labels_and_partitioning(spark):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_text(rng, 50).replace(" ", " " if n % 3 else "### "))
            for n in range(60)
        ]
        + [(None, "x")],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    dirty_labels = labels + [(None, 0), (1, None), (3, 1), (4, 1)]
    baseline_model = train_quality_model(
        docs_df, label_table(spark, labels), max_rows=40
    )
    retrained_model = train_quality_model(
        docs_df.repartition(5), label_table(spark, dirty_labels[::-1]), max_rows=40
    )
    assert np.array_equal(baseline_model.value, retrained_model.value)
    assert {
        row.doc_id for row in filter_by_quality(docs_df, baseline_model).collect()
    } == {n for n in range(60) if n % 3}


def test_predictions_match_held_out_labels(spark, medium_data):
    docs_df = read_documents(spark, medium_data)
    labels_df = read_labels(spark, medium_data)
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        score_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("n_words >= 20")
    )
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


def test_query_scores_every_document(spark, small_data):
    expected = {
        (row.doc_id, *plain_statistics(row.text))
        for row in read_documents(spark, small_data).collect()
    }
    scored_rows = queries.quality_verdicts(spark, small_data).collect()
    assert {row[:6] for row in scored_rows} == expected
    assert any(not row.kept and not row.base_failed for row in scored_rows)


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(3)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(9 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(float)

    def compute_probability_deltas(
        feature_index: int, constraints: list[int]
    ) -> np.ndarray:
        grid = np.repeat(rng.random((50, 3)), 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(
            fit_forest(features, labels, constraints).probability(grid).reshape(50, 100)
        )

    assert compute_probability_deltas(0, [0, 0, 0]).min() < -0.01
    assert compute_probability_deltas(0, [1, -1, 0]).min() >= -1e-12
    assert compute_probability_deltas(1, [1, -1, 0]).max() <= 1e-12
