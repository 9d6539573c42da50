"""Quality filtering: two heuristic rules, then a gradient-boosted tree classifier over per-document statistics."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.arrays import apply_arrow_kernel
from sitelabels.llm.boosting import BoostingSettings, Forest, fit_forest
from sitelabels.llm.documents import text_or_empty
from sitelabels.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SLICE_BYTES = 256 << 10
_STATISTICS_FIELDS = ", ".join(f"{name} long" for name in STATISTICS)


class Feature(NamedTuple):
    """A model feature: the statistic `amount`, optionally divided by the statistic `per`.

    `direction` is the monotonic constraint on the score: -1 for non-increasing, 1 for non-decreasing, 0 for none.
    """

    amount: str
    per: str | None
    direction: int


FEATURES = (
    Feature("n_symbols", "word_chars", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_doubled_words", "n_words", -1),
    Feature("n_exclamations", "n_words", -1),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_distinct_words", "n_words", 1),
    Feature("n_digits", "word_chars", 0),
    Feature("n_pauses", "n_words", 0),
    Feature("word_chars", "n_words", 0),
    Feature("n_words", "n_lines", 0),
    Feature("n_words", None, 0),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train the quality classifier on a sample of the labeled documents.

    Labels with a null id, a null `quality` or no matching document are ignored. If an id has several labels, the
    lowest is used. With no usable labels, the model accepts every document.

    Args:
        labels: `doc_id` and `quality`, which is 1 for a document to keep and 0 for one to reject.
        max_rows: Maximum number of training rows, which also caps the rows broadcast or collected to the driver.
            Rows are sampled by a hash of their id, so the model does not depend on how the tables are partitioned.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) > 0 AS good"
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    statistics = apply_arrow_kernel(
        text_or_empty(),
        lambda: _compute_statistics_struct,
        _STATISTICS_FIELDS,
        SLICE_BYTES,
    )
    stats_df = labeled_docs.select(
        F.xxhash64("doc_id").alias("draw"), "good", statistics.alias("statistics")
    )
    sample = (
        stats_df.orderBy("draw", "statistics")
        .limit(max_rows)
        .select("good", "statistics.*")
        .toArrow()
    )
    features = build_feature_matrix(
        {name: sample[name].to_numpy() for name in STATISTICS}
    )
    targets = sample["good"].to_numpy().astype(float)
    return fit_forest(
        features, targets, [feature.direction for feature in FEATURES], settings
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add a column for each of the `STATISTICS`, plus `quality_score` (0 to 1), `base_failed` and `kept`.

    A text fails the base rules if it has too few words (including null and empty texts) or too high a share of
    repeated words. `kept` is true if it passes the base rules and scores at least `min_score`. Each row is scored
    independently on its full text, so null ids, duplicate ids and duplicate rows need no special handling, and
    empty input gives empty output. Existing columns with these names are overwritten; all others are preserved.
    """
    metrics = _assess_text(model)
    new_columns = {name: metrics[name] for name in (*STATISTICS, "quality_score")}
    new_columns |= {
        "base_failed": _fails_base_rules(metrics),
        "kept": _passes_quality_filter(metrics, min_score),
    }
    return docs.withColumns(new_columns)


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` would mark as `kept`, with their columns unchanged."""
    return docs.filter(_passes_quality_filter(_assess_text(model), min_score))


def build_feature_matrix(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_quality_filter(metrics: Column, min_score: float) -> Column:
    return ~_fails_base_rules(metrics) & (metrics["quality_score"] >= min_score)


def _assess_text(model: Forest) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        score = model.probability(build_feature_matrix(statistics))
        return pa.record_batch(statistics | {"quality_score": score}).to_struct_array()

    return apply_arrow_kernel(
        text_or_empty(),
        lambda: score_batch,
        f"{_STATISTICS_FIELDS}, quality_score double",
        SLICE_BYTES,
    )


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    return pa.record_batch(compute_text_statistics(texts)).to_struct_array()
