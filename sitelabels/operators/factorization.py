"""Non-negative matrix factorisation of a `shares` column by alternating least squares.

Rows are approximated as non-negative mixtures of a few *profiles*. With the profiles fixed, each row's mixture
weights are solved on the executors. Each pass collects only two small matrices, which the driver uses to update
the profiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sitelabels.operators.clustering import to_share_matrix

# Profiles are added until at most this fraction of the total sum of squares is unexplained.
MAX_UNEXPLAINED_SHARE = 0.05

# The fit has converged once a pass lowers the squared error by less than this fraction of the total sum of squares.
CONVERGENCE_TOLERANCE = 1e-4

_COORDINATE_DESCENT_SWEEPS = 40


def fit_profiles(rows: DataFrame, profile_count: int | None = None) -> np.ndarray:
    """Return a matrix with one profile per row, each summing to 1, in descending order of contribution.

    `rows` should be materialised. If `profile_count` is omitted, use the fewest profiles that leave at most
    `MAX_UNEXPLAINED_SHARE` unexplained over all rows. The search starts at the rank needed without the
    non-negativity constraint and goes up to one profile per analyte.
    """
    moments = _sum_over_batches(rows, lambda vectors: vectors.T @ vectors)
    if moments.size == 0:
        return moments
    moments = moments.reshape(math.isqrt(moments.size), -1)
    if profile_count:
        return _refine_profiles(
            rows, _init_profiles_from_anchors(moments, profile_count), moments.trace()
        )[0]

    max_error = MAX_UNEXPLAINED_SHARE * moments.trace()
    min_rank = np.count_nonzero(np.linalg.eigvalsh(moments).cumsum() > max_error)
    for rank in range(min_rank, len(moments) + 1):
        profiles, error = _refine_profiles(
            rows, _init_profiles_from_anchors(moments, rank), moments.trace()
        )
        if error <= max_error:
            return profiles
    raise ArithmeticError(
        f"No number of profiles left at most {MAX_UNEXPLAINED_SHARE:.0%} unexplained"
    )


def unmix(rows: DataFrame, profiles: np.ndarray) -> DataFrame:
    """Replace `shares` with `mixture`, the weight of each profile, and `misfit`, the relative residual norm."""

    def unmix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_share_matrix(batch)
            weights = _solve_mixture_weights(vectors, profiles)
            misfit = np.linalg.norm(
                vectors - weights @ profiles, axis=1
            ) / np.linalg.norm(vectors, axis=1)
            offsets = np.arange(len(batch) + 1) * len(profiles)
            output_batch = batch.append_column(
                "mixture", pa.ListArray.from_arrays(offsets, weights.ravel())
            )
            yield output_batch.append_column("misfit", pa.array(misfit)).drop_columns(
                ["shares"]
            )

    schema = (
        rows.drop("shares")
        .schema.add("mixture", ArrayType(DoubleType()))
        .add("misfit", DoubleType())
    )
    return rows.mapInArrow(unmix_batches, schema)


def _init_profiles_from_anchors(moments: np.ndarray, profile_count: int) -> np.ndarray:
    """Initialise the profiles from the second-moment matrix alone (based on Arora et al., 2013).

    Anchor analytes are selected greedily, one per source, favouring large analytes that are poorly explained by
    the anchors chosen so far. All analytes are then regressed on the anchors.
    """
    # Round so that the floating-point summation order across tasks cannot decide a tie.
    moments = (moments / moments.trace()).round(12)
    residual, anchors = moments, []
    for _ in range(min(profile_count, len(moments))):
        pivots = np.maximum(residual.diagonal(), 1e-12)
        scores = residual.diagonal() ** 2 / np.maximum(moments.diagonal(), 1e-12)
        scores[anchors] = -1
        anchor = int(scores.argmax())
        anchors.append(anchor)
        residual = (
            residual - np.outer(residual[anchor], residual[anchor]) / pivots[anchor]
        )
    return _update_profiles(
        np.eye(len(moments))[anchors],
        moments[np.ix_(anchors, anchors)],
        moments[anchors],
    )


def _refine_profiles(
    rows: DataFrame, profiles: np.ndarray, total_sum_squares: float
) -> tuple[np.ndarray, float]:
    """Iterate over all rows until convergence, and return the profiles and an upper bound on their squared error."""

    def compute_normal_equations(vectors: np.ndarray) -> np.ndarray:
        weights = _solve_mixture_weights(vectors, profiles)
        return weights.T @ np.hstack([weights, vectors])

    error, improvement = np.inf, np.inf
    while improvement > CONVERGENCE_TOLERANCE * total_sum_squares:
        gram, cross = np.hsplit(
            _sum_over_batches(rows, compute_normal_equations).reshape(
                len(profiles), -1
            ),
            [len(profiles)],
        )
        new_error = (
            total_sum_squares
            - 2 * (cross * profiles).sum()
            + (gram * (profiles @ profiles.T)).sum()
        )
        error, improvement = new_error, error - new_error
        # Round so that the floating-point summation order across tasks does not affect the result.
        profiles = _update_profiles(profiles, gram, cross).round(9)
    return profiles[np.argsort(-cross.sum(axis=1), kind="stable")], error


def _sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to every batch in one pass and return the flattened sum of the small arrays it produces."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch_fn(to_share_matrix(batch)).ravel()
            yield pa.record_batch({"position": np.arange(len(sums)), "amount": sums})

    partials_df = rows.select("shares").mapInArrow(
        compute_partial_sums, "position long, amount double"
    )
    return np.array(
        [
            amount
            for _, amount in sorted(
                partials_df.groupBy("position").agg(F.sum("amount")).collect()
            )
        ]
    )


def _solve_mixture_weights(vectors: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    gram = profiles @ profiles.T
    cross = profiles @ vectors.T
    return _solve_nnls(gram, cross, np.maximum(np.linalg.pinv(gram) @ cross, 0)).T


def _update_profiles(
    profiles: np.ndarray, gram: np.ndarray, cross: np.ndarray
) -> np.ndarray:
    updated = _solve_nnls(gram, cross, profiles.copy())
    totals = updated.sum(axis=1, keepdims=True)
    return np.divide(updated, totals, out=profiles.copy(), where=totals > 0)


def _solve_nnls(gram: np.ndarray, cross: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Solve the normal equations `gram @ x = cross` for x >= 0 by coordinate descent, updating `x` in place."""
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for k in np.flatnonzero(gram.diagonal() > 0):
            x[k] = np.maximum(x[k] + (cross[k] - gram[k] @ x) / gram[k, k], 0)
    return x
