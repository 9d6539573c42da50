"""Maximum likelihood lognormal fits for left-censored data, where a non-detect gives only an upper limit."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.sources.workspace import materialize

# Values are binned at this width on a scale that grows logarithmically with their distance from the detects.
# This limits each group to a few thousand bins, regardless of its values.
_BIN_WIDTH = 1 / 64

_MAX_NEWTON_STEPS = 200
_STEP_TOLERANCE = 1e-11
# Newton's method converges quadratically, so the error remaining after a step this small is within rounding error.
_FINAL_STEP_THRESHOLD = 1e-7
_LIKELIHOOD_TERMS = (
    "log_likelihood",
    "by_shift",
    "by_scale",
    "shift_shift",
    "shift_scale",
    "scale_scale",
)
_TAIL_THRESHOLD = 3.0
_TAIL_TERMS = 60
_SQRT_TWO_PI = math.sqrt(2 * math.pi)


def fit_lognormal(
    df: DataFrame, keys: Sequence[str], min_distinct_detects: int
) -> DataFrame:
    """Fit `log_mean` and `log_sd` for each group of positive values, and return `value_count` and `detect_count` too.

    All groups use the same algorithm: an initial fit on a binned summary of bounded size, refined by Newton
    steps on all the group's values, which stay distributed across the cluster.
    """
    values = materialize(_standardise_log_values(df, keys, min_distinct_detects))
    group_cols = [*keys, "value_count", "detect_count", "centre", "spread"]
    pending = _fit_binned_estimates(values, group_cols)
    converged_dfs = []
    for _ in range(_MAX_NEWTON_STEPS):
        updated = materialize(
            _newton_step(
                join_group_summary(
                    values, pending.select(*keys, "shift", "scale"), keys
                ),
                group_cols,
            )
        )
        converged_dfs.append(updated.filter("is_last"))
        pending = updated.filter("NOT is_last")
        if pending.isEmpty():
            estimate_exprs = (
                "centre + spread * shift / scale AS log_mean",
                "spread / scale AS log_sd",
            )
            return reduce(DataFrame.union, converged_dfs).selectExpr(
                *keys, "value_count", "detect_count", *estimate_exprs
            )
    raise ArithmeticError(
        f"The lognormal fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _standardise_log_values(
    df: DataFrame, keys: Sequence[str], min_distinct_detects: int
) -> DataFrame:
    """Return each distinct value of the eligible groups as a `weight` and `z`, its log being `centre + spread * z`."""
    histogram = materialize(
        df.groupBy(*keys, "detected", "result_value").agg(F.count("*").alias("weight"))
    )
    grouped_detects = histogram.filter("detected").groupBy(*keys)
    detect_stats = grouped_detects.agg(
        F.min("result_value").alias("lowest"), F.count("*").alias("n")
    )
    eligible_groups = detect_stats.filter(
        F.col("n") >= max(min_distinct_detects, 2)
    ).drop("n")

    # Take logarithms relative to the lowest detect, using the exact difference, so that close values stay distinct.
    cast_template = (
        "CAST({} AS DECIMAL(37, 17))"
        if isinstance(df.schema["result_value"].dataType, DecimalType)
        else "{}"
    )
    relative_diff = f"double({cast_template.format('result_value')} - {cast_template.format('lowest')}) / double(lowest)"
    log_ratio = f"IF({relative_diff} > -0.5, log1p({relative_diff}), ln(double(result_value) / double(lowest)))"
    log_values = join_group_summary(histogram, eligible_groups, keys).withColumn(
        "log_ratio", F.expr(log_ratio)
    )
    group_stats = log_values.groupBy(*keys).agg(
        F.expr("sum(weight) AS value_count"),
        F.expr("sum(IF(detected, weight, 0)) AS detect_count"),
        F.expr("avg(IF(detected, log_ratio, NULL)) AS mean_ratio"),
        F.expr("stddev_pop(IF(detected, log_ratio, NULL)) AS detect_spread"),
        F.expr("stddev_pop(IF(detected OR log_ratio < 0, log_ratio, NULL)) AS spread"),
    )
    return join_group_summary(log_values, group_stats, keys).selectExpr(
        *keys,
        *("value_count", "detect_count", "ln(lowest) + mean_ratio AS centre", "spread"),
        *(
            "detected",
            "double(weight) AS weight",
            "(log_ratio - mean_ratio) / spread AS z",
        ),
        f"floor(sign(z) * asinh(abs(z) * spread / detect_spread) / {_BIN_WIDTH}) AS bin",
    )


def _fit_binned_estimates(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate each group's `shift` and `scale`, replacing each bin with two values of the same mean and variance."""
    bin_moments = values.groupBy(*group_cols, "detected", "bin").agg(
        F.expr("sum(weight) AS weight"),
        F.expr("sum(weight * z) / sum(weight) AS mean"),
        F.expr("sum(weight * z * z) / sum(weight) AS mean_square"),
        F.expr("max(z) - min(z) AS width"),
    )
    bins = bin_moments.withColumn(
        "sd", F.expr("least(sqrt(abs(mean_square - mean * mean)), width / 2)")
    )
    bin_points = bins.selectExpr(
        *group_cols,
        "detected",
        "weight / 2 AS weight",
        "explode(array(mean - sd, mean + sd)) AS z",
    )
    summaries = bin_points.groupBy(*group_cols).agg(
        F.expr("collect_list(struct(z, weight, detected)) AS observations")
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            observations = pa.RecordBatch.from_struct_array(
                batch["observations"].flatten()
            )
            likelihood = _CensoredLikelihood.of(
                observations, batch["observations"].value_parent_indices().to_numpy()
            )
            shift, scale = map(
                pa.array, _maximise_likelihood(likelihood.terms, len(batch)).T
            )
            yield batch.drop_columns(["observations"]).append_column(
                "shift", shift
            ).append_column("scale", scale)

    return summaries.mapInArrow(
        fit_batches,
        summaries.select(*group_cols)
        .schema.add("shift", "double")
        .add("scale", "double"),
    )


def _newton_step(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Update each group's `shift` and `scale` by one Newton step over all its values. `is_last` flags convergence."""

    def add_likelihood_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimates = np.column_stack([batch["shift"], batch["scale"]])
            terms = _CensoredLikelihood.of(batch, np.arange(len(batch))).terms(
                estimates
            )
            yield pa.record_batch(
                [*batch.columns, *terms.T],
                names=[*batch.schema.names, *_LIKELIHOOD_TERMS],
            )

    schema = StructType(
        [
            *values.schema,
            *(StructField(name, DoubleType()) for name in _LIKELIHOOD_TERMS),
        ]
    )
    terms = values.mapInArrow(add_likelihood_terms, schema)
    totals = terms.groupBy(*group_cols, "shift", "scale").agg(
        *(F.sum(name).alias(name) for name in _LIKELIHOOD_TERMS)
    )
    determinant = "(shift_shift * scale_scale - shift_scale * shift_scale)"
    shift_step = f"(scale_scale * by_shift - shift_scale * by_scale) / {determinant}"
    scale_step = f"(shift_shift * by_scale - shift_scale * by_shift) / {determinant}"
    has_converged = f"greatest(abs({shift_step}) / (1 + abs(shift)), abs({scale_step}) / scale) <= {_FINAL_STEP_THRESHOLD} AS is_last"
    return totals.selectExpr(
        *group_cols,
        f"shift + {shift_step} AS shift",
        f"scale + {scale_step} AS scale",
        has_converged,
    )


@dataclass(frozen=True)
class _CensoredLikelihood:
    """The censored likelihood of standardised observations. `row` maps each observation to a row of estimates.

    For a log value z, `scale * z - shift` is modelled as standard normal. In this parameterisation the
    log-likelihood is concave (Olsen, 1978), so Newton's method finds its unique maximum.
    """

    row: np.ndarray
    z: np.ndarray
    weight: np.ndarray
    detected: np.ndarray

    @classmethod
    def of(
        cls, observations: pa.RecordBatch, row_indices: np.ndarray
    ) -> _CensoredLikelihood:
        return cls(
            row_indices,
            *(
                observations[name].to_numpy(zero_copy_only=False)
                for name in ("z", "weight", "detected")
            ),
        )

    def terms(self, estimates: np.ndarray) -> np.ndarray:
        """Return each row's log-likelihood, its two first derivatives and its three negated second derivatives."""
        shift, scale = estimates[self.row].T
        u = scale * self.z - shift
        log_likelihood = np.log(scale) - u * u / 2
        slope = -u
        curvature = np.ones_like(u)
        censored = ~self.detected
        log_likelihood[censored], slope[censored], curvature[censored] = (
            _log_normal_cdf(u[censored])
        )

        terms = [
            log_likelihood,
            -slope,
            slope * self.z + self.detected / scale,
            curvature,
            -curvature * self.z,
            curvature * self.z**2 + self.detected / scale**2,
        ]
        return np.column_stack(
            [
                np.bincount(self.row, self.weight * term, len(estimates))
                for term in terms
            ]
        )


def _log_normal_cdf(u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log of the standard normal CDF, its first derivative and its negated second derivative.

    Uses a power series near the mean, and Laplace's continued fraction in the tails, where the series would suffer
    catastrophic cancellation.
    """
    u_central = np.clip(u, -_TAIL_THRESHOLD, _TAIL_THRESHOLD)
    u_tail = np.maximum(np.abs(u), _TAIL_THRESHOLD)
    series = np.ones_like(u)
    fraction = np.zeros_like(u)
    for k in range(_TAIL_TERMS, 0, -1):
        series = 1 + series * u_central * u_central / (2 * k + 1)
        fraction = k / (u_tail + fraction)

    log_tail = -u_tail * u_tail / 2 - np.log(_SQRT_TWO_PI * (u_tail + fraction))
    log_central = np.log(
        0.5 + u_central * series * np.exp(-u_central * u_central / 2) / _SQRT_TWO_PI
    )
    in_lower_tail = u < -_TAIL_THRESHOLD
    log_central_or_upper = np.where(
        u > _TAIL_THRESHOLD, np.log1p(-np.exp(log_tail)), log_central
    )
    slope = np.where(
        in_lower_tail,
        u_tail + fraction,
        np.exp(-u * u / 2 - log_central_or_upper) / _SQRT_TWO_PI,
    )
    return (
        np.where(in_lower_tail, log_tail, log_central_or_upper),
        slope,
        slope * np.where(in_lower_tail, fraction, slope + u),
    )


def _maximise_likelihood(
    compute_terms: Callable[[np.ndarray], np.ndarray], group_count: int
) -> np.ndarray:
    """Run Newton's method vectorised over all groups, halving any step that lowers a group's likelihood."""
    estimates = np.tile([0.0, 1.0], (group_count, 1))
    terms = compute_terms(estimates)
    damping = np.ones(group_count)
    for _ in range(_MAX_NEWTON_STEPS):
        information = terms[:, [3, 4, 4, 5]].reshape(-1, 2, 2)
        step = np.linalg.solve(information, terms[:, 1:3, None])[:, :, 0]
        # The scale must stay positive, so it may at most halve in one step.
        step *= (damping / np.maximum(1, -2 * step[:, 1] / estimates[:, 1]))[:, None]
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(estimates))):
            return estimates + step
        trial_terms = compute_terms(estimates + step)
        accepted = trial_terms[:, 0] >= terms[:, 0] - 1e-12 * (1 + np.abs(terms[:, 0]))
        estimates = np.where(accepted[:, None], estimates + step, estimates)
        terms = np.where(accepted[:, None], trial_terms, terms)
        damping = np.where(accepted, 1, damping / 2)
    raise ArithmeticError(
        f"The lognormal fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )
