"""Deterministic k-means over a `shares` column, independent of row order and partitioning.

MLlib's k-means initialisation depends on partitioning, so reloading a table would change the cluster colours on the
map. Here each initial centre is sampled from all rows by hash, and each iteration sums exact integers. Multiple
restarts share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.sources.workspace import materialize

RESTARTS = 6

# A restart has converged once another iteration would reassign at most this fraction of the rows.
CONVERGENCE_TOLERANCE = 0.005

_UNITS_PER_SHARE = 10**12


@dataclass(frozen=True)
class Clusters:
    """K-means result. Rows are assigned to the nearest of `centres`; `means` and `sizes` describe the assigned rows."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return each cluster's rank by size, starting at 1 for the largest."""
        return np.argsort(np.argsort(-self.sizes, kind="stable")) + 1

    def explained(self) -> float:
        """Return the sum of squares explained by the cluster means. Higher values indicate tighter clusters."""
        return float(self.sizes @ (self.means**2).sum(axis=1))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `cluster_no` and `centre_distance`, the distance to the mean of that cluster."""
        assigned_df = df.withColumn("cluster", _nearest_cluster(self.centres))
        cluster_numbers = F.lit(self.numbers().tolist()).cast("array<int>")
        return assigned_df.withColumns(
            {
                "cluster_no": F.get(cluster_numbers, "cluster"),
                "centre_distance": F.sqrt(
                    F.get(_squared_distances(self.means), "cluster")
                ),
            }
        ).drop("cluster")


def to_share_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["shares"].flatten().to_numpy().reshape(len(batch), -1)


def fit_clusters(df: DataFrame, cluster_count: int) -> Clusters:
    """Fit `cluster_count` non-empty clusters, or fewer only if there are not enough distinct rows.

    `df` should be materialised. Every iteration lowers a restart's sum of squared distances, so all restarts
    converge. The one with the tightest clusters is returned.
    """
    initial_centres = _init_centres(
        materialize(df.groupBy("shares").count()), cluster_count
    )
    if initial_centres.size == 0:
        return Clusters(np.zeros(0), np.zeros(0), np.zeros(0))
    converged, active = [], [
        clusters
        for clusters, _ in _run_lloyd_iteration(df, initial_centres, initial_centres)
    ]
    while active:
        results = _run_lloyd_iteration(
            df,
            np.array([run.means for run in active]),
            np.array([run.centres for run in active]),
        )
        threshold = CONVERGENCE_TOLERANCE * active[0].sizes.sum()
        converged += [
            run
            for run, (_, n_reassigned) in zip(active, results, strict=True)
            if n_reassigned <= threshold
        ]
        active = [
            updated for updated, n_reassigned in results if n_reassigned > threshold
        ]
    return max(converged, key=Clusters.explained)


def _init_centres(counts_df: DataFrame, cluster_count: int) -> np.ndarray:
    """Choose k-means++ initial centres for all restarts, with one pass over the distinct row counts per cluster.

    Taking the row with the highest ratio of weight to an exponential draw samples it with probability proportional
    to its weight (Efraimidis and Spirakis, 2006). The row's hash is used in place of a random number.
    """
    centres = [[] for _ in range(RESTARTS)]
    for step in range(cluster_count):
        sample_exprs = []
        for restart, restart_centres in enumerate(centres):
            min_sq_distance = (
                F.array_min(_squared_distances(np.array(restart_centres)))
                if restart_centres
                else F.lit(1.0)
            )
            draw = F.expr(
                f"-ln((shiftrightunsigned(xxhash64(shares, {restart}, {step}), 12) + 0.5D) / pow(2, 52))"
            )
            sample_exprs.append(
                F.max(
                    F.struct(
                        (F.col("count") * min_sq_distance / draw).alias("priority"),
                        "shares",
                    )
                )
            )
        samples = counts_df.agg(*sample_exprs).first()
        if not (samples[0] and samples[0].priority):
            break
        for restart_centres, sample in zip(centres, samples, strict=True):
            restart_centres.append(sample.shares)
    return np.array(centres)


def _run_lloyd_iteration(
    df: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> list[tuple[Clusters, int]]:
    """Return each restart's clusters for `centres` and the number of rows reassigned since `previous_centres`."""

    def find_nearest_centre(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        # Sum in analyte order so that floating-point rounding matches `Clusters.assign` exactly.
        distances = sum(
            (shares[:, None] - centre) ** 2
            for shares, centre in zip(vectors.T, candidates.T)
        )
        return distances.argmin(axis=1)

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_share_matrix(batch)
            fixed_point = np.rint(vectors * _UNITS_PER_SHARE).astype(np.int64)
            totals = np.zeros((*centres.shape[:2], 2 + vectors.shape[1]), np.int64)
            for restart_totals, current, previous in zip(
                totals, centres, previous_centres, strict=True
            ):
                labels = find_nearest_centre(vectors, current)
                is_reassigned = labels != find_nearest_centre(vectors, previous)
                np.add.at(
                    restart_totals,
                    labels,
                    np.column_stack([np.ones_like(labels), is_reassigned, fixed_point]),
                )
            yield pa.record_batch(
                {"position": np.arange(totals.size), "amount": totals.ravel()}
            )

    partials_df = df.select("shares").mapInArrow(
        compute_partial_totals, "position long, amount long"
    )
    total_rows = (
        partials_df.groupBy("position")
        .agg(F.expr("double(sum(CAST(amount AS DECIMAL(28))))"))
        .collect()
    )
    totals = np.array([amount for _, amount in sorted(total_rows)]).reshape(
        *centres.shape[:2], -1
    )
    sizes = totals[:, :, 0].astype(np.int64)
    n_reassigned = totals[:, :, 1].sum(axis=1)
    sums = totals[:, :, 2:]
    if not sizes.all():
        # Reseed an empty cluster with the row that is farthest from its nearest centre.
        restart, empty_cluster = np.argwhere(sizes == 0)[0]
        min_sq_distance = F.array_min(_squared_distances(centres[restart]))
        reseeded = centres.copy()
        reseeded[restart, empty_cluster] = df.agg(
            F.max(F.struct(min_sq_distance, "shares"))["shares"]
        ).first()[0]
        return _run_lloyd_iteration(df, reseeded, previous_centres)
    means = sums / sizes[:, :, None] / _UNITS_PER_SHARE
    return list(zip(map(Clusters, centres, means, sizes), n_reassigned, strict=True))


def _squared_distances(centres: np.ndarray) -> Column:
    squares_sql = "zip_with(shares, centre, (a, b) -> (a - b) * (a - b))"
    distance_sql = f"aggregate({squares_sql}, 0D, (total, square) -> total + square)"
    return F.expr(
        f"transform(from_json('{centres.tolist()}', 'ARRAY<ARRAY<DOUBLE>>'), centre -> {distance_sql})"
    )


def _nearest_cluster(centres: np.ndarray) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centres),
        lambda distance, i: F.struct(distance, i.alias("cluster")),
    )
    return F.array_min(indexed_distances)["cluster"]
