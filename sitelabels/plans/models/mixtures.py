"""Clustering and source apportionment that distinguish contaminant releases by each sample's chemical composition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.operators.clustering import fit_clusters
from sitelabels.operators.factorization import fit_profiles, unmix
from sitelabels.plans.core import stages
from sitelabels.sources.stored import overwrite_table
from sitelabels.sources.tables import (
    LabTables,
    Source,
    collect_lookup_rows,
    open_tables,
)
from sitelabels.sources.workspace import new_temp_path, materialize
from sitelabels.spec import VOLATILES, ReportSpec

MIN_ANALYTES = 3


def fingerprints(tables: LabTables, spec: ReportSpec) -> tuple[DataFrame, list[str]]:
    """Return the materialized sample fingerprints and the method group's analytes, in vector order.

    A fingerprint is the `shares` vector: each analyte's fraction of the sample's summed detects.
    """
    analytes = sorted(
        {
            member.cas_rn
            for member in collect_lookup_rows(stages.load_group_members(tables, spec))
        }
    )
    detects = stages.get_comparable_results(tables, spec).filter(
        "detected AND result_value > 0"
    )
    maxima = detects.groupBy("sample_id", "facility_id", "cas_rn").agg(
        F.max("result_value").alias("result_value")
    )
    samples = maxima.groupBy("sample_id", "facility_id").agg(
        F.expr("count(*) AS analyte_count"),
        F.expr("min(struct(-result_value, cas_rn)).cas_rn AS top_cas_rn"),
        F.expr("double(sum(result_value)) AS total_value"),
        F.expr(
            "map_from_entries(collect_list(struct(cas_rn, double(result_value)))) AS found"
        ),
    )
    # Round so that proportional samples get identical vectors despite floating-point error.
    shares = F.transform(
        F.lit(analytes).cast("array<string>"),
        lambda cas_rn: F.coalesce(
            F.round(F.col("found")[cas_rn] / F.col("total_value"), 12), F.lit(0.0)
        ),
    )
    eligible_samples = samples.filter(F.col("analyte_count") >= MIN_ANALYTES)
    return (
        materialize(eligible_samples.withColumn("shares", shares).drop("found")),
        analytes,
    )


def _write_profiles(
    spark: SparkSession,
    profiles: np.ndarray,
    id_col: str,
    analytes: Sequence[str],
    path: str,
) -> None:
    rows = [
        {id_col: index + 1, "cas_rn": cas_rn, "share": share}
        for index, profile in enumerate(profiles.tolist())
        for cas_rn, share in zip(analytes, profile, strict=True)
    ]
    schema = pa.schema(
        {id_col: pa.int32(), "cas_rn": pa.string(), "share": pa.float64()}
    )
    overwrite_table(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)).hint("rebalance"),
        path,
    )


def fingerprint_clusters(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    output_dir: str | None = None,
    cluster_count: int = 5,
) -> DataFrame:
    """Cluster samples across all sites by chemical composition, and write each cluster's centroid."""
    samples, analytes = fingerprints(open_tables(spark, source), spec)
    clusters = fit_clusters(samples, cluster_count)
    path = f"{output_dir or new_temp_path(spark, 'fingerprints')}/cluster_fingerprints"
    _write_profiles(
        spark,
        clusters.means[np.argsort(clusters.numbers())],
        "cluster_no",
        analytes,
        path,
    )
    return clusters.assign(samples).select(
        "sample_id",
        "facility_id",
        "analyte_count",
        "top_cas_rn",
        "cluster_no",
        "centre_distance",
    )


def source_apportionment(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    output_dir: str | None = None,
    source_count: int | None = None,
) -> DataFrame:
    """Decompose each sample into a mixture of a few sources, and write the chemical profile of each source.

    Returns one row per sample and source. `source_share` sums to 1 per sample, unless no source contains
    any of its analytes; `attributed_value` is that share of the sample's summed detects; `marker_cas_rn` is
    the source's dominant analyte; and `misfit` is the residual error, from 0 (fully explained) to 1.
    Fingerprints are factorized rather than raw values, so that a few high-concentration samples do not dominate.
    If `source_count` is omitted, the fewest sources that explain 95% of the fingerprints are used.
    """
    samples, analytes = fingerprints(open_tables(spark, source), spec)
    profiles = fit_profiles(samples, source_count)
    path = f"{output_dir or new_temp_path(spark, 'sources')}/source_profiles"
    _write_profiles(spark, profiles, "source_no", analytes, path)

    marker_analytes = F.lit([analytes[profile.argmax()] for profile in profiles]).cast(
        "array<string>"
    )
    source_weights = unmix(samples, profiles).selectExpr(
        "*",
        "aggregate(mixture, 0D, (a, b) -> a + b) AS total_weight",
        "posexplode(mixture) AS (position, weight)",
    )
    share = F.expr("IF(total_weight > 0, weight / total_weight, 0D)")
    return source_weights.select(
        "sample_id",
        F.expr("position + 1 AS source_no"),
        "facility_id",
        F.get(marker_analytes, "position").alias("marker_cas_rn"),
        share.alias("source_share"),
        (share * F.col("total_value")).alias("attributed_value"),
        "misfit",
    )
