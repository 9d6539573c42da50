"""Aggregations across all facilities, where a single group can hold a large fraction of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.screening import filter_exceedances
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import WATER, ReportSpec

CLASS_BREAK_PERCENTILES = (25, 50, 75, 90, 99)

# The quantile sketch has a rank error of at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000

# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15


def approx_class_breaks(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Compute approximate percentiles of each analyte's detects, for use as class breaks in map legends."""
    detects_df = stages.get_comparable_results(open_tables(spark, source), spec).filter(
        "detected"
    )
    value = F.col("result_value").cast("double")
    quantiles = [percentile / 100 for percentile in CLASS_BREAK_PERCENTILES]
    stats_df = (
        detects_df.withColumn("value", value)
        .groupBy("cas_rn", "match_fraction")
        .agg(
            F.count("*").alias("detect_count"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("breaks"),
            F.max("value").alias("max_value"),
        )
    )
    break_exprs = [
        f"breaks[{index}] AS p{percentile}"
        for index, percentile in enumerate(CLASS_BREAK_PERCENTILES)
    ]
    return stats_df.selectExpr(
        "cas_rn",
        "match_fraction",
        "detect_count",
        "min_value",
        *break_exprs,
        "max_value",
    )


def approx_detected_locations(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Estimate the number of distinct locations and samples with a detect of each analyte, per year and overall.

    The overall estimates merge the yearly HyperLogLog sketches, which avoids a second scan of the results.
    """
    detects_df = stages.filter_located_and_dated(
        stages.get_selected_results(open_tables(spark, source), spec).filter("detected")
    )
    yearly_sketches_df = detects_df.groupBy(
        "cas_rn", F.year("sample_day").alias("year")
    ).agg(
        F.count("*").alias("detects"),
        F.hll_sketch_agg(F.xxhash64(*LOCATION_KEYS), SKETCH_BITS).alias("locations"),
        F.hll_sketch_agg("sample_id", SKETCH_BITS).alias("samples"),
    )
    periods_df = yearly_sketches_df.selectExpr(
        "*", "explode(array(format_string('%04d', year), 'all')) AS sample_year"
    )
    return periods_df.groupBy("cas_rn", "sample_year").agg(
        F.sum("detects").alias("detect_count"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("approx_locations"),
        F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("approx_samples"),
    )


def frequent_exceedances(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return the location and analyte pairs that each account for at least 1/`support_denominator` of all exceedances.

    Despite its name, `approx_count` is exact: with partial aggregation, counting costs less than the upstream join.
    """
    exceedances_df = filter_exceedances(
        stages.get_screened_results(open_tables(spark, source), spec)
    ).filter("sys_loc_code IS NOT NULL")
    counts_df = materialize(
        exceedances_df.groupBy(*LOCATION_KEYS, "cas_rn").agg(
            F.count("*").alias("approx_count")
        )
    )
    with_total_df = counts_df.withColumn(
        "total_count", counts_df.agg(F.sum("approx_count")).scalar()
    )
    return with_total_df.filter(
        F.col("approx_count") * support_denominator >= F.col("total_count")
    )
