"""Backlog reporting and stratified sampling for laboratory data validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import add_row_numbers
from sitelabels.operators.selection import is_validated
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec


def validation_backlog(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Summarize the results pending validation for each sampling event, and whether its map can be released.

    Backlog age is measured relative to the latest `loaded_at` across all results.
    """
    tables = open_tables(spark, source)
    max_loaded_at = tables.raw("results").agg(F.max("loaded_at")).scalar()
    task_stats = (
        stages.get_screened_results(tables, spec)
        .withColumn("pending", ~is_validated())
        .groupBy("facility_id", "task_code")
        .agg(
            F.expr("count(*) AS result_count"),
            F.expr("count_if(pending) AS pending_count"),
            F.expr("count_if(pending AND exceeds) AS pending_exceedances"),
            F.expr("count(DISTINCT IF(pending, sample_id, NULL)) AS pending_samples"),
            F.expr("min(IF(pending, loaded_at, NULL)) AS waiting_since"),
        )
    )
    return task_stats.withColumns(
        {
            "oldest_pending_days": F.datediff(max_loaded_at, "waiting_since"),
            "releasable": F.expr("pending_count = 0"),
        }
    ).drop("waiting_since")


def validation_sample(
    spark: SparkSession, source: Source, seed: int = 1, one_in: int = 10
) -> DataFrame:
    """Sample 1 / `one_in` (rounded up) of the tests with an unvalidated result, stratified by site and method.

    Tests are ranked by a seeded hash of their ID, so the sample is unbiased and independent of row order.
    """
    tables = open_tables(spark, source)
    stratum_keys = ["facility_id", "analytic_method"]
    pending_keys = (
        tables.read("results")
        .filter(~is_validated())
        .select("test_id", "facility_id")
        .distinct()
    )
    eligible = tables.read("tests").join(
        pending_keys, ["test_id", "facility_id"], "left_semi"
    )
    hashed = eligible.select(
        *stratum_keys,
        "test_id",
        F.xxhash64(F.lit(seed).cast("long"), "test_id").alias("lot"),
    )
    ranked = add_row_numbers(hashed, stratum_keys, ["lot", "test_id"])
    sampled = ranked.filter((F.col("row_no") - 1) * one_in < F.col("row_count"))
    numbered = add_row_numbers(
        sampled.selectExpr(*stratum_keys, "test_id", "row_count AS stratum_size"),
        stratum_keys,
        ["test_id"],
    )
    return numbered.selectExpr(
        *stratum_keys, "int(row_no) AS draw_no", "test_id", "stratum_size"
    )
