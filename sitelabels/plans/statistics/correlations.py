"""Co-occurrence and correlation of analytes at a site, which can indicate a common source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.keys import LOCATION_KEYS
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec

MIN_COMMON_VISITS = 5


def analyte_correlations(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Compute co-detection counts, Jaccard similarity and log-scale correlation per site and analyte pair.

    Each visit (location and day) is collected into one row with at most one value per catalogued analyte. Pairs
    are exploded from that row and aggregated map-side, which avoids a self-join and shuffles only the partial
    aggregates of the analyte matrix.
    """
    total_fraction_detects = stages.get_daily_detects(
        open_tables(spark, source), spec
    ).filter("match_fraction = 'T'")
    visits = total_fraction_detects.groupBy("sample_day", *LOCATION_KEYS).agg(
        F.expr(
            "sort_array(collect_list(struct(cas_rn, ln(result_value) AS log_value))) AS found"
        )
    )
    # Include self-pairs: the matrix diagonal counts the visits in which each analyte is detected.
    pairs = visits.selectExpr(
        "facility_id", "found", "posexplode(found) AS (position, a)"
    ).selectExpr(
        "facility_id", "a", "explode(slice(found, position + 1, size(found))) AS b"
    )
    matrix = pairs.groupBy(
        "facility_id", F.expr("a.cas_rn AS cas_a"), F.expr("b.cas_rn AS cas_b")
    ).agg(
        F.expr("count(*) AS both_count"),
        F.expr(
            "min(a.log_value) < max(a.log_value) AND min(b.log_value) < max(b.log_value) AS both_vary"
        ),
        F.expr("covar_pop(a.log_value, b.log_value) AS covariance"),
        F.expr("stddev_pop(a.log_value) * stddev_pop(b.log_value) AS spread"),
    )
    diagonal_count = F.expr("max(IF(cas_a = cas_b, both_count, NULL))")
    a_count, b_count = (
        diagonal_count.over(Window.partitionBy("facility_id", cas_col))
        for cas_col in ("cas_a", "cas_b")
    )
    return (
        matrix.filter(F.col("both_count") >= MIN_COMMON_VISITS)
        .withColumn("either_count", a_count + b_count - F.col("both_count"))
        .filter("cas_a < cas_b")
        .selectExpr(
            "facility_id",
            "cas_a",
            "cas_b",
            "both_count",
            "either_count",
            "both_count / either_count AS jaccard",
            "IF(both_vary, greatest(-1D, least(1D, covariance / spread)), NULL) AS log_correlation",
        )
    )
