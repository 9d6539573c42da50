"""Label size requirements per location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.labels import format_result_labels
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import WATER, ReportSpec


def report_dimensions(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Compute slot counts, depth row counts and text widths per location, to size label templates before rendering."""
    visit_keys = [*LOCATION_KEYS, "task_code", "sample_type_code", "sample_day"]
    labelled_df = format_result_labels(
        stages.with_sample_day(
            stages.get_converted_results(open_tables(spark, source), spec)
        )
    )
    sample_stats_df = labelled_df.groupBy("sample_id", *visit_keys).agg(
        F.count("*").alias("max_analytes"),
        F.count_if("detected").alias("max_detects"),
        F.count(F.coalesce("start_depth", "end_depth")).alias("depth_rows"),
        F.max(F.length("chemical_name")).alias("name_width"),
        F.max(F.length("result_label")).alias("label_width"),
    )
    count_aggs = [F.max(name).alias(name) for name in ("max_analytes", "max_detects")]
    width_aggs = [F.max(name).alias(name) for name in ("name_width", "label_width")]
    visit_stats_df = sample_stats_df.groupBy(*visit_keys).agg(
        *count_aggs, F.sum("depth_rows").alias("depth_rows"), *width_aggs
    )
    location_stats_df = visit_stats_df.groupBy(*LOCATION_KEYS).agg(
        *count_aggs, F.max("depth_rows").alias("max_depth_rows"), *width_aggs
    )
    location_stats_df = materialize(location_stats_df)
    facility_stats_df = location_stats_df.groupBy("facility_id").agg(
        F.max("max_analytes").alias("facility_slots")
    )
    return join_group_summary(location_stats_df, facility_stats_df, ["facility_id"])
