"""Horizontal and vertical delineation of contamination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.functions.geometry import squared_length, to_feet
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.proximity import find_nearest_candidates
from sitelabels.plans.core import stages
from sitelabels.plans.spatial.points import get_location_points
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import SOILS, WATER, ReportSpec


def nearest_clean_location(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """For each exceeding location, find the nearest non-exceeding location at the same site, at any distance."""
    points = materialize(
        get_location_points(open_tables(spark, source), spec).drop("peak_ratio")
    )
    exceeding = points.filter("status = 'exceeding'").selectExpr(
        *LOCATION_KEYS, "x AS from_x", "y AS from_y"
    )
    non_exceeding = (
        points.filter("status != 'exceeding'")
        .groupBy("facility_id", "x", "y")
        .agg(F.expr("min(struct(sys_loc_code, status)) AS target"))
    )
    origin_keys = ["facility_id", "from_x", "from_y"]
    candidates = find_nearest_candidates(
        exceeding.select(*origin_keys).distinct(), non_exceeding, ["facility_id"]
    )
    squared_distance = squared_length("x - from_x", "y - from_y").alias("square")
    nearest = candidates.groupBy(*origin_keys).agg(
        F.min(F.struct(squared_distance, "target")).alias("nearest")
    )
    return join_group_summary(exceeding, nearest, origin_keys, "left").select(
        *LOCATION_KEYS,
        F.expr("nearest.target.sys_loc_code AS nearest_loc_code"),
        F.expr("nearest.target.status AS nearest_status"),
        to_feet(F.sqrt("nearest.square")).alias("distance_ft"),
    )


def exceeding_depth_zones(
    spark: SparkSession, source: Source, spec: ReportSpec = SOILS
) -> DataFrame:
    """Merge each boring's exceeding depth intervals into zones and find the first clean sample below each zone."""
    boring_keys = [*LOCATION_KEYS, "depth_unit"]
    samples = (
        stages.get_screened_results(open_tables(spark, source), spec)
        .filter(
            "sys_loc_code IS NOT NULL AND coalesce(start_depth, end_depth) IS NOT NULL"
        )
        .groupBy("sample_id", *boring_keys, "start_depth", "end_depth")
        .agg(F.bool_or("exceeds").alias("exceeds"))
    )
    # Aggregate to one row per top depth so window partitions scale with boring length rather than sample count.
    intervals = samples.groupBy(
        *boring_keys, F.least("start_depth", "end_depth").alias("top")
    ).agg(
        F.expr("max(IF(exceeds, greatest(start_depth, end_depth), NULL)) AS bottom"),
        F.expr("count_if(exceeds) AS sample_count"),
        F.expr("bool_or(NOT exceeds) AS has_clean"),
    )
    depth_window = Window.partitionBy(*boring_keys).orderBy("top")
    previous_max_bottom = F.max("bottom").over(
        depth_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    zones = (
        intervals.withColumn(
            "begins",
            F.isnotnull("bottom")
            & F.coalesce(F.col("top") > previous_max_bottom, F.lit(True)),
        )
        .withColumns(
            {
                "zone": F.count_if("begins").over(depth_window),
                "reach": F.max("bottom").over(depth_window),
            }
        )
        .filter("zone > 0")
        .groupBy(*boring_keys, "zone")
        .agg(
            F.expr("min(top) AS top_depth"),
            F.expr("max(bottom) AS bottom_depth"),
            F.expr("sum(sample_count) AS sample_count"),
            F.expr("min(IF(has_clean, top, NULL)) AS first_clean"),
            F.expr(
                "min(IF(has_clean AND top >= reach, top, NULL)) AS first_clean_beneath"
            ),
        )
    )
    deeper_zones_window = (
        Window.partitionBy(*boring_keys)
        .orderBy(F.desc("zone"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounded_at = F.coalesce(
        "first_clean_beneath", F.min("first_clean").over(deeper_zones_window)
    )
    return zones.select(
        *boring_keys,
        "top_depth",
        "bottom_depth",
        "sample_count",
        bounded_at.alias("bounded_at"),
    )
