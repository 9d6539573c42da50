"""Plume clustering, outlines and year-over-year stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.functions.geometry import TICKS_PER_FOOT, to_feet, to_square_feet
from sitelabels.keys import LOCATION_KEYS, SERIES_KEYS, SITE_ANALYTE_KEYS
from sitelabels.operators.governing import governing_values
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.hulls import (
    compute_convex_hulls,
    hull_area,
    join_enclosing_hulls,
)
from sitelabels.operators.linkage import cluster_points
from sitelabels.operators.thiessen import compute_thiessen_areas
from sitelabels.plans.core import stages
from sitelabels.plans.spatial.points import get_location_points, join_grid_coordinates
from sitelabels.sources.label_tables import write_outline_features
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import new_temp_path, materialize
from sitelabels.spec import WATER, ReportSpec

PLUME_KEYS = ["facility_id", "plume_code"]

# A layer is one combination of site, analyte, fraction and year.
LAYER_KEYS = [*SITE_ANALYTE_KEYS, "sample_year"]

# Centroid shifts below this tolerance are reported as zero.
MIN_SHIFT_FT = 0.01


def plume_clusters(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER, link_ft: int = 150
) -> DataFrame:
    """Group exceeding locations into plumes by single-linkage clustering with a maximum distance of `link_ft`."""
    exceeding = get_location_points(
        open_tables(spark, source), spec, exceeding_only=True
    )
    return _assign_plumes(exceeding, link_ft).drop("x", "y")


def plume_outlines(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    link_ft: int = 150,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each plume's outline, its area and the number of non-exceeding locations it encloses.

    An outline is the convex hull of the plume's locations, counter-clockwise from its westernmost vertex, and may
    degenerate to a point or a line. Outlines are written as GeoJSON to `outlines` in `output_dir`, overwriting
    any previous output.
    """
    locations = materialize(get_location_points(open_tables(spark, source), spec))
    members = _assign_plumes(locations.filter("status = 'exceeding'"), link_ft)
    hulls = materialize(
        compute_convex_hulls(members, [*PLUME_KEYS, "plume_size"], "plume_size")
    )

    non_exceeding = (
        locations.filter("status != 'exceeding'")
        .groupBy("facility_id", "x", "y")
        .count()
    )
    enclosed = join_enclosing_hulls(
        non_exceeding, hulls.select(*PLUME_KEYS, "corners"), ["facility_id"]
    )
    hulls_with_counts = hulls.join(
        enclosed.groupBy(*PLUME_KEYS).agg(F.sum("count").alias("enclosed_below")),
        PLUME_KEYS,
        "left",
    )
    outlines = materialize(
        hulls_with_counts.select(
            *PLUME_KEYS,
            "plume_size",
            F.expr(
                "CASE size(corners) WHEN 1 THEN 'point' WHEN 2 THEN 'line' ELSE 'polygon' END AS shape"
            ),
            F.transform("corners.x", to_feet).alias("outline_x"),
            F.transform("corners.y", to_feet).alias("outline_y"),
            to_square_feet(hull_area()).alias("area_sqft"),
            F.expr("coalesce(enclosed_below, 0) AS enclosed_below"),
        )
    )
    write_outline_features(
        outlines, f"{output_dir or new_temp_path(spark, 'plumes')}/outlines"
    )
    return outlines


def plume_stability(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER, radius_ft: int = 250
) -> DataFrame:
    """Compute the yearly plume area, mean concentration and centroid per site and analyte.

    Each point sampled in a year represents its Thiessen (Voronoi) cell, clipped to `radius_ft`, and takes its highest
    positive detect as its value, or 0 if it has none. The mean is weighted by area and the centroid by area times
    value. Years with no positive value are omitted; `shift_ft` is the distance from the previous reported centroid.
    """
    points = _get_yearly_points(open_tables(spark, source), spec)
    cells = compute_thiessen_areas(
        points, LAYER_KEYS, radius_ft * TICKS_PER_FOOT
    ).withColumn("area", to_square_feet(F.col("area")))
    weight = F.expr("area * value")
    layers = cells.groupBy(*LAYER_KEYS).agg(
        F.expr("count(*) AS point_count"),
        F.expr("sum(area) AS covered_sqft"),
        F.expr("sum(IF(exceeds, area, 0)) AS exceeding_sqft"),
        (F.sum(weight) / F.sum("area")).alias("mean_value"),
        *(
            to_feet(F.sum(weight * F.col(axis)) / F.sum(weight)).alias(f"centre_{axis}")
            for axis in "xy"
        ),
    )
    year_window = Window.partitionBy(*SITE_ANALYTE_KEYS).orderBy("sample_year")
    shift = F.hypot(
        *(
            F.col(name) - F.lag(name).over(year_window)
            for name in ("centre_x", "centre_y")
        )
    )
    with_shift = layers.withColumns(
        {"previous_year": F.lag("sample_year").over(year_window), "shift_ft": shift}
    )
    return with_shift.withColumn(
        "shift_ft", F.expr(f"IF(shift_ft < {MIN_SHIFT_FT}D, 0D, shift_ft)")
    )


def _assign_plumes(exceeding: DataFrame, link_ft: int) -> DataFrame:
    clustered = cluster_points(exceeding, link_ft * TICKS_PER_FOOT)
    members = materialize(
        clustered.select(*LOCATION_KEYS, "x", "y", "peak_ratio", "cluster")
    )
    plumes = members.groupBy("facility_id", "cluster").agg(
        F.expr("min(sys_loc_code) AS plume_code"),
        F.expr("count(*) AS plume_size"),
        F.expr("double(max(peak_ratio)) AS plume_peak_ratio"),
    )
    return join_group_summary(members, plumes, ["facility_id", "cluster"]).drop(
        "peak_ratio", "cluster"
    )


def _get_yearly_points(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Return the distinct points, with `value` and `exceeds`, of each layer that has a positive value."""
    results = stages.filter_located_and_dated(
        stages.get_comparable_results(tables, spec)
    ).withColumn("sample_year", F.year("sample_day"))
    yearly_values = stages.with_exceedance_flag(
        governing_values(results, [*SERIES_KEYS, "sample_year"]), tables, spec
    )
    max_detect = F.expr(
        "double(max(IF(detected AND result_value > 0, result_value, 0))) AS value"
    )
    by_point = join_grid_coordinates(yearly_values, tables, spec).groupBy(
        *LAYER_KEYS, "x", "y"
    )
    points = materialize(
        by_point.agg(max_detect, F.bool_or("exceeds").alias("exceeds"))
    )
    return join_group_summary(
        points,
        points.filter("value > 0").select(*LAYER_KEYS).distinct(),
        LAYER_KEYS,
        "left_semi",
    )
