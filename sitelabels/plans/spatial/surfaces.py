"""Interpolated surfaces of the ratio of concentration to screening level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.geometry import (
    TICKS_PER_FOOT,
    grid_index,
    is_within_radius,
    to_feet,
)
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.kriging import (
    KrigingScales,
    decluster,
    fit_variograms,
    krige,
    trace_contour,
)
from sitelabels.plans.spatial.points import get_location_points
from sitelabels.sources.stored import overwrite_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import new_temp_path, materialize
from sitelabels.spec import WATER, ReportSpec

# Kriging runs on log-transformed ratios, so smaller or null ratios are replaced with this floor.
MIN_PEAK_RATIO = 0.01


def concentration_grid(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    spacing_ft: int = 100,
    radius_ft: int = 250,
) -> DataFrame:
    """Interpolate the locations' peak ratios onto a regular grid, weighting by inverse squared distance."""
    spacing = spacing_ft * TICKS_PER_FOOT
    radius = radius_ft * TICKS_PER_FOOT
    points = get_location_points(open_tables(spark, source), spec)
    candidates = points.selectExpr(
        "facility_id", "x", "y", "coalesce(double(peak_ratio), 0D) AS value"
    )
    for axis in "xy":
        grid_indices = F.sequence(
            grid_index(f"{axis} - {radius}", spacing),
            grid_index(f"{axis} + {radius}", spacing),
        )
        candidates = candidates.withColumn("line", F.explode(grid_indices)).withColumns(
            {
                f"node_{axis}": F.expr(f"line * {spacing_ft}"),
                f"d{axis}": F.expr(f"line * {spacing} - {axis}"),
            }
        )
    nodes = (
        candidates.filter(is_within_radius("dx", "dy", radius))
        .withColumn(
            "weight", F.expr("try_divide(1D, double(dx) * dx + double(dy) * dy)")
        )
        .groupBy("facility_id", "node_x", "node_y")
        .agg(
            F.expr("count(*) AS point_count"),
            F.expr(
                "coalesce(avg(IF(weight IS NULL, value, NULL)), sum(weight * value) / sum(weight)) AS mean"
            ),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
        )
    )
    return nodes.selectExpr(
        "facility_id",
        "node_x",
        "node_y",
        "point_count",
        "least(greatest(mean, lowest), highest) AS estimated_ratio",
    )


def _build_log_ratio_supports(
    tables: LabTables, spec: ReportSpec, scales: KrigingScales, lowest_ratio: float
) -> DataFrame:
    points = get_location_points(tables, spec).select(
        "facility_id",
        to_feet(F.col("x")).alias("x"),
        to_feet(F.col("y")).alias("y"),
        F.expr(f"log10(greatest(peak_ratio, {lowest_ratio})) AS value"),
    )
    return materialize(decluster(points, scales))


def kriged_surface(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    scales: KrigingScales = KrigingScales(),
    lowest_ratio: float = MIN_PEAK_RATIO,
) -> DataFrame:
    """Estimate the peak ratio at each grid node by kriging, with the standard error on the log10 scale."""
    supports = _build_log_ratio_supports(
        open_tables(spark, source), spec, scales, lowest_ratio
    )
    return krige(supports, fit_variograms(supports, scales), scales).selectExpr(
        "facility_id",
        "node_x",
        "node_y",
        "support_count",
        "pow(10, estimate) AS estimated_ratio",
        "estimate_sd AS log10_sd",
    )


def kriged_contours(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    output_dir: str | None = None,
    scales: KrigingScales = KrigingScales(),
    lowest_ratio: float = MIN_PEAK_RATIO,
) -> DataFrame:
    """Return the contour segments along which the kriged concentration equals the screening level.

    A variogram is fitted per site from that site's locations. Each segment is oriented with the exceeding area
    on its left, and `log10_sd` is the standard error of the surface at the segment. The variograms and the
    kriged log10 ratio surface are written to `output_dir`.
    """
    output_dir = output_dir or new_temp_path(spark, "kriging")
    supports = _build_log_ratio_supports(
        open_tables(spark, source), spec, scales, lowest_ratio
    )
    variograms = overwrite_table(
        fit_variograms(supports, scales), f"{output_dir}/variograms"
    )
    surface = overwrite_table(
        krige(supports, variograms, scales), f"{output_dir}/log_ratio_surface"
    )
    segments = trace_contour(surface, 0.0, scales).withColumnRenamed(
        "estimate_sd", "log10_sd"
    )
    return join_group_summary(
        segments, variograms.select("facility_id", "range_ft"), ["facility_id"]
    )
