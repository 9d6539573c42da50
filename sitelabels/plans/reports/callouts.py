"""Export the detects report as point features with preformatted callout text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.concurrency import run_concurrently
from sitelabels.functions.labels import NO_DETECTIONS
from sitelabels.plans.core import stages
from sitelabels.plans.reports.detects import detects_labels, add_detect_entries
from sitelabels.sources.label_tables import (
    read_point_features,
    write_json_lines,
    write_point_features,
)
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import new_temp_path, materialize
from sitelabels.spec import VOLATILES, ReportSpec


def build_callouts(labels: DataFrame) -> DataFrame:
    """Format each wide label row as a heading and one line per listed result."""
    result_lines = F.expr(
        "filter(zip_with(chem_cells, label_cells, (a, b) -> a || b), (line, i) -> detect_cells[i] != '')"
    )
    lines = F.when(F.col("is_placeholder"), F.array(F.lit(NO_DETECTIONS))).otherwise(
        result_lines
    )
    return labels.withColumn("lines", lines).select(
        "sample_id",
        "units",
        "facility_id",
        "task_code",
        "sys_loc_code",
        "x_coord",
        "y_coord",
        F.concat_ws(" ", "sys_loc_code", "sample_date", "sample_type").alias("heading"),
        F.array_join("lines", "\n").alias("callout"),
        F.size("lines").alias("line_count"),
        F.array_contains("exceed_cells", "1").alias("has_exceedance"),
    )


def export_map_callouts(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = VOLATILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the labels as GeoJSON points with multi-line callouts, then read back and return the features.

    Features are written to `features` in `output_dir`, and labels with a null coordinate to `unplaced`. A rerun
    overwrites both.
    """
    output_dir = output_dir or new_temp_path(spark, "callouts")
    tables = open_tables(spark, source)
    callouts = materialize(
        build_callouts(
            detects_labels(
                add_detect_entries(stages.get_screened_results(tables, spec)),
                tables,
                spec,
            )
        )
    )
    has_coordinates = F.expr("x_coord IS NOT NULL AND y_coord IS NOT NULL")
    write_jobs = [
        lambda: write_point_features(
            callouts.filter(has_coordinates), f"{output_dir}/features"
        ),
        lambda: write_json_lines(
            callouts.filter(~has_coordinates), f"{output_dir}/unplaced"
        ),
    ]
    run_concurrently(spark, write_jobs)
    properties_schema = callouts.drop("x_coord", "y_coord").schema
    return read_point_features(
        spark, f"{output_dir}/features", properties_schema
    ).select(*callouts.columns)
