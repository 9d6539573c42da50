"""Callout overlap detection and label placement for site maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.geometry import TICKS_PER_FOOT, to_feet
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary, add_row_numbers
from sitelabels.operators.nondetects import detect_count_aggregates, is_all_nondetect
from sitelabels.operators.placement import place_labels
from sitelabels.operators.results import join_coordinates
from sitelabels.plans.core import stages
from sitelabels.plans.spatial.points import get_location_points
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import VOLATILES, WATER, ReportSpec

# Label dimensions in ground units (feet).
BOX_WIDTH = 240
LINE_HEIGHT = 15
LABEL_HEIGHT = 90

# Height of the grid cells used to find overlap candidates.
_BAND_HEIGHT = 120

# Cells with more corners than this are salted to spread a skewed join key across tasks.
CORNERS_PER_KEY = 256


def _build_callout_boxes(tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Build one box per task code and location with coordinates, sized to fit its rows in the detects report."""
    unit_count = F.expr(
        "size(collect_set(IF(detected, struct(result_unit), NULL))) AS unit_count"
    )
    samples = (
        stages.get_converted_results(tables, spec)
        .groupBy("sample_id", *LOCATION_KEYS, "task_code", "sample_type_code")
        .agg(*detect_count_aggregates(), unit_count)
    )
    # Each sample needs one heading per unit and one line per detect; a non-detect placeholder needs one of each.
    line_count = F.when(is_all_nondetect(), 2).otherwise(
        F.expr("unit_count + detect_count")
    )
    callouts = (
        samples.groupBy(*LOCATION_KEYS, "task_code")
        .agg(F.sum(line_count).alias("lines"))
        .filter("lines > 0")
    )
    with_coordinates = join_coordinates(
        callouts, stages.load_coordinates(tables, spec).dropna(), "inner"
    )
    return with_coordinates.selectExpr(
        *LOCATION_KEYS,
        "task_code",
        "x_coord AS west",
        "y_coord AS south",
        f"y_coord + lines * {LINE_HEIGHT} AS north",
    )


def _join_salted(
    probes: DataFrame, corners: DataFrame, cell_keys: list[str]
) -> DataFrame:
    """Join on grid cell, salting the corners of skewed cells and replicating each probe row once per salt."""
    salt_counts = corners.groupBy(*cell_keys).agg(
        F.expr(f"ceil(count(*) / {CORNERS_PER_KEY}) AS salts")
    )
    corners = join_group_summary(corners, salt_counts, cell_keys).withColumn(
        "salt", F.expr("pmod(xxhash64(upper.sys_loc_code), salts)")
    )
    probes = join_group_summary(probes, salt_counts, cell_keys).withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    # The join output is much larger than its input, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(corners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*cell_keys, "salt"]
    return (
        probes.drop("salts")
        .repartition(num_partitions, *join_keys)
        .join(corners.drop("salts").hint("shuffle_hash"), join_keys)
    )


def label_overlaps(
    spark: SparkSession, source: Source, spec: ReportSpec = VOLATILES
) -> DataFrame:
    """Find pairs of locations whose callouts overlap on the map of a sampling event.

    When two boxes overlap, the upper box's southwest corner is within the lower box's vertical range. Each box
    therefore probes only the grid cells along its own height, and each pair is produced exactly once.
    """
    boxes = materialize(_build_callout_boxes(open_tables(spark, source), spec))
    box_expr = "struct(south, sys_loc_code, west, north)"
    column_expr = f"floor(west / {BOX_WIDTH})"
    band_expr = f"floor(south / {_BAND_HEIGHT})"
    corners = boxes.selectExpr(
        "facility_id",
        "task_code",
        f"{box_expr} AS upper",
        f"bigint({column_expr}) AS column",
        f"bigint({band_expr}) AS band",
    )
    # A location with many results can have a box far taller than its site, so cap probes at the highest occupied band.
    max_bands = corners.groupBy("facility_id").agg(F.max("band").alias("last_band"))
    probes = join_group_summary(boxes, max_bands, ["facility_id"]).selectExpr(
        "facility_id",
        "task_code",
        f"{box_expr} AS lower",
        f"explode(sequence(bigint({column_expr}) - 1, bigint({column_expr}) + 1)) AS column",
        f"explode(sequence(bigint({band_expr}), least(bigint(floor(north / {_BAND_HEIGHT})), last_band))) AS band",
    )
    pairs = _join_salted(
        probes, corners, ["facility_id", "task_code", "column", "band"]
    ).filter(
        f"lower < upper AND upper.south < lower.north AND abs(upper.west - lower.west) < {BOX_WIDTH}"
    )
    overlap_width = f"double({BOX_WIDTH} - abs(upper.west - lower.west))"
    return pairs.selectExpr(
        "facility_id",
        "task_code",
        "least(lower.sys_loc_code, upper.sys_loc_code) AS loc_a",
        "greatest(lower.sys_loc_code, upper.sys_loc_code) AS loc_b",
        f"{overlap_width} * double(least(lower.north, upper.north) - upper.south) AS overlap_area",
    )


def label_placement(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Place each label at a free corner of its point, highest peak ratio first, hiding labels that do not fit."""
    points = get_location_points(open_tables(spark, source), spec)
    ranked = add_row_numbers(
        points, ["facility_id"], [F.desc_nulls_last("peak_ratio"), "sys_loc_code"]
    )
    labels = materialize(
        ranked.selectExpr(*LOCATION_KEYS, "row_no AS priority", "x", "y")
    )
    boxes = place_labels(
        labels, BOX_WIDTH * TICKS_PER_FOOT, LABEL_HEIGHT * TICKS_PER_FOOT
    )
    return labels.join(boxes, ["facility_id", "priority"], "left").select(
        *LOCATION_KEYS,
        "priority",
        F.expr("coalesce(placement, 'hidden') AS placement"),
        to_feet(F.col("box_x")).alias("box_x"),
        to_feet(F.col("box_y")).alias("box_y"),
    )
