"""Export label tables and map features for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from sitelabels.sources import files
from sitelabels.sources.delimited import read_csv, write_csv
from sitelabels.sources.stored import (
    repartition_for_write,
    replace_dir,
    overwrite_table,
)


def write_label_table(flat_df: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write a flat label table as plain Parquet and return a DataFrame that reads the written files.

    An existing table is overwritten, unless `replace` is false, in which case `FileExistsError` is raised.
    """
    if not replace and files.exists(flat_df.sparkSession, path):
        raise FileExistsError(f"A label table is already stored at {path}")
    return overwrite_table(flat_df, path)


def publish_parquet_and_csv(flat_df: DataFrame, path: str) -> DataFrame:
    """Write a flat table to the `parquet` and `csv` directories under `path` and return a DataFrame over the CSV.

    Both outputs are replaced together, so they always contain the same data.
    """
    spark = flat_df.sparkSession

    def write_both_formats(staging_dir: str) -> None:
        flat_df.write.parquet(f"{staging_dir}/parquet")
        write_csv(
            spark.read.schema(flat_df.schema).parquet(f"{staging_dir}/parquet"),
            f"{staging_dir}/csv",
        )

    replace_dir(spark, path, write_both_formats)
    return read_csv(spark, f"{path}/csv", flat_df.schema)


def write_json_lines(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite `path` with the rows in JSON Lines format, including null fields."""
    writer = rows.write.partitionBy(*partition_by)
    replace_dir(
        rows.sparkSession,
        path,
        lambda staging_dir: writer.json(staging_dir, ignoreNullFields=False),
    )


def write_point_features(points_df: DataFrame, path: str) -> None:
    """Overwrite `path` with newline-delimited GeoJSON point features, partitioned by facility.

    `x_coord` and `y_coord` become the geometry, in the facility's local coordinate system. The remaining columns
    become the feature properties.
    """
    geometry = F.expr(
        "named_struct('type', 'Point', 'coordinates', array(x_coord, y_coord))"
    )
    _write_features(
        points_df.withColumn("geometry", geometry).drop("x_coord", "y_coord"), path
    )


def write_outline_features(outlines_df: DataFrame, path: str) -> None:
    """Like `write_point_features`, but build a Point, LineString or Polygon from `outline_x` and `outline_y`."""

    # The three geometry types nest their coordinates to different depths, so a single column must use VARIANT.
    def build_geometry(geometry_type: str, coordinates_expr: str) -> Column:
        return F.expr(
            f"named_struct('type', '{geometry_type}', 'coordinates', to_variant_object({coordinates_expr}))"
        )

    vertices_expr = "zip_with(outline_x, outline_y, (x, y) -> array(x, y))"
    first_vertex_expr = "array(outline_x[0], outline_y[0])"
    geometry = (
        F.when(F.size("outline_x") == 1, build_geometry("Point", first_vertex_expr))
        .when(F.size("outline_x") == 2, build_geometry("LineString", vertices_expr))
        .otherwise(
            build_geometry(
                "Polygon", f"array(array_append({vertices_expr}, {first_vertex_expr}))"
            )
        )
    )
    _write_features(
        outlines_df.withColumn("geometry", geometry).drop("outline_x", "outline_y"),
        path,
    )


def _write_features(rows: DataFrame, path: str) -> None:
    properties = F.struct(*rows.drop("geometry").columns).alias("properties")
    features_df = rows.select(
        "facility_id", F.expr("'Feature' AS type"), "geometry", properties
    )
    write_json_lines(
        repartition_for_write(features_df, "facility_id"), path, "facility_id"
    )


def read_point_features(
    spark: SparkSession, path: str, properties: StructType
) -> DataFrame:
    """Read the output of `write_point_features`, given the schema of the feature properties."""
    geometry_schema = StructType().add("coordinates", ArrayType(DoubleType()))
    schema = StructType().add("geometry", geometry_schema).add("properties", properties)
    features_df = spark.read.schema(schema).json(path, mode="FAILFAST")
    return features_df.selectExpr(
        "properties.*",
        "geometry.coordinates[0] AS x_coord",
        "geometry.coordinates[1] AS y_coord",
    )
