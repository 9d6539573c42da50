"""Coordinate transformation from a site's legacy grid to its current grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import normalize_code
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.results import get_location_coordinates
from sitelabels.sources.tables import Source, open_tables

MIN_CONTROL_POINTS = 3


def legacy_coordinate_fit(
    spark: SparkSession,
    source: Source,
    from_type: str = "LEGACY-FT",
    to_type: str = "PLANE-FT",
) -> DataFrame:
    """Convert legacy coordinates using a least-squares similarity transform (translation, rotation, scale) per site.

    The transform is fitted to control points: locations with coordinates in both grids. Fitted coordinates are
    null if a site has too few control points or if they all coincide.
    """
    coordinates = open_tables(spark, source).read("coordinates")

    def select_coordinates(coord_type: str, x_alias: str, y_alias: str) -> DataFrame:
        valid_coordinates = get_location_coordinates(
            coordinates, normalize_code(coord_type)
        ).dropna()
        return valid_coordinates.selectExpr(
            *LOCATION_KEYS, f"x_coord AS {x_alias}", f"y_coord AS {y_alias}"
        )

    points = select_coordinates(from_type, "u", "v").join(
        select_coordinates(to_type, "x", "y"), LOCATION_KEYS, "left"
    )
    fits = (
        points.filter("x IS NOT NULL")
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS control_count"),
            F.expr(
                f"count(*) >= {MIN_CONTROL_POINTS} AND (min(u) < max(u) OR min(v) < max(v)) AS determined"
            ),
            *(F.expr(f"avg(double({axis})) AS mean_{axis}") for axis in "uvxy"),
            F.expr(
                "try_divide(covar_pop(u, x) + covar_pop(v, y), var_pop(u) + var_pop(v)) AS cosine"
            ),
            F.expr(
                "try_divide(covar_pop(u, y) - covar_pop(v, x), var_pop(u) + var_pop(v)) AS sine"
            ),
        )
    )
    return join_group_summary(points, fits, ["facility_id"], "left").selectExpr(
        *LOCATION_KEYS,
        "x IS NOT NULL AS is_control",
        "coalesce(control_count, 0) AS control_count",
        "IF(determined, mean_x + cosine * (u - mean_u) - sine * (v - mean_v), NULL) AS fitted_x",
        "IF(determined, mean_y + sine * (u - mean_u) + cosine * (v - mean_v), NULL) AS fitted_y",
    )
