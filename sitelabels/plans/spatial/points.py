"""Sampled locations as points on the site's grid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitelabels.functions.geometry import to_ticks
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.results import join_coordinates
from sitelabels.plans.core import stages
from sitelabels.plans.summaries.locations import classify_locations
from sitelabels.sources.tables import LabTables
from sitelabels.spec import ReportSpec


def get_location_points(
    tables: LabTables, spec: ReportSpec, exceeding_only: bool = False
) -> DataFrame:
    """Return `status` and `peak_ratio` for each location that has both coordinates, with `x` and `y` in ticks."""
    screened = stages.get_screened_results(tables, spec)
    if exceeding_only:
        classified = classify_locations(screened.filter("detected")).filter(
            "status = 'exceeding'"
        )
    else:
        classified = classify_locations(screened)
    return join_grid_coordinates(classified, tables, spec).select(
        *LOCATION_KEYS, "status", "peak_ratio", "x", "y"
    )


def join_grid_coordinates(
    df: DataFrame, tables: LabTables, spec: ReportSpec
) -> DataFrame:
    """Add `x` and `y` in ticks, dropping rows whose location is missing either coordinate."""
    with_coordinates = join_coordinates(
        df, stages.load_coordinates(tables, spec).dropna(), "inner"
    )
    return with_coordinates.withColumns(
        {"x": to_ticks("x_coord"), "y": to_ticks("y_coord")}
    )
