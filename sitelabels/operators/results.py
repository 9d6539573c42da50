"""Join results to their tests, samples, analytes and locations, and convert them to a common unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.codes import unit_key
from sitelabels.functions.numbers import parse_number
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary


def normalize_fraction(tests: DataFrame) -> DataFrame:
    """Add `match_fraction`, treating tests with no fraction (N) as total (T)."""
    return tests.selectExpr("*", "IF(fraction = 'N', 'T', fraction) AS match_fraction")


def join_sample_tests(samples: DataFrame, tests: DataFrame) -> DataFrame:
    """Return one row per test that has a matching sample in the same facility."""
    return normalize_fraction(tests).join(samples, ["sample_id", "facility_id"])


def join_sample_results(
    sample_tests: DataFrame, results: DataFrame, analytes: DataFrame
) -> DataFrame:
    """Return one row per result that has a known analyte and a matching test in `sample_tests`.

    Samples and tests are joined first so that the much larger results table is shuffled only once.
    """
    return join_analytes(
        results.join(sample_tests, ["test_id", "facility_id"]), analytes
    )


def join_analytes(df: DataFrame, analytes: DataFrame) -> DataFrame:
    """Add `chemical_name`, dropping rows with unknown analytes."""
    return df.join(
        analytes.withColumn("chemical_name", F.rtrim("chemical_name")), "cas_rn"
    )


def convert_units(
    df: DataFrame,
    factors: DataFrame,
    value_col: str,
    unit_col: str,
    target_unit: Column,
) -> DataFrame:
    """Convert `value_col` and `unit_col` to `target_unit` using exact arithmetic, and add a `converted` flag.

    Rows with no conversion factor to the target unit keep their original value and unit.
    """
    from_unit = unit_key("from_unit")
    to_unit = unit_key("to_unit")
    conversions = factors.filter(from_unit != to_unit)
    joined = df.join(
        conversions,
        (from_unit == unit_key(unit_col)) & (to_unit == unit_key(target_unit)),
        "left",
    )
    return joined.withColumns(
        {
            value_col: F.expr(f"coalesce(factor * {value_col}, {value_col})"),
            unit_col: F.coalesce("to_unit", unit_col),
            "converted": F.isnotnull("factor"),
        }
    ).drop("from_unit", "to_unit", "factor")


def convert_results(
    df: DataFrame, factors: DataFrame, target_unit: Column
) -> DataFrame:
    """Parse `result_text` into `result_value` and convert it to `target_unit` where possible."""
    parsed = df.withColumn("result_value", parse_number("result_text"))
    return convert_units(parsed, factors, "result_value", "result_unit", target_unit)


def cast_coordinates(coordinates: DataFrame) -> DataFrame:
    """Cast coordinate strings to exact decimals, or null if non-numeric. Coordinates are not reprojected."""
    return coordinates.withColumns(
        {"x_coord": parse_number("x_coord"), "y_coord": parse_number("y_coord")}
    )


def get_location_coordinates(
    coordinates: DataFrame, coord_type: str | None
) -> DataFrame:
    """Return one row per location that has coordinates of the given type."""
    filtered = coordinates.filter(F.col("coord_type_code") == coord_type).drop(
        "coord_type_code"
    )
    return cast_coordinates(filtered)


def join_coordinates(
    df: DataFrame, location_coords: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `x_coord` and `y_coord` for each row's location from the output of `get_location_coordinates`."""
    return df.join(location_coords, LOCATION_KEYS, how)


def join_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the name and subfacility of each row's location, or null if the location is unknown."""
    return join_group_summary(
        df, locations.withColumn("loc_name", F.rtrim("loc_name")), LOCATION_KEYS, "left"
    )


def join_location_details(
    location_coords: DataFrame, locations: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Full outer join coordinates to location names and subfacilities, so larger tables need only one lookup join."""
    return location_coords.join(
        locations.withColumn("loc_name", F.rtrim("loc_name")),
        [*scope_keys, *LOCATION_KEYS],
        "full",
    )


def join_subfacility(df: DataFrame, subfacilities: DataFrame) -> DataFrame:
    """Add `subfacility_name`, or null if the subfacility is unknown."""
    subfacility_names = subfacilities.withColumn(
        "subfacility_name", F.rtrim("subfacility_name")
    )
    return df.join(subfacility_names, ["facility_id", "subfacility_code"], "left")
