"""Compare results against their screening levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.codes import unit_key
from sitelabels.functions.numbers import parse_number
from sitelabels.operators.results import convert_units


def parse_action_levels(action_levels: DataFrame) -> DataFrame:
    """Return the numeric action levels with their `cas_rn` and original `level_unit`."""
    renamed = action_levels.withColumnsRenamed(
        {"param_code": "cas_rn", "unit": "level_unit"}
    )
    return renamed.withColumn("action_level", parse_number("action_level")).filter(
        "action_level IS NOT NULL"
    )


def convert_action_levels(
    action_levels: DataFrame, factors: DataFrame, target_unit: Column
) -> DataFrame:
    """Convert action levels the same way as results. A level applies only to results in its `result_unit`."""
    converted = convert_units(
        parse_action_levels(action_levels),
        factors,
        "action_level",
        "level_unit",
        target_unit,
    )
    return converted.withColumnRenamed("level_unit", "result_unit").drop("converted")


def filter_level_set(levels: DataFrame, level_set: str | None) -> DataFrame:
    """Return the levels in `level_set`, or no rows if it is unknown or None."""
    return levels.filter(F.col("action_level_code") == level_set).drop(
        "action_level_code"
    )


def join_screening_levels(
    df: DataFrame, levels: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `action_level`, or null if the analyte has no level in the result's unit."""
    df, levels = (
        side.withColumn("unit_key", unit_key("result_unit")) for side in (df, levels)
    )
    return df.join(
        levels.drop("result_unit"), [*scope_keys, "cas_rn", "unit_key"], "left"
    ).drop("unit_key")


def flag_detects(df: DataFrame) -> DataFrame:
    """Add a non-null `detected` flag."""
    return df.selectExpr("*", "detect_flag <=> 'Y' AS detected")


def exceeds_level(level_col: str = "action_level") -> Column:
    """Return whether a detect is at or above the level. False for non-detects and null levels."""
    return F.expr(f"coalesce(detected AND result_value >= {level_col}, false)")


def flag_exceedances(df: DataFrame) -> DataFrame:
    """Add a non-null `exceeds` flag."""
    return df.withColumn("exceeds", exceeds_level())


def filter_exceedances(screened: DataFrame) -> DataFrame:
    """Keep exceedances. The redundant `detected` predicate is pushed down to drop non-detects before any join."""
    return screened.filter("detected AND exceeds")
