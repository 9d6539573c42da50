"""Audits of unit mismatches between results and screening levels."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import unit_key
from sitelabels.functions.numbers import parse_number
from sitelabels.operators.screening import parse_action_levels, filter_level_set
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, collect_lookup_rows, open_tables
from sitelabels.spec import WATER, ReportSpec


def unit_mismatch_audit(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Count detects whose unit differs from their action level's, and the flags an unconverted level gets wrong."""
    tables = open_tables(spark, source)
    unconverted_levels = parse_action_levels(
        filter_level_set(tables.lookup("action_levels"), spec.level_set)
    )
    detects = stages.get_screened_results(tables, spec).filter(
        "detected AND result_value IS NOT NULL"
    )
    return (
        detects.join(
            unconverted_levels.withColumnRenamed("action_level", "listed_level"),
            "cas_rn",
        )
        .filter(
            F.coalesce(unit_key("level_unit") != unit_key("result_unit"), F.lit(True))
        )
        .groupBy("facility_id", "cas_rn", "result_unit", "level_unit")
        .agg(
            F.expr("bool_or(action_level IS NOT NULL) AS comparable"),
            F.expr("count(*) AS detect_count"),
            F.expr("count_if(exceeds) AS exceed_count"),
            F.expr(
                "count_if(result_value >= listed_level AND NOT exceeds) AS false_alarms"
            ),
            F.expr("count_if(result_value < listed_level AND exceeds) AS missed"),
        )
    )


def find_shortest_conversion_paths(
    conversions: Iterable[tuple[str, str, Decimal]], target_unit: str
) -> dict[str, tuple[int, Fraction]]:
    """Map each unit convertible to `target_unit` to its shortest path length and the smallest factor at that length."""
    incoming_edges = defaultdict(list)
    for from_unit, to_unit, factor in conversions:
        incoming_edges[to_unit].append((from_unit, Fraction(factor)))

    paths = {}
    frontier, length = {target_unit: {Fraction(1)}}, 0
    while frontier:
        paths.update(
            {unit: (length, min(products)) for unit, products in frontier.items()}
        )
        next_frontier = defaultdict(set)
        for unit, products in frontier.items():
            for from_unit, factor in incoming_edges[unit]:
                if from_unit not in paths:
                    # Track both min and max, because a negative factor turns the largest product into the smallest.
                    next_frontier[from_unit] |= {
                        factor * min(products),
                        factor * max(products),
                    }
        frontier, length = next_frontier, length + 1
    return paths


def chained_unit_conversion(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return results that are not screened because they need a multi-step conversion to the report unit.

    The conversion paths depend only on the static unit factor table, so they are computed once and joined as a lookup.
    """
    tables = open_tables(spark, source).for_facility(spec.facility_id)
    conversions = tables.read("unit_factors").select(
        unit_key("from_unit"), unit_key("to_unit"), "factor"
    )
    paths = find_shortest_conversion_paths(
        collect_lookup_rows(conversions), spec.units and spec.units.upper()
    )
    multi_step_paths = [
        {"unit_key": unit, "step_count": length, "total_factor": float(product)}
        for unit, (length, product) in paths.items()
        if length >= 2
    ]
    schema = pa.schema(
        {
            "unit_key": pa.string(),
            "step_count": pa.int32(),
            "total_factor": pa.float64(),
        }
    )
    lookup = tables.broadcast_if_small(
        spark.createDataFrame(pa.Table.from_pylist(multi_step_paths, schema)),
        "unit_factors",
    )
    converted_value = parse_number("result_text").cast("double") * F.col("total_factor")
    return (
        tables.read("results")
        .join(lookup, unit_key("result_unit") == F.col("unit_key"))
        .withColumn("converted_value", converted_value)
        .select(
            "result_id",
            "facility_id",
            "result_unit",
            "step_count",
            "total_factor",
            "converted_value",
        )
    )
