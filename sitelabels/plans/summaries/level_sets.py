"""Screen the same results against multiple action level sets in a single pass."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.numbers import as_double
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.screening import (
    exceeds_level,
    flag_exceedances,
    join_screening_levels,
    convert_action_levels,
)
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.sources.workspace import materialize
from sitelabels.spec import WATER, ReportSpec


def all_level_sets_screening(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Count exceedances per facility and analyte for every level set, ignoring `spec.level_set`."""
    tables = open_tables(spark, source)
    levels_df = convert_action_levels(
        tables.read("action_levels"), tables.lookup("unit_factors"), F.lit(spec.units)
    )
    joined_df = join_screening_levels(
        stages.get_converted_results(tables, spec),
        tables.broadcast_if_small(levels_df, "action_levels"),
    )
    screened_df = flag_exceedances(
        joined_df.filter("result_value IS NOT NULL AND action_level IS NOT NULL")
    )

    group_keys = ["facility_id", "action_level_code", "cas_rn"]
    # Null out the location and sample of non-exceeding rows so partial aggregation combines them before the shuffle.
    sample_counts_df = screened_df.groupBy(
        *group_keys,
        F.expr("IF(exceeds, sys_loc_code, NULL) AS exceeding_location"),
        F.expr("IF(exceeds, sample_id, NULL) AS exceeding_sample"),
    ).agg(F.count("*").alias("results"))
    return sample_counts_df.groupBy(*group_keys).agg(
        F.expr("sum(results) AS compared_count"),
        F.expr("sum(IF(exceeding_sample IS NULL, 0, results)) AS exceed_count"),
        F.expr("count(exceeding_sample) AS exceeding_samples"),
        F.expr("count(DISTINCT exceeding_location) AS exceeding_locations"),
    )


def level_set_change_impact(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = WATER,
    old_level_set: str = "WATER-2016",
) -> DataFrame:
    """Return the results whose exceedance flag changes when `spec.level_set` replaces `old_level_set`.

    `location_changes` is true if the analyte exceeds at that location under exactly one of the two level sets.
    """
    tables = open_tables(spark, source)
    results_df = stages.get_converted_results(tables, spec).filter("detected")
    for version, level_set in (("old", old_level_set), ("new", spec.level_set)):
        levels_df = stages.load_screening_levels(
            tables, replace(spec, level_set=level_set)
        )
        results_df = join_screening_levels(
            results_df, levels_df.withColumnRenamed("action_level", f"{version}_level")
        )
        results_df = results_df.withColumn(
            f"exceeds_{version}", exceeds_level(f"{version}_level")
        )

    group_keys = [*LOCATION_KEYS, "cas_rn"]
    numeric_cols = ["result_value", "old_level", "new_level"]
    flagged_df = results_df.filter("exceeds_old OR exceeds_new")
    flagged_df = materialize(
        flagged_df.select(
            "result_id",
            *group_keys,
            *map(as_double, numeric_cols),
            "exceeds_old",
            "exceeds_new",
        )
    )
    summary_df = flagged_df.groupBy(*group_keys).agg(
        F.expr("bool_or(exceeds_old) != bool_or(exceeds_new) AS under_one_set")
    )
    return join_group_summary(
        flagged_df.filter("exceeds_old != exceeds_new"), summary_df, group_keys
    ).selectExpr(
        "result_id",
        *group_keys,
        *numeric_cols,
        "IF(exceeds_new, 'newly_exceeding', 'no_longer_exceeding') AS change_kind",
        "sys_loc_code IS NOT NULL AND under_one_set AS location_changes",
    )
