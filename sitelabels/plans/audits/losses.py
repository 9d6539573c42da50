"""Audits of the rows that are excluded from the map reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.functions.codes import join_codes
from sitelabels.keys import LOCATION_KEYS, MEMBER_KEYS
from sitelabels.operators.results import normalize_fraction
from sitelabels.operators.selection import (
    in_tasks,
    is_field_sample,
    is_reportable,
    is_target,
)
from sitelabels.plans.core import stages
from sitelabels.sources.schemas import TABLES
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import VOLATILES, WATER, ReportSpec

# Relationship name -> (child table, parent table, foreign key column).
FOREIGN_KEYS = {
    "result_test": ("results", "tests", "test_id"),
    "result_analyte": ("results", "analytes", "cas_rn"),
    "test_sample": ("tests", "samples", "sample_id"),
    "sample_location": ("samples", "locations", "sys_loc_code"),
    "coordinate_location": ("coordinates", "locations", "sys_loc_code"),
    "location_area": ("locations", "subfacilities", "subfacility_code"),
}


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned foreign keys per facility for each join used by the reports."""
    tables = open_tables(spark, source)

    def check_foreign_key(
        fk_name: str, child_table: str, parent_table: str, fk_column: str
    ) -> DataFrame:
        join_keys = (
            ["facility_id", fk_column]
            if "facility_id" in TABLES[parent_table]
            else [fk_column]
        )
        key_counts = (
            tables.read(child_table)
            .groupBy("facility_id", fk_column)
            .agg(F.count("*").alias("uses"))
        )
        return key_counts.join(
            tables.lookup(parent_table).selectExpr(*join_keys, "true AS found"),
            join_keys,
            "left",
        ).selectExpr(
            f"'{fk_name}' AS link",
            "facility_id",
            "uses",
            f"{fk_column} IS NULL AS is_null",
            f"{fk_column} IS NOT NULL AND found IS NULL AS is_broken",
        )

    fk_checks = reduce(
        DataFrame.unionByName,
        (
            check_foreign_key(fk_name, *fk_def)
            for fk_name, fk_def in FOREIGN_KEYS.items()
        ),
    )
    return fk_checks.groupBy("link", "facility_id").agg(
        F.expr("sum(uses) AS child_rows"),
        F.expr("sum(IF(is_null, uses, 0)) AS null_rows"),
        F.expr("sum(IF(is_broken, uses, 0)) AS broken_rows"),
        F.expr("count_if(is_broken) AS broken_keys"),
    )


def selection_funnel(
    spark: SparkSession, source: Source, spec: ReportSpec = VOLATILES
) -> DataFrame:
    """Count results by the first detects report rule they fail, or as `listed` if they pass every rule."""
    tables = open_tables(spark, source).for_facility(spec.facility_id)
    samples = tables.read("samples").select(
        "sample_id",
        "facility_id",
        F.lit(True).alias("has_sample"),
        in_tasks(spec.tasks).alias("in_tasks"),
        is_field_sample().alias("is_field_sample"),
    )
    tests = normalize_fraction(tables.read("tests")).withColumn("has_test", F.lit(True))
    members = (
        stages.load_group_members(tables, spec)
        .selectExpr(*MEMBER_KEYS, "true AS is_member")
        .distinct()
    )
    joined = (
        tables.read("results")
        .join(
            tests.join(samples, ["sample_id", "facility_id"], "left"),
            ["test_id", "facility_id"],
            "left",
        )
        .join(
            tables.lookup("analytes").selectExpr("cas_rn", "true AS is_known"),
            "cas_rn",
            "left",
        )
        .join(tables.broadcast_if_small(members, "method_groups"), MEMBER_KEYS, "left")
    )
    requirements = {
        "no_test": F.col("has_test"),
        "no_sample": F.col("has_sample"),
        "unknown_analyte": F.col("is_known"),
        "no_task": F.col("in_tasks"),
        "sample_type": F.col("is_field_sample"),
        "not_reportable": is_reportable(spec.reportable),
        "not_target": is_target(),
        "not_in_group": F.col("is_member"),
        "not_detected": F.expr("detect_flag = 'Y'"),
    }
    failure_reasons = [
        F.when(~condition.eqNullSafe(True), outcome)
        for outcome, condition in requirements.items()
    ]
    counts = joined.groupBy(
        "facility_id", F.coalesce(*failure_reasons, F.lit("listed")).alias("outcome")
    ).agg(F.count("*").alias("result_count"))
    facility_total = F.sum("result_count").over(Window.partitionBy("facility_id"))
    return counts.withColumn("share", F.col("result_count") / facility_total)


def unmapped_locations(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return locations that cannot be mapped, with the cause and their sample, detect and exceedance counts."""
    tables = open_tables(spark, source).for_facility(spec.facility_id)
    valid_coordinates = stages.load_coordinates(tables, spec).dropna()
    unmapped_tables = tables.where_samples(
        lambda samples: samples.join(valid_coordinates, LOCATION_KEYS, "left_anti")
    )
    counts = (
        stages.get_screened_results(unmapped_tables, spec)
        .groupBy(*LOCATION_KEYS)
        .agg(
            F.count_distinct("sample_id").alias("sample_count"),
            F.count_if("detected").alias("detect_count"),
            F.count_if("exceeds").alias("exceed_count"),
        )
    )
    is_requested_type = F.col("coord_type_code").eqNullSafe(spec.coord_type)
    other_types = join_codes(
        F.collect_set(F.when(~is_requested_type, F.col("coord_type_code")))
    )
    coord_types = (
        tables.read("coordinates")
        .groupBy(*LOCATION_KEYS)
        .agg(
            F.bool_or(is_requested_type).alias("has_type"),
            other_types.alias("other_types"),
        )
    )
    return counts.join(coord_types, LOCATION_KEYS, "left").selectExpr(
        *LOCATION_KEYS,
        """CASE WHEN sys_loc_code IS NULL THEN 'no_location_code'
                WHEN has_type IS NULL THEN 'no_coordinates'
                WHEN NOT has_type THEN 'other_type_only'
                ELSE 'bad_number' END AS cause""",
        "coalesce(other_types, '') AS other_types",
        "sample_count",
        "detect_count",
        "exceed_count",
    )
