"""Resolve and validate the parameters of saved report requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import split_codes, unit_key
from sitelabels.keys import MEMBER_KEYS
from sitelabels.operators.results import normalize_fraction
from sitelabels.operators.selection import (
    explode_code_list,
    add_member_display_names,
    assign_task_ids,
    select_tasks,
)
from sitelabels.sources.tables import LabTables, Source, open_tables

REPORT_KINDS = ("DETECTS", "SUBFACILITY", "FRACTION", "DEPTH")


def _read_for_requested_facilities(
    tables: LabTables, table_name: str, requests: DataFrame
) -> DataFrame:
    return tables.read(table_name).join(requests, "facility_id", "left_semi")


def join_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each row to every request that matches its facility and task. A null task list matches all tasks."""
    task_filters = requests.select(
        "request_id", "facility_id", split_codes("task_codes").alias("listed")
    )
    joined = df.filter("task_code IS NOT NULL").join(task_filters, "facility_id")
    return joined.filter("listed IS NULL OR array_contains(listed, task_code)").drop(
        "listed"
    )


def resolve_members(tables: LabTables, requests: DataFrame) -> DataFrame:
    """Return each request's distinct group members, filtered by its chemical list, with `display_name`."""
    members = add_member_display_names(
        tables.read("method_groups"), tables.lookup("analytes")
    )
    chemical_filters = requests.select(
        "request_id", "grp_name", split_codes("chemical_names").alias("listed")
    )
    selected_members = members.join(chemical_filters, "grp_name").filter(
        "listed IS NULL OR array_contains(listed, upper(display_name))"
    )
    return (
        selected_members.withColumnRenamed("fraction", "match_fraction")
        .select("request_id", *MEMBER_KEYS, "display_name")
        .distinct()
    )


def request_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sampling events selected by each saved request, numbered in task code order."""
    tables = open_tables(spark, source)
    requests = tables.lookup("report_requests")
    available_tasks = select_tasks(
        _read_for_requested_facilities(tables, "samples", requests)
    )
    tasks = assign_task_ids(
        join_requests(available_tasks, requests), within="request_id"
    )
    return tasks.select("request_id", "task_code", "task_id", "sample_count")


def request_group_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the group members selected by each saved request, with their result counts at the request's facility."""
    tables = open_tables(spark, source)
    requests = tables.lookup("report_requests")
    tests = normalize_fraction(
        _read_for_requested_facilities(tables, "tests", requests)
    )
    result_counts = (
        _read_for_requested_facilities(tables, "results", requests)
        .join(tests, ["test_id", "facility_id"])
        .groupBy("facility_id", *MEMBER_KEYS)
        .agg(F.count("*").alias("result_count"))
    )
    members = resolve_members(tables, requests).join(
        requests.select("request_id", "facility_id"), "request_id"
    )
    return members.join(
        result_counts, ["facility_id", *MEMBER_KEYS], "left"
    ).selectExpr(
        "request_id",
        "analytic_method",
        "match_fraction AS fraction",
        "cas_rn",
        "display_name",
        "coalesce(result_count, 0) AS result_count",
    )


def request_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per request validation error, since a mistyped parameter silently produces an empty or unflagged map."""
    tables = open_tables(spark, source)
    requests = tables.read("report_requests")
    requests_lookup = tables.lookup("report_requests")
    tasks = (
        _read_for_requested_facilities(tables, "samples", requests_lookup)
        .select("facility_id", "task_code")
        .distinct()
    )
    coord_types = (
        _read_for_requested_facilities(tables, "coordinates", requests_lookup)
        .select("facility_id", "coord_type_code")
        .distinct()
    )
    members = add_member_display_names(
        tables.read("method_groups"), tables.lookup("analytes")
    )
    target_units = tables.lookup("unit_factors").select(
        unit_key("to_unit").alias("units")
    )

    def find_unmatched(
        problem: str,
        requested_df: DataFrame,
        reference_df: DataFrame,
        join_keys: list[str],
        item: str = "''",
    ) -> DataFrame:
        unmatched = requested_df.join(reference_df, join_keys, "left_anti")
        return unmatched.selectExpr(
            "request_id", f"'{problem}' AS problem", f"{item} AS item"
        )

    is_known_kind = F.coalesce(F.col("report_kind").isin(*REPORT_KINDS), F.lit(False))
    checks = [
        requests.filter(~is_known_kind).selectExpr(
            "request_id", "'unknown_kind' AS problem", "'' AS item"
        ),
        find_unmatched("unknown_facility", requests, tasks, ["facility_id"]),
        find_unmatched(
            "unknown_group", requests, tables.lookup("method_groups"), ["grp_name"]
        ),
        find_unmatched(
            "unknown_level_set",
            requests,
            tables.lookup("action_levels"),
            ["action_level_code"],
        ),
        find_unmatched(
            "unknown_coord_type",
            requests,
            coord_types,
            ["facility_id", "coord_type_code"],
        ),
        find_unmatched(
            "unknown_unit",
            requests.withColumn("units", unit_key("units")),
            target_units,
            ["units"],
        ),
        find_unmatched(
            "unknown_task",
            explode_code_list(requests, "task_codes", "task_code"),
            tasks,
            ["facility_id", "task_code"],
            item="task_code",
        ),
        find_unmatched(
            "unknown_chemical",
            explode_code_list(requests, "chemical_names", "chemical"),
            members.selectExpr("grp_name", "upper(display_name) AS chemical"),
            ["grp_name", "chemical"],
            item="chemical",
        ),
    ]
    return reduce(DataFrame.unionByName, checks)
