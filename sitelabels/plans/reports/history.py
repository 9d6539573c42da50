"""Labels that show each location's results over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.numbers import as_double
from sitelabels.keys import LOCATION_KEYS, SERIES_KEYS
from sitelabels.operators.governing import governing_sort_key
from sitelabels.operators.labels import (
    LABEL_INPUT_COLUMNS,
    format_result_labels,
    label_cell,
)
from sitelabels.operators.results import join_analytes, join_coordinates
from sitelabels.operators.screening import flag_exceedances
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import WATER, ReportSpec


def _with_label_cell(screened_df: DataFrame) -> DataFrame:
    return format_result_labels(screened_df).withColumn("label_cell", label_cell())


def _summarise_result_column(series_df: DataFrame, result_col: str) -> DataFrame:
    """Replace a full result struct with a struct of its `sample_day`, `label_cell` and `exceeds`."""
    labelled_df = _with_label_cell(
        flag_exceedances(series_df.select("*", f"{result_col}.*"))
    )
    return labelled_df.withColumn(
        result_col, F.struct("sample_day", "label_cell", "exceeds")
    ).select(*series_df.columns)


def latest_and_peak_labels(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return the latest result and historical maximum for each analyte and fraction ever detected at a location."""
    tables = open_tables(spark, source)
    result_struct = F.struct(
        "sample_day", "result_value", "detected", *LABEL_INPUT_COLUMNS
    ).alias("result")
    day_desc_key = -F.unix_date("sample_day")
    candidates_df = stages.filter_located_and_dated(
        stages.get_comparable_results(tables, spec)
    ).withColumns(
        {
            "latest": F.struct(day_desc_key, governing_sort_key(), result_struct),
            "peak": F.when(
                F.col("detected"),
                F.struct(
                    -F.col("result_value"), day_desc_key, "result_id", result_struct
                ),
            ),
        }
    )
    series_df = candidates_df.groupBy(*SERIES_KEYS).agg(
        F.expr("bigint(size(collect_set(sample_day))) AS day_count"),
        F.expr("min(latest).result AS latest"),
        F.expr("min(peak).result AS peak"),
    )
    detected_df = stages.with_action_level(
        series_df.filter("peak IS NOT NULL"), tables, spec
    )
    labelled_df = join_analytes(
        _summarise_result_column(
            _summarise_result_column(detected_df, "latest"), "peak"
        ),
        tables.lookup("analytes"),
    )
    return join_coordinates(labelled_df, stages.load_coordinates(tables, spec)).select(
        *SERIES_KEYS,
        "chemical_name",
        as_double("x_coord"),
        as_double("y_coord"),
        "day_count",
        F.expr("latest.sample_day AS latest_day"),
        F.expr("latest.label_cell AS latest_label"),
        F.expr("latest.exceeds AS exceeds_now"),
        F.expr("peak.sample_day AS peak_day"),
        F.expr("peak.label_cell AS peak_label"),
    )


def task_history_labels(
    spark: SparkSession, source: Source, spec: ReportSpec = WATER
) -> DataFrame:
    """Return one row per location, detected analyte and fraction, with one label cell per task (sampling event)."""
    tables = open_tables(spark, source)
    daily_df = stages.get_daily_results(
        tables, spec, ["task_code", *LABEL_INPUT_COLUMNS]
    )
    daily_df = _with_label_cell(stages.with_exceedance_flag(daily_df, tables, spec))
    # Each series' `days` array is sorted so that a task's first element is its governing result.
    first_per_task_expr = "filter(days, (day, i) -> NOT day.task_code <=> get(days, i - 1).task_code) AS cells"
    series_df = (
        daily_df.withColumn(
            "day", F.struct("task_code", governing_sort_key(), "label_cell")
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.bool_or("detected").alias("ever_detected"),
            F.sort_array(F.collect_list("day")).alias("days"),
        )
        .selectExpr("*", first_per_task_expr)
        .selectExpr(
            *SERIES_KEYS,
            "ever_detected",
            "cells.task_code AS tasks",
            "cells.label_cell AS labels",
        )
    )
    # The collected list is bounded: at most one element per catalogued analyte and fraction at each location.
    locations_df = series_df.groupBy(*LOCATION_KEYS).agg(
        F.expr("sort_array(array_distinct(flatten(collect_set(tasks)))) AS task_codes"),
        F.expr(
            "collect_list(IF(ever_detected, struct(cas_rn, match_fraction, tasks, labels), NULL)) AS lines"
        ),
    )
    task_label_expr = "coalesce(get(labels, int(array_position(tasks, task)) - 1), '')"
    return join_analytes(
        locations_df.select(*LOCATION_KEYS, "task_codes", F.inline("lines")),
        tables.lookup("analytes"),
    ).select(
        *SERIES_KEYS,
        "chemical_name",
        "task_codes",
        F.expr(f"transform(task_codes, task -> {task_label_expr}) AS label_cells"),
    )
