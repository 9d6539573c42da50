"""Kaplan-Meier mean concentrations for left-censored data, where a non-detect gives only an upper limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import add_running_totals


def compute_kaplan_meier_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `value_count`, `detect_count`, `km_mean` and `half_limit_mean` for each group with at least one detect.

    In ascending order, each detected value moves the running mean toward itself, weighted by its share of the
    rows at or below it. These updates are affine, so they are composed within slices and then across slices.
    """
    histogram = df.groupBy(*keys, "result_value").agg(
        F.count("*").alias("rows"), F.count_if("detected").alias("detects")
    )
    cumulative = add_running_totals(
        histogram, keys, ["result_value"], ["rows", "detects"]
    ).filter("total_detects > 0")
    steps = cumulative.selectExpr(
        *keys,
        "slice",
        "result_value",
        "rows AS value_count",
        "detects AS detect_count",
        "double(result_value) * (rows + detects) / 2 AS half_limit_sum",
        # Assign all probability mass below the lowest detect to that detect.
        "IF(detects > 0 AND detects = running_detects, 1D, detects / running_rows) AS pull",
    ).withColumns(
        {"gain": F.expr("pull * double(result_value)"), "keep": F.expr("1 - pull")}
    )
    composed = _compose_affine_steps(
        _compose_affine_steps(steps, [*keys, "slice"], "result_value"), keys, "slice"
    )
    return composed.selectExpr(
        *keys,
        "value_count",
        "detect_count",
        "gain AS km_mean",
        "half_limit_sum / value_count AS half_limit_mean",
    )


def _compose_affine_steps(
    steps: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compose each group's steps `mean -> keep * mean + gain` into a single step, and sum their counts."""
    later_steps_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        steps.withColumn("kept_later", F.product("keep").over(later_steps_window))
        .groupBy(*keys)
        .agg(
            F.expr("sum(gain * coalesce(kept_later, 1)) AS gain"),
            F.product("keep").alias("keep"),
            *(
                F.sum(name).alias(name)
                for name in ("value_count", "detect_count", "half_limit_sum")
            ),
        )
    )
