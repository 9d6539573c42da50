"""Tests comparing the skew-handling operators with plain window functions, with hot groups split into slices."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitelabels.operators.hot_groups import (
    join_group_summary,
    compute_median_bounds,
    add_row_numbers,
    add_running_totals,
)
from tests.support.compare import assert_same_rows, get_executed_plan, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    groups = (
        ["hot"] * 600
        + [None] * 201
        + [f"small-{i % 37}" for i in range(100)]
        + ["single"]
    )
    rows = [
        (group, position, rng.randrange(300)) for position, group in enumerate(groups)
    ]
    return spark.createDataFrame(rows, "site string, position long, amount long")


def test_running_totals_split_hot_group_across_slices(skewed):
    totals_df = add_running_totals(skewed, ["site"], ["position"], ["amount"])
    site_window = Window.partitionBy("site")
    expected = skewed.withColumns(
        {
            "running_amount": F.sum("amount").over(site_window.orderBy("position")),
            "total_amount": F.sum("amount").over(site_window),
        }
    )
    assert_same_rows(totals_df.select(*expected.columns), expected)
    assert totals_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 300


def test_row_numbers_support_descending_order(skewed):
    order_by = [F.desc("amount"), "position"]
    expected = skewed.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("site").orderBy(*order_by))
    )
    assert_same_rows(
        add_row_numbers(skewed, ["site"], order_by).select(*expected.columns), expected
    )


def test_median_bounds_match_low_and_high_medians(skewed):
    amounts_by_site = {}
    for site, amount in to_sorted_rows(skewed, "site", "amount"):
        amounts_by_site.setdefault(site, []).append(amount)
    bounds_df = compute_median_bounds(
        skewed.groupBy("site", "amount").count(), ["site"], "amount", "count"
    )
    assert set(to_sorted_rows(bounds_df)) == {
        (site, statistics.median_low(values), statistics.median_high(values))
        for site, values in amounts_by_site.items()
    }


def test_join_group_summary_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, numPartitions=8).withColumn(
        "site", F.expr("IF(id % 10 = 0, id, -1)")
    )
    joined_df = join_group_summary(df, df.groupBy("site").count(), ["site"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)
