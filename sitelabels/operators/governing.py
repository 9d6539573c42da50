"""Deduplicate results by selecting one governing result among duplicates, reruns and reloaded rows.

The governing result is the highest detect or, if there are no detects, the non-detect with the lowest limit. Each
reduction uses an aggregate rather than a window, so very large groups are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def governing_value(among: str = "true") -> Column:
    """Return an aggregate expression for the governing value of the rows matching the SQL predicate `among`."""
    highest_detect = f"max(IF(({among}) AND detected, result_value, NULL))"
    lowest_limit = f"min(IF(({among}) AND NOT detected, result_value, NULL))"
    return F.expr(f"coalesce({highest_detect}, {lowest_limit})")


def governing_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the governing `result_value` and its `detected` flag."""
    return df.groupBy(*keys).agg(
        governing_value().alias("result_value"), F.bool_or("detected").alias("detected")
    )


def governing_sort_key(extra_cols: Sequence[str] = ()) -> Column:
    """Return a struct that sorts the governing result first, breaks ties by lowest id, and includes `extra_cols`."""
    signed_value = F.expr("IF(detected, -result_value, result_value) AS signed_value")
    return F.struct(
        F.expr("NOT detected AS undetected"), signed_value, "result_id", *extra_cols
    )


def select_governing_results(
    df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `governing_values`, but also return the governing row's `result_id` and `extra_cols`.

    `candidate_count` is the number of input rows for the key.
    """
    governing_df = df.groupBy(*keys).agg(
        F.min(governing_sort_key(extra_cols)).alias("best"),
        F.count("*").alias("candidate_count"),
    )
    return governing_df.selectExpr(
        *keys,
        "IF(best.undetected, best.signed_value, -best.signed_value) AS result_value",
        "NOT best.undetected AS detected",
        *(f"best.{name}" for name in ["result_id", *extra_cols]),
        "candidate_count",
    )


def severity_sort_key() -> Column:
    """Return a sort key for picking one result to display: exceedances, then detects, highest value and lowest id."""
    return F.expr("""named_struct(
            'below_level', NOT exceeds,
            'undetected', NOT detected,
            'no_value', result_value IS NULL,
            'negated_value', -result_value,
            'result_id', result_id)""")
