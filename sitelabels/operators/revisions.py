"""Apply revisions to results idempotently, regardless of arrival order.

A *version* is one state of a result: its fields, the `revision_id` that produced it (null for the original),
`changed_at` and `is_deleted`. A deleted result keeps its version as a tombstone so that a late-arriving older
revision cannot restore it. String values are not normalised here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sitelabels.functions.codes import code
from sitelabels.sources.schemas import RESULT_FIELDS


def is_delete() -> Column:
    return code("change_type") == "DELETE"


def get_original_versions(results: DataFrame) -> DataFrame:
    """Convert the originally loaded results to the version schema."""
    return results.selectExpr(
        *RESULT_FIELDS,
        "CAST(NULL AS BIGINT) AS revision_id",
        "loaded_at AS changed_at",
        "false AS is_deleted",
    )


def get_revised_versions(revisions: DataFrame) -> DataFrame:
    """Convert revision rows to the version schema."""
    flagged = revisions.withColumn("is_deleted", is_delete())
    return flagged.selectExpr(
        *RESULT_FIELDS, "revision_id", "revised_at AS changed_at", "is_deleted"
    )


def latest_versions(versions: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Return each result's latest version by `changed_at`, then `revision_id`, summing the `summed` columns."""
    order_cols = ["changed_at", "revision_id"]
    value_cols = [
        name
        for name in versions.columns
        if name not in ("result_id", *order_cols, *summed)
    ]
    latest = F.expr(f"max(struct({', '.join(order_cols + value_cols)})) AS latest")
    aggregated = versions.groupBy("result_id").agg(
        latest, *(F.sum(name).alias(name) for name in summed)
    )
    return aggregated.selectExpr("result_id", "latest.*", *summed)


def apply_revisions(results: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the current results after applying all the given revisions."""
    return merge_latest_revisions(
        get_original_versions(results), latest_versions(get_revised_versions(revisions))
    )


def merge_latest_revisions(
    originals: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Upsert the latest revisions and drop deleted results. A revision overrides an original regardless of load time."""
    merged = originals.join(latest_revisions, "result_id", "left_anti").unionByName(
        latest_revisions
    )
    return merged.filter("NOT is_deleted").drop("is_deleted")


def surviving_versions(versions: DataFrame, same_result: WindowSpec) -> DataFrame:
    """Window-based `merge_latest_revisions` for a few colocated versions per result. Treats null `is_deleted` as false."""
    order_cols = ["changed_at", "revision_id"]
    value_cols = [name for name in versions.columns if name not in order_cols]
    latest_first_window = same_result.orderBy(
        F.isnull("revision_id"), *map(F.desc, order_cols + value_cols)
    )
    ranked = versions.withColumns(
        {
            "is_latest": F.row_number().over(latest_first_window) == 1,
            "deciding_id": F.first("revision_id").over(latest_first_window),
        }
    )
    current = ranked.filter(
        "IF(revision_id IS NULL, deciding_id IS NULL OR result_id IS NULL, is_latest)"
    )
    return current.filter("is_deleted IS NOT TRUE").drop(
        "is_latest", "deciding_id", "is_deleted"
    )
