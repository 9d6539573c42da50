"""Identify and report samples in which every result is a non-detect.

Detects are counted in the same aggregation that collects a sample's results, so finding all-non-detect samples
requires neither a second scan nor an anti join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.labels import label_nd_status


def detect_count_aggregates(detect_condition: str = "detected") -> list[Column]:
    """Return per-sample aggregates that count detects, validated non-detects and pending non-detects."""
    return [
        F.expr(f"count_if({detect_condition}) AS detect_count"),
        F.expr(
            "count_if(detect_flag = 'N' AND validated_yn <=> 'Y') AS validated_nondetects"
        ),
        F.expr(
            "count_if(detect_flag = 'N' AND NOT validated_yn <=> 'Y') AS pending_nondetects"
        ),
    ]


def is_all_nondetect(sample_types: Iterable[str] = ("N",)) -> Column:
    """Return whether an aggregated sample is one of `sample_types` and has at least one non-detect and no detects."""
    has_only_nondetects = F.expr(
        "detect_count = 0 AND validated_nondetects + pending_nondetects > 0"
    )
    return has_only_nondetects & F.col("sample_type_code").isin(list(sample_types))


def nondetect_statuses(show_unvalidated: bool) -> Column:
    """Return an array of an aggregated sample's status labels, each with its nonzero `nondetect_count`."""
    statuses = [
        F.struct(
            label_nd_status(F.lit(validated), show_unvalidated).alias("status"),
            F.expr(f"{count_col} AS nondetect_count"),
        )
        for validated, count_col in (
            (True, "validated_nondetects"),
            (False, "pending_nondetects"),
        )
    ]
    return F.filter(F.array(*statuses), lambda status: status["nondetect_count"] > 0)


def get_all_nondetect_samples(
    sample_counts: DataFrame,
    show_unvalidated: bool,
    sample_types: Iterable[str] = ("N",),
) -> DataFrame:
    """Return one row per all-non-detect sample and status. A partially validated sample produces two rows."""
    return sample_counts.filter(is_all_nondetect(sample_types)).select(
        "*", F.inline(nondetect_statuses(show_unvalidated))
    )


def placeholder_rows(
    samples: DataFrame,
    is_eligible: Column,
    name_width: int | None = None,
    label_width: Column | int | None = None,
) -> DataFrame:
    """Keep eligible samples with empty `slots` as placeholders and drop the other samples with empty `slots`.

    `name_width` and `label_width` are the widths used for a placeholder when aligning its location's label text.
    """
    has_no_slots = F.expr("size(slots) = 0")
    widths = {"name_width": name_width, "label_width": label_width}
    return samples.filter(~has_no_slots | is_eligible).withColumns(
        {
            name: F.when(has_no_slots, width).otherwise(F.col(name))
            for name, width in widths.items()
        }
    )
