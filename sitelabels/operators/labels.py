"""Format screened results as label text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.labels import (
    clean_qualifiers,
    format_flag_cell,
    highlight_exceedances,
    label_screening_levels,
    format_number_cell,
)
from sitelabels.functions.numbers import add_thousands_separators, format_plain_decimal

# The columns that `result_label` reads, in addition to `result_value`.
LABEL_INPUT_COLUMNS = [
    "result_text",
    "converted",
    "detect_flag",
    "reporting_qualifier",
    "interpreted_qualifiers",
]


def result_label() -> Column:
    """Return label text such as `< 1,234.5 J`, or null for a result without text.

    Unless the value was converted, the laboratory's digits are kept to preserve significant figures (`0.90` vs `0.9`).
    """
    reported_text = F.trim("result_text")
    digits = F.when(F.col("converted"), format_plain_decimal("result_value")).otherwise(
        reported_text
    )
    value_text = F.when(F.isnull("result_value"), reported_text).otherwise(
        add_thousands_separators(digits)
    )
    nondetect_prefix = F.expr("IF(detect_flag = 'N', '<', NULL)")
    qualifier = clean_qualifiers("reporting_qualifier", "interpreted_qualifiers")
    return F.when(
        reported_text != "", F.concat_ws(" ", nondetect_prefix, value_text, qualifier)
    )


def label_cell() -> Column:
    """Return a screened result's unpadded label: bold for an exceedance, and empty if the result has no text."""
    return highlight_exceedances("result_label", "exceeds")


def format_result_labels(df: DataFrame) -> DataFrame:
    """Add `result_label` to measured results."""
    return df.withColumn("result_label", result_label())


def format_result_cells(screened_df: DataFrame) -> DataFrame:
    """Add `result_label` and the five text cells displayed next to a result's name."""
    return format_result_labels(screened_df).withColumns(
        {
            "label_cell": label_cell(),
            "value_cell": format_number_cell("result_value"),
            "level_cell": label_screening_levels("action_level"),
            "detect_cell": format_flag_cell("detected"),
            "exceed_cell": format_flag_cell("exceeds"),
        }
    )
