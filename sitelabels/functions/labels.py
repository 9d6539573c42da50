"""Column expressions for formatting map label text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelabels.functions.numbers import as_column, format_plain_decimal

# Fixed label strings and formats that map templates rely on.
DATE_FORMAT = "MM/dd/yyyy"
BOLD_TAG = "bol"
NO_LEVEL = "NL"
NO_VALUE = "--"
NO_DETECTIONS = "No Detections"
ALL_NONDETECT = "All ND"
NOT_YET_AVAILABLE = "Data not yet available"
DUPLICATE_LABEL = "(dup)"
PRIMARY_LABEL = "primary"


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_qualifiers(reporting: Column | str, interpreted: Column | str) -> Column:
    """Return the laboratory's qualifier without its bias signs (+/-), falling back to the validator's qualifier."""
    return F.coalesce(
        blank_to_null(F.translate(reporting, "+-", "")), blank_to_null(interpreted)
    )


def highlight_exceedances(
    label: Column | str, exceeds: Column | str, tag: str = BOLD_TAG
) -> Column:
    """Wrap the label in markup tags if it is an exceedance. A null label becomes an empty string."""
    tagged_label = F.concat(F.lit(f"<{tag}>"), label, F.lit(f"</{tag}>"))
    return F.coalesce(F.when(as_column(exceeds), tagged_label), label, F.lit(""))


def format_number_cell(value: Column | str) -> Column:
    """Format a number as cell text, or an empty string if it is null."""
    return F.coalesce(format_plain_decimal(value), F.lit(""))


def label_screening_levels(level: Column | str) -> Column:
    """Format a screening level as cell text, or `NL` (not listed) if it is null."""
    return F.coalesce(format_plain_decimal(level), F.lit(NO_LEVEL))


def format_flag_cell(flag: Column | str) -> Column:
    return F.when(as_column(flag), "1").otherwise("0")


def format_sample_dates(date: Column | str) -> Column:
    return F.date_format(date, DATE_FORMAT)


def label_sample_type(sample_type_code: Column | str) -> Column:
    """Label field duplicates as such, and every other sample type, including null, as primary."""
    return F.when(as_column(sample_type_code) == "FD", DUPLICATE_LABEL).otherwise(
        PRIMARY_LABEL
    )


def label_nd_status(validated: Column, show_unvalidated: bool) -> Column:
    """Label a sample with no detections. Unvalidated data gets a placeholder if hidden, and null if shown."""
    return F.when(validated, NO_DETECTIONS).otherwise(
        None if show_unvalidated else NOT_YET_AVAILABLE
    )


def label_depth_intervals(
    start: Column | str, end: Column | str, unit: Column | str | None = None
) -> Column:
    """Format depths as `2.5-10`, or `2.5-10 (ft)` with a unit. Omits a null depth; returns null if both are null."""
    interval = F.nullif(
        F.concat_ws("-", format_plain_decimal(start), format_plain_decimal(end)),
        F.lit(""),
    )
    if unit is None:
        return interval
    return F.concat(
        interval, F.coalesce(F.concat(F.lit(" ("), unit, F.lit(")")), F.lit(""))
    )


def truncate_text(text: Column | str, width: int) -> Column:
    return F.substring(text, 1, width)


def pad_text(text: Column, width: Column) -> Column:
    """Right-pad text to the given width, or leave it unchanged if the width is null."""
    return F.coalesce(F.rpad(text, width, " "), text)
