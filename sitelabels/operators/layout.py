"""Lay out results as wide-format map labels.

These steps operate on *label rows*, which have header columns plus

- `slots`, an array whose element i is the entry shown in slot i + 1, or null where the row has a gap. A
  placeholder row, which keeps a sample without detects on the map, has no slots;
- `name_width` and `label_width`, the maximum text lengths among the results that the row represents.

Slots are positional: slot 1 holds whichever of a sample's analytes sorts first by name. Label rows stay
compact through every shuffle and are expanded to the report's full width only in the final step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.labels import (
    NO_DETECTIONS,
    NO_VALUE,
    pad_text,
    format_flag_cell,
    highlight_exceedances,
    label_screening_levels,
    format_number_cell,
)
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.governing import severity_sort_key
from sitelabels.operators.hot_groups import join_group_summary, add_row_numbers
from sitelabels.operators.labels import result_label
from sitelabels.operators.nondetects import detect_count_aggregates
from sitelabels.sources.workspace import materialize

# The number of spaces between the longest name at a location and the results next to it.
NAME_GAP = 3

# Maps the six array columns of a wide table to the prefixes of their numbered columns in the flat table.
CELL_COLUMNS = {
    "chem_cells": "chem",
    "label_cells": "result_label",
    "value_cells": "result_value",
    "level_cells": "screening_level",
    "detect_cells": "detect_flag",
    "exceed_cells": "exceed_flag",
}


@dataclass(frozen=True)
class LabelStyle:
    """Formatting options for one report type.

    Attributes:
        header: The columns that precede the cells.
        order: The columns to sort by, nulls first. If empty, rows are left unsorted.
        pad_labels: Whether labels are padded to a common width per location. Names always are.
        placeholder_name: The text that a placeholder row shows in place of each name.
        pad_placeholder: Whether that text is padded like a name.
    """

    header: tuple[str, ...]
    order: tuple[str, ...] = ()
    pad_labels: bool = True
    placeholder_name: str = NO_DETECTIONS
    pad_placeholder: bool = False


def build_slot_entry(
    name_expr: str = "chemical_name", carry: Sequence[Column | str] = ()
) -> Column:
    """Build the struct that a screened result displays in its slot. The leading fields define the slot sort order."""
    return F.struct(
        F.expr("upper(chemical_name) AS sort_name"),
        "cas_rn",
        "result_id",
        F.expr(f"{name_expr} AS name"),
        result_label().alias("label"),
        format_number_cell("result_value").alias("value"),
        label_screening_levels("action_level").alias("level"),
        "detected",
        "exceeds",
        "result_unit",
        *carry,
    )


def _entry_width_aggs() -> list[Column]:
    return [
        F.expr("max(length(entry.name)) AS name_width"),
        F.expr("max(length(entry.label)) AS label_width"),
    ]


def _max_width_aggs() -> list[Column]:
    return [
        F.expr("max(name_width) AS name_width"),
        F.expr("max(label_width) AS label_width"),
    ]


def assign_slots(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Collect each sample's non-null `entry` values into `slots`, and compute any extra aggregates.

    Rows without an entry only contribute to the aggregates, and are combined map-side before the shuffle. The
    collected array holds only what appears in the sample's report row.
    """
    slots = F.expr("sort_array(collect_list(entry)) AS slots")
    return df.groupBy(*keys).agg(slots, *_entry_width_aggs(), *extra_aggs)


def assign_slots_long(
    df: DataFrame, keys: Sequence[str], by_fraction: bool = False
) -> DataFrame:
    """Return one row per `entry` with its `slot`: the long form of `assign_slots`, which never collects a sample.

    A sample without entries gets one row, with `is_placeholder` and its `detect_count_aggregates`. With
    `by_fraction`, slot numbers restart at 1 for each fraction.
    """
    entry_counts = df.groupBy(*keys, "entry").agg(
        *detect_count_aggregates("entry IS NOT NULL")
    )
    count_aggs = [
        F.sum(name).alias(name) for name in entry_counts.columns[len(keys) + 1 :]
    ]
    keyed = entry_counts.withColumn(
        "restart", F.col("entry.fraction") if by_fraction else F.lit("")
    )
    sort_keys = [
        F.isnull("entry"),
        "entry.sort_name",
        "entry.cas_rn",
        "entry.result_id",
    ]
    numbered = add_row_numbers(keyed, ["sample_id", "restart"], sort_keys)

    entries = numbered.filter("entry IS NOT NULL").selectExpr(
        *keys, "entry", "int(row_no) AS slot"
    )
    placeholders = numbered.groupBy(*keys).agg(*count_aggs).filter("detect_count = 0")
    slots = entries.unionByName(placeholders, allowMissingColumns=True)
    return slots.withColumn("is_placeholder", F.isnull("slot"))


def assign_depth_slots(
    df: DataFrame, row_keys: Sequence[str], slot_keys: Sequence[str]
) -> DataFrame:
    """Return one label row per `row_keys`, giving a chemical the same slot in all rows that share `slot_keys`.

    When several results map to one slot, the most severe supplies all its cells. Only distinct names are
    ranked, so each ranking is bounded by the catalogue size however many results a location has.
    """
    keys = list(dict.fromkeys([*row_keys, *slot_keys]))
    most_severe_agg = F.min(
        F.struct(severity_sort_key().alias("severity"), "entry")
    ).alias("best")
    most_severe = materialize(
        df.groupBy(*keys, F.expr("entry.sort_name AS sort_name")).agg(
            most_severe_agg, *_entry_width_aggs()
        )
    )
    names = most_severe.groupBy(*slot_keys).agg(
        F.expr("sort_array(collect_set(sort_name)) AS names")
    )
    slots = names.selectExpr(*slot_keys, "posexplode(names) AS (position, sort_name)")
    ranked = join_group_summary(
        most_severe, slots, [*slot_keys, "sort_name"]
    ).withColumn("slot", F.col("position") + 1)
    collected = ranked.groupBy(*row_keys).agg(
        F.expr("sort_array(collect_list(struct(slot, best))) AS held"),
        *_max_width_aggs(),
    )
    first_in_slot = "get(held, int(array_position(held.slot, slot)) - 1).best.entry"
    slots = F.expr(
        f"transform(sequence(1, array_max(held.slot)), slot -> {first_in_slot})"
    )
    return collected.withColumn("slots", slots).drop("held")


def split_fractions(label_rows: DataFrame) -> DataFrame:
    """Split each sample into one row per fraction (`total_or_dissolved`), with slots restarting at 1."""
    exploded = label_rows.withColumn(
        "total_or_dissolved", F.expr("explode_outer(array_distinct(slots.fraction))")
    )
    return exploded.withColumn(
        "slots", F.expr("filter(slots, entry -> entry.fraction <=> total_or_dissolved)")
    )


def split_units(label_rows: DataFrame) -> DataFrame:
    """Split each label row into one row per unit (`units`). Entries keep their slots, so split rows have gaps."""
    exploded = label_rows.withColumn(
        "units", F.expr("explode_outer(array_distinct(slots.result_unit))")
    )
    return exploded.withColumn(
        "slots",
        F.expr(
            "transform(slots, entry -> IF(entry.result_unit <=> units, entry, NULL))"
        ),
    )


def explode_slots(label_rows: DataFrame) -> DataFrame:
    """Explode label rows to one row per `entry` with its `slot`. A placeholder yields one row with both null."""
    exploded = label_rows.selectExpr(
        "*", "posexplode_outer(slots) AS (position, entry)"
    ).drop("slots")
    without_gaps = exploded.filter("entry IS NOT NULL OR position IS NULL")
    return without_gaps.selectExpr(
        "*", "position + 1 AS slot", "position IS NULL AS is_placeholder"
    ).drop("position")


def compute_max_text_widths(
    label_rows: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum name and label widths at each location, across all its samples and dates."""
    return (
        label_rows.filter("sys_loc_code IS NOT NULL")
        .groupBy(*scope_keys, *LOCATION_KEYS)
        .agg(*_max_width_aggs())
    )


def add_location_widths(
    label_rows: DataFrame,
    location_attrs: DataFrame | None,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's text widths with its location's maximums, and join `location_attrs` if provided.

    Rows without a location get null widths and stay unpadded.
    """
    keys = [*scope_keys, *LOCATION_KEYS]
    widths = compute_max_text_widths(label_rows, scope_keys)
    locations = (
        widths if location_attrs is None else widths.join(location_attrs, keys, "left")
    )
    return join_group_summary(
        label_rows.drop("name_width", "label_width"), locations, keys, "left"
    )


def required_slot_count(slots_col: str = "slots") -> Column:
    """Return an aggregate over label rows for the number of slots that their report needs, which is at least 1."""
    return F.expr(f"greatest(max(size({slots_col})), 1)")


def pivot_slots(aligned_rows: DataFrame, style: LabelStyle) -> DataFrame:
    """Add `is_placeholder` and the six arrays of text cells, each the same length as the row's `slots`.

    A placeholder row gets one cell per array.
    """
    name_width = F.expr(f"name_width + {NAME_GAP}")
    is_placeholder = F.expr("size(slots) = 0")
    empty = F.lit("")

    def build_cells(
        format_entry: Callable[[Column], Column], placeholder_text: Column = empty
    ) -> Column:
        entry_cells = F.transform(
            "slots",
            lambda entry: F.when(F.isnull(entry), empty).otherwise(format_entry(entry)),
        )
        return F.when(is_placeholder, F.array(placeholder_text)).otherwise(entry_cells)

    def format_label(entry: Column) -> Column:
        text = (
            pad_text(entry["label"], F.col("label_width"))
            if style.pad_labels
            else entry["label"]
        )
        return highlight_exceedances(text, entry["exceeds"])

    placeholder_name = F.lit(style.placeholder_name)
    if style.pad_placeholder:
        placeholder_name = pad_text(placeholder_name, name_width)
    return aligned_rows.withColumns(
        {
            "is_placeholder": is_placeholder,
            "chem_cells": build_cells(
                lambda entry: pad_text(entry["name"], name_width), placeholder_name
            ),
            "label_cells": build_cells(format_label, F.lit(NO_VALUE)),
            "value_cells": build_cells(lambda entry: entry["value"]),
            "level_cells": build_cells(lambda entry: entry["level"]),
            "detect_cells": build_cells(
                lambda entry: format_flag_cell(entry["detected"])
            ),
            "exceed_cells": build_cells(
                lambda entry: format_flag_cell(entry["exceeds"])
            ),
        }
    )


def pad_slots(wide_df: DataFrame, slot_count: int) -> DataFrame:
    """Pad the cell arrays to `slot_count` with empty cells, or by repeating a placeholder row's text."""
    padding_template = "array_repeat(IF(is_placeholder, {0}[0], ''), {1} - size({0}))"
    return wide_df.withColumns(
        {
            name: F.expr(f"concat({name}, {padding_template.format(name, slot_count)})")
            for name in CELL_COLUMNS
        }
    )


def flatten_slots(wide_df: DataFrame, slot_count: int) -> DataFrame:
    """Flatten the cell arrays into six numbered columns per slot, the format that mapping software reads."""
    header_cols = [name for name in wide_df.columns if name not in CELL_COLUMNS]
    slot_exprs = [
        f"{name}[{i}] AS {prefix}_{i + 1}"
        for i in range(slot_count)
        for name, prefix in CELL_COLUMNS.items()
    ]
    return wide_df.selectExpr(*header_cols, *slot_exprs)


def nest_slots(flat_df: DataFrame) -> DataFrame:
    """Combine the numbered slot columns back into cell arrays. This is the inverse of `flatten_slots`."""
    columns = flat_df.columns
    header_cols = columns[: columns.index("chem_1")]
    slots = range(1, (len(columns) - len(header_cols)) // len(CELL_COLUMNS) + 1)
    array_exprs = [
        f"array({', '.join(f'{prefix}_{i}' for i in slots)}) AS {name}"
        for name, prefix in CELL_COLUMNS.items()
    ]
    return flat_df.selectExpr(*header_cols, *array_exprs)


def unpivot_slots(wide_df: DataFrame) -> DataFrame:
    """Unpivot each wide row to one row per `slot`, including unused slots, with six cells in place of the arrays."""
    cells = F.arrays_zip(*CELL_COLUMNS)
    exploded = wide_df.select(
        *wide_df.drop(*CELL_COLUMNS).columns, F.posexplode(cells).alias("slot", "cells")
    )
    cell_cols = {
        prefix: F.col(f"cells.{name}") for name, prefix in CELL_COLUMNS.items()
    }
    return exploded.withColumns({"slot": F.col("slot") + 1, **cell_cols}).drop("cells")


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` ascending with nulls first, or return the input unchanged if there are no keys."""
    return df.orderBy(*keys) if keys else df
