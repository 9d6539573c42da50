"""Logic shared by the four label reports for converting label rows into output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.labels import format_sample_dates, label_sample_type
from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.layout import (
    CELL_COLUMNS,
    LabelStyle,
    add_location_widths,
    pad_slots,
    flatten_slots,
    required_slot_count,
    sort_report,
    pivot_slots,
)
from sitelabels.operators.selection import join_tasks, assign_task_ids, select_tasks
from sitelabels.sources.tables import LabTables
from sitelabels.spec import ReportSpec

# Sample-level header columns. `sample_id` comes first to keep sorting by these columns cheap.
SAMPLE_HEADER = [
    "sample_id",
    "facility_id",
    "sys_loc_code",
    "task_code",
    "sys_sample_code",
    "sample_type_code",
    "sample_date",
]


def format_headers(df: DataFrame, method_group: str) -> DataFrame:
    """Format the header columns for display, keeping the date in `sample_day` for sorting."""
    return df.withColumns(
        {
            "mth_grp_name": F.lit(method_group),
            "sample_type": label_sample_type("sample_type_code"),
            "sample_day": F.expr("CAST(sample_date AS DATE)"),
            "sample_date": format_sample_dates("sample_date"),
            "x_coord": F.expr("CAST(x_coord AS DOUBLE)"),
            "y_coord": F.expr("CAST(y_coord AS DOUBLE)"),
        }
    )


def long_table_detail_columns() -> list[Column | str]:
    """Return the extra fields that `long_table` entries need in addition to their cell values."""
    action_level_unit = F.expr(
        "IF(action_level IS NULL, NULL, result_unit) AS action_level_unit"
    )
    return ["reporting_qualifier", "interpreted_qualifiers", action_level_unit]


def with_task_ids(df: DataFrame, tables: LabTables, spec: ReportSpec) -> DataFrame:
    """Add `task_id`, the rank of each row's task among the spec's tasks at its facility."""
    samples_df = tables.for_facility(spec.facility_id).read("samples")
    return join_tasks(df, assign_task_ids(select_tasks(samples_df, spec.tasks)))


def long_table(
    slots_df: DataFrame,
    coordinates_df: DataFrame,
    style: LabelStyle,
    tables: LabTables,
    spec: ReportSpec,
) -> DataFrame:
    """Return one unpadded row per filled slot or placeholder, tracing each cell back to its source result."""
    joined_df = join_group_summary(
        with_task_ids(slots_df, tables, spec), coordinates_df, LOCATION_KEYS, "left"
    )
    return format_headers(joined_df, spec.method_group).selectExpr(
        *style.header,
        "task_id",
        "slot",
        "entry.result_id",
        "entry.cas_rn",
        "entry.name AS chemical_name",
        "entry.label AS result_label",
        "entry.value AS value_cell",
        "entry.level AS level_cell",
        "entry.detected",
        "entry.exceeds",
        "entry.reporting_qualifier",
        "entry.interpreted_qualifiers",
        "entry.action_level_unit",
        "is_placeholder",
    )


@dataclass(frozen=True)
class LabelReport:
    """A label report that can be output with one array column per cell type or as flat numbered columns."""

    aligned_rows: DataFrame
    style: LabelStyle
    method_group: str
    slot_count: int

    @classmethod
    def lay_out(
        cls,
        label_rows_df: DataFrame,
        coordinates_df: DataFrame | None,
        style: LabelStyle,
        method_group: str,
    ) -> LabelReport:
        """Compute the slot count and per-location widths. Materialise `label_rows_df` first: it is read three times."""
        slot_count = label_rows_df.agg(required_slot_count()).first()[0]
        return cls(
            add_location_widths(label_rows_df, coordinates_df),
            style,
            method_group,
            slot_count,
        )

    def cells(self, *extra_cols: str) -> DataFrame:
        """Return the header columns, six arrays of `slot_count` cells, and any `extra_cols` from the label rows."""
        sorted_df = sort_report(
            format_headers(self.aligned_rows, self.method_group), self.style.order
        )
        wide_df = pad_slots(pivot_slots(sorted_df, self.style), self.slot_count)
        return wide_df.select(*self.style.header, *CELL_COLUMNS, *extra_cols)

    def flat(self, *extra_cols: str) -> DataFrame:
        """Return the header columns and any `extra_cols`, then `chem_1`, `result_label_1` and so on for each slot."""
        return flatten_slots(self.cells(*extra_cols), self.slot_count)
