"""Tests for the published label table, read as an external consumer would without this library."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from sitelabels.plans.reports.subfacility import publish_label_table
from sitelabels.sources import label_tables
from sitelabels.spec import AROMATICS
from tests.support.compare import to_sorted_rows

# Synthetic names that exercise CSV quoting, escaping, encoding and null handling.
EDGE_CASE_NAMES = [
    None,
    "",
    ' "Brünnen", \\ μ',
    "two\r\nlines\n",
    "carriage\rreturn",
    '""',
    "null",
    "#\t\x00𝔘\\",
]


def read_published_table(output_dir: str) -> pa.Table:
    """Return the published Parquet table after asserting that the CSV output matches it."""
    parquet_table = pq.read_table(f"{output_dir}/label_table/parquet")
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=parquet_table.schema,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    csv_paths = Path(output_dir, "label_table", "csv").glob("[!._]*")
    csv_table = pa.concat_tables(
        csv.read_csv(path, parse_options=parse_options, convert_options=convert_options)
        for path in csv_paths
    )
    assert (csv_table.column_names, to_sorted_rows(csv_table)) == (
        parquet_table.column_names,
        to_sorted_rows(parquet_table),
    )
    return parquet_table


def test_round_trip_preserves_special_characters_precision_and_null_vs_empty(
    spark, lab, output_dir
):
    lab.level("A", "1")
    for i, name in enumerate(EDGE_CASE_NAMES):
        lab.add("locations", facility_id=1, sys_loc_code=f"W{i}", loc_name=name)
        lab.place(f"W{i}", "12345678.1234567", "-0.00000001")
        lab.result(lab.sample(location=f"W{i}"), "A", "1500.0", fraction="D")
    cells = publish_label_table(spark, lab.write(), output_dir=output_dir).toArrow()

    expected_names = [(f"W{i}", name) for i, name in enumerate(EDGE_CASE_NAMES)]
    assert to_sorted_rows(cells, "sys_loc_code", "location_name") == expected_names
    assert (
        to_sorted_rows(
            read_published_table(output_dir), "sys_loc_code", "location_name"
        )
        == expected_names
    )
    assert set(
        to_sorted_rows(cells, "slot", "x_coord", "y_coord", "chem", "result_label")
    ) == {(1, 12345678.1234567, -1e-8, "A   ", "<bol>1,500.0</bol>")}


def test_republish_leaves_no_stale_rows_or_columns_after_interrupted_run(
    spark, lab, output_dir, monkeypatch
):
    total_sample = lab.sample("TOTAL")
    short_sample = lab.sample("SHORT")
    long_sample = lab.sample("LONG")
    for sample, fraction, analytes in (
        (total_sample, "T", "ABC"),
        (short_sample, "D", "B"),
        (long_sample, "D", "AB"),
    ):
        for analyte in analytes:
            lab.result(sample, analyte, "2", fraction=fraction)
    source = lab.write()
    publish_label_table(spark, source, replace(AROMATICS, fraction="T"), output_dir)

    def raise_interrupted(*_: object) -> None:
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(label_tables, "write_csv", raise_interrupted)
        publish_label_table(spark, source, output_dir=output_dir)
    assert to_sorted_rows(
        read_published_table(output_dir), "sys_sample_code", "chem_3"
    ) == [("TOTAL", "C   ")]

    cells_df = publish_label_table(spark, source, output_dir=output_dir)
    assert to_sorted_rows(
        cells_df, "sys_sample_code", "slot", "chem", "detect_flag"
    ) == [
        ("LONG", 1, "A   ", "1"),
        ("LONG", 2, "B   ", "1"),
        ("SHORT", 1, "B   ", "1"),
        ("SHORT", 2, "", ""),
    ]
    table = read_published_table(output_dir)
    assert (len(table), table.column_names[-1]) == (2, "exceed_flag_2")
