"""Tests for the label reports on small datasets with hand-computed expected values."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from sitelabels.operators.layout import CELL_COLUMNS, nest_slots
from sitelabels.plans.core.results import results_view, screened_results
from sitelabels.plans.reports.callouts import export_map_callouts
from sitelabels.plans.reports.crosstab import analyte_crosstab
from sitelabels.plans.reports.depth import depth_flat_table, depth_report
from sitelabels.plans.reports.detects import (
    clean_sample_status,
    detects_flat_table,
    detects_report,
    validated_detects_report,
)
from sitelabels.plans.reports.fraction import (
    fraction_flat_table,
    fraction_long_table,
    fraction_report,
    fraction_report_with_nondetects,
    sample_roster,
)
from sitelabels.plans.reports.subfacility import subfacility_report
from sitelabels.spec import AROMATICS, VOLATILES, WATER
from tests.support.compare import (
    assert_same_rows,
    read_json_lines,
    read_and_verify_table,
    to_sorted_rows,
)
from tests.support.lab import Lab

EMPTY_SLOT = ("",) * 6
PLACEHOLDER_SLOT = ("No Detections", "--", "", "", "", "")


def slots(row) -> list[tuple[str, ...]]:
    return list(zip(*(row[column] for column in CELL_COLUMNS), strict=True))


def index_by_sample(report_df) -> dict:
    return {row.sys_sample_code: row for row in report_df.collect()}


@pytest.fixture
def two_wells(lab: Lab) -> str:
    lab.level("Benzene", "1")
    lab.level("Trichloroethene", "0.005", "mg/l")
    lab.place("MW-1", "10.5", "20")
    lab.place("MW-2", "30", "40")
    primary = lab.sample("G-1")
    duplicate = lab.sample("G-2", "mw-1 ", "FD")
    lab.result(primary, "Trichloroethene", "2")
    lab.result(primary, "Toluene", "1234.5", "y", reporting_qualifier="J+")
    lab.result(primary, "Benzene", "1")
    lab.result(duplicate, "Benzene", "0.90")
    lab.result(duplicate, "Trichloroethene", "10", "N", reporting_qualifier="U")
    for sample_code, sample_type in (("G-3", "N"), ("G-4", "FD")):
        lab.result(
            lab.sample(sample_code, "MW-2", sample_type, "2016-12-01"),
            "Benzene",
            "0.5",
            "N",
            reporting_qualifier="U",
        )
    lab.result(lab.sample("G-5", kind="TB"), "Benzene", "9")
    return lab.write()


def test_detects_report(spark, two_wells):
    rows = index_by_sample(detects_report(spark, two_wells))
    assert sorted(rows) == ["G-1", "G-2", "G-3"]
    assert rows["G-1"][2:11] == (
        "Q1",
        "VOLATILES",
        "G-1",
        "MW-1",
        "primary",
        "03/05/2017",
        10.5,
        20.0,
        "ug/l",
    )
    assert slots(rows["G-1"]) == [
        ("Benzene           ", "<bol>1</bol>", "1", "1", "1", "1"),
        ("Toluene           ", "1,234.5 J", "1234.5", "NL", "1", "0"),
        ("Trichloroethene   ", "2", "2", "5", "1", "0"),
    ]
    assert rows["G-2"].sample_type == "(dup)"
    assert slots(rows["G-2"]) == [
        ("Benzene           ", "0.90", "0.9", "1", "1", "0"),
        EMPTY_SLOT,
        EMPTY_SLOT,
    ]
    assert (rows["G-3"].units, slots(rows["G-3"])) == ("--", [PLACEHOLDER_SLOT] * 3)


def test_fraction_report_pads_labels_and_keeps_clean_duplicates(spark, two_wells):
    rows = index_by_sample(fraction_report(spark, two_wells))
    assert rows["G-1"].label_cells == ["<bol>1        </bol>", "1,234.5 J", "2        "]
    for sample_code in ("G-3", "G-4"):
        assert (rows[sample_code].units, rows[sample_code].total_or_dissolved) == (
            None,
            None,
        )
        assert slots(rows[sample_code]) == [PLACEHOLDER_SLOT] * 3


def test_nondetect_above_screening_level_is_not_an_exceedance(spark, two_wells):
    rows = index_by_sample(fraction_report_with_nondetects(spark, two_wells))
    assert slots(rows["G-2"])[1] == (
        "Trichloroethene   ",
        "< 10 U   ",
        "10",
        "5",
        "0",
        "0",
    )
    assert slots(rows["G-4"])[0] == ("Benzene   ", "< 0.5 U", "0.5", "1", "0", "0")


def test_fraction_report_writes_all_three_outputs(spark, two_wells, output_dir):
    wide_df = fraction_report(spark, two_wells, output_dir=output_dir)
    assert_same_rows(
        nest_slots(read_and_verify_table(spark, f"{output_dir}/fraction_labels")),
        wide_df,
    )
    for job in (sample_roster, fraction_long_table):
        assert_same_rows(
            read_and_verify_table(spark, f"{output_dir}/{job.__name__}"),
            job(spark, two_wells),
        )


@pytest.mark.parametrize(
    ("flat_job", "wide_job"),
    [
        (detects_flat_table, detects_report),
        (fraction_flat_table, fraction_report_with_nondetects),
        (depth_flat_table, depth_report),
    ],
)
def test_flat_table_matches_wide_report(spark, awkward_data, flat_job, wide_job):
    flat_df = flat_job(spark, awkward_data)
    first_slot_columns = [
        "chem_1",
        "result_label_1",
        "result_value_1",
        "screening_level_1",
        "detect_flag_1",
        "exceed_flag_1",
    ]
    assert flat_df.columns[flat_df.columns.index("chem_1") :][:7] == [
        *first_slot_columns,
        "chem_2",
    ]
    assert_same_rows(nest_slots(flat_df), wide_job(spark, awkward_data))


def test_each_long_row_maps_to_one_slot_of_sorted_wide_table(
    spark, many_tasks, awkward_data
):
    wide_rows = fraction_report(spark, awkward_data).collect()
    filled_slot_counts = Counter(
        (
            row.sample_id,
            row.total_or_dissolved,
            row.units,
            slot,
            name.rstrip(),
            exceed_cell == "1",
        )
        for row in wide_rows
        for slot, (name, *_, exceed_cell) in enumerate(slots(row), 1)
        if exceed_cell
    )
    long_df = fraction_long_table(spark, awkward_data).filter("NOT is_placeholder")
    columns = [
        "sample_id",
        "fraction",
        "result_unit",
        "slot",
        "chemical_name",
        "exceeds",
    ]
    assert filled_slot_counts == Counter(to_sorted_rows(long_df, *columns))

    def sort_key(row):
        month, day, year = (row.sample_date or "//").split("/")
        return (
            row.facility_id,
            row.sys_loc_code or "",
            year,
            month,
            day,
            row.total_or_dissolved or "",
            row.sample_type,
        )

    assert wide_rows == sorted(wide_rows, key=sort_key)


def test_unit_conversion_is_exact_at_screening_level(spark, lab):
    lab.level("A", "1005")
    for result_text in ("1.005", "1.00499999"):
        lab.result(lab.sample(), "A", result_text, unit="mg/l")
    screened_df = screened_results(spark, lab.write())
    assert to_sorted_rows(screened_df, "exceeds", "result_value") == [
        (False, 1004.99999),
        (True, 1005),
    ]


def test_spec_filters_rows_and_converts_units(spark, lab):
    lab.analyte("A", alias="1,4-Alias")
    lab.factor("ug/l", "mg/l", "0.001")
    lab.level("A", "1500", level_set="OTHER")
    lab.place("MW-1", 1, 2, "DEGREES")
    for sample in (lab.sample("KEPT"), lab.sample(task="Q2"), lab.sample(facility=2)):
        lab.result(sample, "A", "1500")
        lab.result(sample, "B", "7")
    source = lab.write()
    filtered_spec = replace(
        VOLATILES, facility_id=1, tasks="q1|Q9", chemicals="1,4-alias"
    )
    spec = replace(filtered_spec, coord_type="degrees", units="MG/L", level_set="other")
    (row,) = detects_report(spark, source, spec).collect()
    assert (row.sys_sample_code, row.x_coord, row.units) == ("KEPT", 1.0, "mg/l")
    assert slots(row) == [("A   ", "<bol>1.5</bol>", "1.5", "1.5", "1", "1")]
    assert set(
        to_sorted_rows(results_view(spark, source, spec), "result_unit", "y_coord")
    ) == {("mg/l", 2.0)}


def test_reportable_flag_y_is_accepted_only_by_fraction_report_or_prefix_match(
    spark, lab
):
    lab.result(lab.sample(), "A", "1", reportable_result="y")
    source = lab.write()
    assert (
        screened_results(spark, source, WATER).count(),
        fraction_long_table(spark, source, WATER).count(),
    ) == (0, 1)
    assert (
        screened_results(spark, source, replace(WATER, reportable="prefix")).count()
        == 1
    )


def test_empty_selection_returns_empty_table_with_one_slot(spark, two_wells):
    flat_df = detects_flat_table(spark, two_wells, replace(VOLATILES, tasks=""))
    assert (flat_df.count(), flat_df.columns[-1]) == (0, "exceed_flag_1")


def test_mixed_units_split_into_separate_rows_and_preserve_slot_positions(spark, lab):
    sample = lab.sample(location=None)
    for cas_rn, unit in (("A", "ug/l"), ("Bb", None), ("C", "ug/l")):
        lab.result(sample, cas_rn, "n/a", unit=unit)
    assert to_sorted_rows(
        detects_report(spark, lab.write()),
        "units",
        "chem_cells",
        "label_cells",
        "value_cells",
    ) == [
        (None, ["", "Bb", ""], ["", "n/a", ""], ["", "", ""]),
        ("ug/l", ["A", "", "C"], ["n/a", "", "n/a"], ["", "", ""]),
    ]


def test_sample_with_many_detects_is_not_truncated(spark, lab):
    sample = lab.sample("X" * 40)
    names = [f"A{i:03}" for i in range(120)]
    for name in reversed(names):
        lab.result(sample, name, "1")
    (row,) = detects_report(spark, lab.write()).collect()
    assert (row.sys_sample_code, [name.strip() for name in row.chem_cells]) == (
        "X" * 40,
        names,
    )


def test_withheld_detects_can_produce_placeholder_row(spark, lab):
    mixed_sample = lab.sample("MIXED")
    lab.result(mixed_sample, "A", "5", validated_yn=None)
    lab.result(mixed_sample, "B", "1", "N")
    lab.result(lab.sample("PENDING"), "A", "5", validated_yn="N")
    (row,) = validated_detects_report(spark, lab.write()).collect()
    assert (row.sys_sample_code, slots(row), row.withheld_detects) == (
        "MIXED",
        [PLACEHOLDER_SLOT],
        1,
    )


def test_sample_status_depends_on_whether_unvalidated_data_is_shown(spark, lab):
    sample = lab.sample()
    lab.result(sample, "A", "1", "N")
    lab.result(sample, "B", "1", "N", validated_yn="N")
    source = lab.write()
    assert to_sorted_rows(clean_sample_status(spark, source), "status") == [
        ("Data not yet available",),
        ("No Detections",),
    ]
    assert to_sorted_rows(clean_sample_status(spark, source, VOLATILES), "status") == [
        (None,),
        ("No Detections",),
    ]


def test_subfacility_report_is_sorted_by_date_and_overwritten_on_rerun(
    spark, lab, output_dir
):
    lab.analyte("Zinc", alias="Zn")
    lab.add(
        "locations",
        facility_id=1,
        sys_loc_code="MW-1",
        loc_name="n" * 35,
        subfacility_code="north",
    )
    lab.add(
        "subfacilities",
        facility_id=1,
        subfacility_code="NORTH",
        subfacility_name="North yard ",
    )
    lab.result(lab.sample("JANUARY", date="2017-01-05"), "Zinc", "2", fraction="D")
    lab.result(
        lab.sample("DECEMBER", date="2016-12-05"), "Zinc", "1", "N", fraction="D"
    )
    lab.result(lab.sample("TOTAL-ONLY"), "Zinc", "1", "N")
    source = lab.write()

    december, january = subfacility_report(
        spark, source, output_dir=output_dir
    ).collect()
    assert (december.subfacility_name, december.location_name) == (
        "North yard",
        "n" * 30,
    )
    assert (december.chem_cells, december.label_cells) == (["All ND   "], ["--"])
    assert (january.chem_cells, january.label_cells) == (["Zn       "], ["2".ljust(13)])

    subfacility_report(spark, source, replace(AROMATICS, fraction="t"), output_dir)
    assert to_sorted_rows(
        read_and_verify_table(spark, f"{output_dir}/subfacility_labels"),
        "sys_sample_code",
    ) == [("TOTAL-ONLY",)]


def test_depth_report_aligns_slots_across_dates_and_deduplicates_results(spark, lab):
    earlier = lab.sample(date="2016-12-01", depths=(2.5, 10))
    later = lab.sample(date="2017-01-01", depths=(2.5, 10))
    for sample, cas_rn, result_text in (
        (later, "B", "1"),
        (earlier, "C", "3"),
        (earlier, "A", "9"),
        (earlier, "A", "10"),
    ):
        lab.result(sample, cas_rn, result_text)
    rows = depth_report(spark, lab.write(), WATER).collect()
    assert [(row.sample_date, row.sample_depth, row.label_cells) for row in rows] == [
        ("12/01/2016", "2.5-10", ["10", "", "3 "]),
        ("01/01/2017", "2.5-10", ["", "1 ", ""]),
    ]


def test_crosstab_accepts_arbitrary_column_names(spark, two_wells):
    crosstab_df = analyte_crosstab(
        spark, two_wells, columns={"1,2.x": "benzene", "absent": "none"}
    )
    assert to_sorted_rows(
        crosstab_df, "sys_sample_code", "1,2.x", "absent", "exceeding_analytes"
    )[:2] == [
        ("G-1", "<bol>1</bol>", None, 1),
        ("G-2", "0.90", None, 0),
    ]


def test_callout_export_writes_geojson_and_lists_unplaced_labels(
    spark, lab, output_dir
):
    lab.place("MW-1", "1.5", "-2")
    placed_sample = lab.sample(date=None)
    lab.result(placed_sample, "β-A", "1")
    lab.result(placed_sample, "B", "2")
    lab.result(lab.sample(location="LOST"), "B", "3")
    for _ in range(2):
        export_map_callouts(spark, lab.write(), output_dir=output_dir)

    (feature,) = read_json_lines(f"{output_dir}/features/facility_id=1")
    assert (feature["type"], feature["geometry"]) == (
        "Feature",
        {"type": "Point", "coordinates": [1.5, -2.0]},
    )
    assert (feature["properties"]["heading"], feature["properties"]["callout"]) == (
        "MW-1 primary",
        "B     2\nβ-A   1",
    )
    assert [
        row["sys_loc_code"] for row in read_json_lines(f"{output_dir}/unplaced")
    ] == ["LOST"]
