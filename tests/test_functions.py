"""Tests comparing column functions with expected values from plain Python."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sitelabels.functions.codes import normalize_list, split_codes
from sitelabels.functions.geometry import TICKS_PER_FOOT, grid_index, is_within_radius
from sitelabels.functions.labels import (
    pad_text,
    clean_qualifiers,
    label_depth_intervals,
)
from sitelabels.functions.numbers import (
    add_thousands_separators,
    is_scaled_greater,
    parse_number,
    format_plain_decimal,
)
from sitelabels.spec import ReportSpec


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly_and_formatted_as_plain_decimals(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "0.90": "0.9",
        " 1200 ": "1200",
        "-0": "0",
        "007": "7",
        "0.00000001": "0.00000001",
        "-10.0": "-10",
    }
    invalid_inputs = [
        "",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1,200",
        "1\n",
        "\t1",
        "12345678901",
        "0.123456789",
        "١٢",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(
        spark,
        "t string",
        [(t,) for t in cases],
        format_plain_decimal(parse_number("t")),
    ) == list(cases.values())


def test_thousands_separators_apply_to_integer_part_only(spark):
    rng = random.Random(1)
    texts = [
        f"{rng.choice(['', '-'])}{rng.randrange(1, 10 ** rng.randint(1, 14))}{rng.choice(['', '.50', '.1234567'])}"
        for _ in range(300)
    ]
    formatted = evaluate(
        spark, "t string", [(t,) for t in texts], add_thousands_separators("t")
    )
    assert formatted == [f"{Decimal(t):,}" for t in texts]


def test_scaled_comparison_preserves_full_decimal_precision(spark):
    pairs = [
        ("1.2", "1"),
        ("1.20000000000000001", "1"),
        ("1.19999999999999999", "1"),
        ("12e18", "9e18"),
        ("1", "9e18"),
    ]
    rows = [(Decimal(left), Decimal(right)) for left, right in pairs]
    actual = evaluate(
        spark,
        "a decimal(38,17), b decimal(38,17)",
        rows,
        is_scaled_greater("a", 100, "b", 120),
    )
    assert actual == [
        100 * Fraction(left) > 120 * Fraction(right) for left, right in rows
    ]


def test_code_lists_split_consistently_in_columns_and_parameters(spark):
    code_lists = [" q1 ||Q1|1,4-dioxane|", "", "été", None]
    expected = [["1,4-DIOXANE", "Q1"], [], ["ÉTÉ"], None]
    assert (
        evaluate(
            spark,
            "t string",
            [(t,) for t in code_lists],
            F.sort_array(split_codes("t")),
        )
        == expected
    )
    assert [normalize_list(t) for t in code_lists] == [
        None if items is None else tuple(items) for items in expected
    ]


def test_clean_qualifiers_strips_signs_and_uses_fallback(spark):
    rows = [("J+", "B"), ("+", "J-"), (" ", " b "), (None, None), ("", "")]
    assert evaluate(spark, "r string, i string", rows, clean_qualifiers("r", "i")) == [
        "J",
        "J-",
        "b",
        None,
        None,
    ]


def test_depth_labels(spark):
    rows = [
        (Decimal("2.5"), Decimal(10), "ft"),
        (None, Decimal(0), None),
        (Decimal(100), None, "m"),
        (None, None, "m"),
    ]
    labels = evaluate(
        spark,
        "a decimal(9,2), b decimal(9,2), u string",
        rows,
        label_depth_intervals("a", "b", "u"),
    )
    assert labels == ["2.5-10 (ft)", "0", "100 (m)", None]


def test_padding_counts_characters_not_bytes(spark):
    rows = [("β𝛼", 4), ("ab", None), (None, 4)]
    assert evaluate(
        spark, "t string, w int", rows, pad_text(F.col("t"), F.col("w"))
    ) == ["β𝛼  ", "ab", None]


def test_radius_check_is_exact_at_boundary(spark):
    foot = TICKS_PER_FOOT
    rows = [
        (90 * foot, -120 * foot),
        (150 * foot, 1),
        (150 * foot - 1, 1),
        (10**18, 10**18),
        (0, 0),
    ]
    actual = evaluate(
        spark, "dx long, dy long", rows, is_within_radius("dx", "dy", 150 * foot)
    )
    assert actual == [True, False, True, False, True]


def test_grid_index_rounds_down(spark):
    positions = [-11, -10, -1, 0, 9, 10]
    assert evaluate(
        spark, "x long", [(x,) for x in positions], grid_index("x", 10)
    ) == [x // 10 for x in positions]


def test_spec_normalizes_inputs_and_rejects_unknown_reportable_option():
    assert ReportSpec(tasks="b| a", method_group="water ", units="UG/L ") == ReportSpec(
        tasks=["A", "B"]
    )
    assert ReportSpec(detects_only="n ", show_unvalidated=None) == ReportSpec(
        detects_only=False, show_unvalidated=True
    )
    with pytest.raises(ValueError, match="reportable"):
        ReportSpec(reportable="yes")
