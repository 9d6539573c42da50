"""Tests for running jobs from the command line."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from sitelabels.cli import main
from sitelabels.jobs import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_report_applies_filter_options_and_preserves_padding_in_csv(
    spark, lab, output_dir
):
    lab.result(lab.sample("WANTED"), "A", "1500")
    lab.result(lab.sample(task="Q2"), "A", "2")
    options = [
        "--tasks",
        "q1",
        "--facility-id",
        "1",
        "--save",
        output_dir,
        "--format",
        "csv",
    ]
    main(["detects_flat_table", lab.write(), *options])
    (row,) = [
        row
        for path in Path(output_dir).glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert (row["sys_sample_code"], row["chem_1"], row["result_label_1"]) == (
        "WANTED",
        "A   ",
        "1,500",
    )
