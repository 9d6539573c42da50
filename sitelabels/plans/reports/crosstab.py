"""Printable crosstab of results, pivoted to a fixed column per analyte."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import normalize_code
from sitelabels.operators.governing import severity_sort_key
from sitelabels.operators.labels import format_result_labels, label_cell
from sitelabels.plans.core import stages
from sitelabels.sources.tables import Source, open_tables
from sitelabels.spec import METALS, ReportSpec

# Default pivot columns: output column name to analyte code.
METAL_COLUMNS = MappingProxyType(
    {
        "orvanium": "X6399-60-1",
        "brelium": "X7012-97-8",
        "kestrium": "X7625-45-5",
        "tavrite": "X8238-82-2",
        "zundium": "X8851-30-9",
    }
)


def analyte_crosstab(
    spark: SparkSession,
    source: Source,
    spec: ReportSpec = METALS,
    columns: Mapping[str, str] = METAL_COLUMNS,
) -> DataFrame:
    """Pivot to one row per sample and fraction, with a column for the label of each analyte's most severe result."""
    keys = [
        "sample_id",
        "match_fraction",
        "facility_id",
        "sys_sample_code",
        "sys_loc_code",
        "sample_day",
    ]
    results = format_result_labels(
        stages.with_sample_day(
            stages.get_screened_results(open_tables(spark, source), spec)
        )
    )
    results = results.withColumn(
        "cell", F.struct(severity_sort_key(), label_cell().alias("label"), "exceeds")
    )
    most_severe = [
        F.min(F.when(results.cas_rn == normalize_code(cas_rn), results.cell))
        for cas_rn in columns.values()
    ]
    pivoted = results.groupBy(*keys).agg(F.array(*most_severe).alias("cells"))
    return pivoted.select(
        *keys,
        *(
            pivoted.cells[index]["label"].alias(name)
            for index, name in enumerate(columns)
        ),
        F.expr("size(filter(cells, cell -> cell.exceeds)) AS exceeding_analytes"),
    )
