"""Ingest and validate incoming data, quarantining invalid rows.

Valid and quarantined rows are written in one pass, as the `outcome=passed` and `outcome=quarantined`
partitions of one table, and are committed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import (
    LIST_SEPARATOR,
    code,
    normalize_unit_column,
    unit_key,
)
from sitelabels.functions.numbers import parse_number
from sitelabels.operators.revisions import is_delete
from sitelabels.sources.revision_files import read_revision_files
from sitelabels.sources.stored import overwrite_table
from sitelabels.sources.tables import LabTables, Source, open_tables
from sitelabels.sources.workspace import new_temp_path, with_shuffle_partitions

PASSED = "passed"
QUARANTINED = "quarantined"

# Surrogate recoveries are reported in percent, which needs no conversion factor.
PERCENT_UNIT = "%"


def _write_by_outcome(df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    return overwrite_table(
        df.withColumn("outcome", F.when(is_valid, PASSED).otherwise(QUARANTINED)),
        path,
        "outcome",
    )


def load_revision_files(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load revision CSV exports verbatim, deduplicating by `revision_id` and quarantining incomplete rows.

    `source` is the directory containing the files. A revision is accepted if it is a DELETE, or a PUT with
    non-null `test_id` and `cas_rn`.
    """
    is_complete_put = (code("change_type") == "PUT") & F.expr(
        "test_id IS NOT NULL AND cas_rn IS NOT NULL"
    )
    revisions = read_revision_files(spark, source).dropDuplicates(["revision_id"])
    flagged_revisions = revisions.withColumn(
        "accepted", F.coalesce(is_delete() | is_complete_put, F.lit(False))
    )
    path = f"{output_dir or new_temp_path(spark, 'revisions')}/checked_revisions"
    return _write_by_outcome(flagged_revisions, F.col("accepted"), path).drop("outcome")


def flag_result_problems(tables: LabTables) -> DataFrame:
    """Return the raw results with a `problems` column listing the failed validation rules, or null if all pass."""
    results = tables.raw("results")
    tests = tables.raw("tests").selectExpr("test_id", "facility_id", "true AS has_test")
    analytes = tables.lookup("analytes").selectExpr("cas_rn AS known_analyte")
    unit_pair = F.array(unit_key("from_unit"), unit_key("to_unit"))
    units = (
        tables.read("unit_factors")
        .select(F.explode(unit_pair).alias("known_unit"))
        .distinct()
    )
    is_known_unit = unit_key(normalize_unit_column("result_unit")) == F.col(
        "known_unit"
    )
    joined = (
        results.join(tests, ["test_id", "facility_id"], "left")
        .join(analytes, code("cas_rn") == F.col("known_analyte"), "left")
        .join(tables.broadcast_if_small(units, "unit_factors"), is_known_unit, "left")
        .withColumns(
            {
                "number": parse_number("result_text"),
                "reportable": code("reportable_result"),
            }
        )
    )
    rules = {
        "no_test": F.isnull("has_test"),
        "unknown_analyte": F.isnull("known_analyte"),
        "bad_number": F.isnull("number"),
        "negative_value": F.expr("number < 0"),
        "unknown_unit": F.isnull("known_unit")
        & ~normalize_unit_column("result_unit").eqNullSafe(PERCENT_UNIT),
        "bad_detect_flag": F.isnull("detect_flag")
        | ~code("detect_flag").isin("Y", "N"),
        "ambiguous_reportable": F.expr("reportable LIKE 'Y%' AND reportable != 'YES'"),
    }
    problems = F.concat_ws(
        LIST_SEPARATOR,
        *(F.when(is_violated, name) for name, is_violated in rules.items()),
    )
    return joined.select(
        *results.columns, F.nullif(problems, F.lit("")).alias("problems")
    )


def validate_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the results that would break a report or be silently dropped from it."""
    path = f"{output_dir or new_temp_path(spark, 'validation')}/checked_results"
    tables = open_tables(spark, source)
    with with_shuffle_partitions(spark, tables.tasks_for("results")):
        checked_results = _write_by_outcome(
            flag_result_problems(tables), F.isnull("problems"), path
        )
    return checked_results.filter(F.col("outcome") == QUARANTINED).select(
        "result_id", "facility_id", "result_text", "problems"
    )
