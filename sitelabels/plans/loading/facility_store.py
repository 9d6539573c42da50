"""A copy of the growing tables partitioned by facility, so that a single-site report reads only its own partitions."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.concurrency import run_concurrently
from sitelabels.sources.stored import PartitionedTable, repartition_for_write
from sitelabels.sources.tables import (
    LabTables,
    Source,
    build_normalization_exprs,
    open_tables,
)
from sitelabels.sources.workspace import new_temp_path

STORED_TABLES = ("results", "tests", "samples", "locations", "coordinates")
# Sorting enables data skipping for reports that filter on a few task codes.
_SORT_COLUMNS_BY_TABLE = {"samples": ["task_code"]}


def _open_partitioned_table(
    spark: SparkSession, store_dir: str, table: str
) -> PartitionedTable:
    return PartitionedTable(spark, f"{store_dir}/{table}", "facility_id")


def load_facility_store(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    facility_id: int | None = None,
) -> DataFrame:
    """Write the tables with normalised codes, partitioned by facility, and return row counts.

    With `facility_id`, only that facility is reloaded. Nothing is written unless every table has its declared columns.
    """
    output_dir = output_dir or new_temp_path(spark, "facility-store")
    tables = open_tables(spark, source).for_facility(facility_id)

    def load_table(table: str) -> DataFrame:
        store = _open_partitioned_table(spark, output_dir, table)
        repartitioned = repartition_for_write(tables.read(table), "facility_id")
        store.replace(
            repartitioned.sortWithinPartitions(
                "facility_id", *_SORT_COLUMNS_BY_TABLE.get(table, [])
            ),
            tables.facility_ids,
        )
        needs_normalization = reduce(
            or_,
            (
                F.col(name) != normalized
                for name, normalized in build_normalization_exprs(table).items()
            ),
        )
        stored_rows = store.read(tables.facility_ids).selectExpr(
            "facility_id", "true AS stored"
        )
        unnormalized_rows = (
            tables.raw(table)
            .filter(needs_normalization)
            .selectExpr("facility_id", "false AS stored")
        )
        return stored_rows.unionByName(unnormalized_rows).withColumn(
            "table_name", F.lit(table)
        )

    run_concurrently(spark, [partial(tables.raw, table) for table in STORED_TABLES])
    rows = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(load_table, table) for table in STORED_TABLES]
        ),
    )
    return rows.groupBy("table_name", "facility_id").agg(
        F.expr("count_if(stored) AS stored_rows"),
        F.expr("count_if(NOT stored) AS respelled_rows"),
    )


def open_facility_store(
    spark: SparkSession, store_dir: str, source: Source, facility_id: int | None = None
) -> LabTables:
    """Open the stored tables, listing only the facility's partitions. Lookup tables are read from `source`."""
    tables = open_tables(spark, source).for_facility(facility_id)
    stored_dfs = {
        table: _open_partitioned_table(spark, store_dir, table).read(
            tables.facility_ids
        )
        for table in STORED_TABLES
    }
    return replace(tables.substitute(**stored_dfs), normalized=frozenset(STORED_TABLES))
