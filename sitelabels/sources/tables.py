"""Read the laboratory tables in a data directory."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import code, normalize_unit_column
from sitelabels.sources import files, workspace
from sitelabels.sources.schemas import (
    CODE,
    TABLES,
    UNIT,
    validate_schema,
    get_columns_by_kind,
    get_schema,
)

# Lookup tables do not grow with the results. They are broadcast while their files stay below this size.
LOOKUP_TABLES = {
    "analytes",
    "method_groups",
    "action_levels",
    "unit_factors",
    "subfacilities",
    "report_requests",
}
LOOKUP_BROADCAST_BYTES = 8 * 1024**2
MAX_LOOKUP_ROWS = 100_000


def filter_by_facility(
    table: DataFrame, facility_ids: Collection[int] | None
) -> DataFrame:
    """Filter a table to the given facilities with a predicate that supports pushdown. None keeps all rows."""
    return (
        table
        if facility_ids is None
        else table.filter(F.col("facility_id").isin(list(facility_ids)))
    )


def collect_lookup_rows(df: DataFrame) -> list[Row]:
    """Collect a lookup table to the driver. Raises ValueError if it has more than `MAX_LOOKUP_ROWS` rows."""
    rows = df.take(MAX_LOOKUP_ROWS + 1)
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(
            f"A catalogue with the columns {df.columns} has over {MAX_LOOKUP_ROWS:,} rows"
        )
    return rows


def build_normalization_exprs(table: str) -> dict[str, Column]:
    """Return the normalization expression for each code and unit column of a table."""
    code_exprs = {name: code(name) for name in get_columns_by_kind(table, CODE)}
    return code_exprs | {
        name: normalize_unit_column(name) for name in get_columns_by_kind(table, UNIT)
    }


def normalize_codes(df: DataFrame, table: str) -> DataFrame:
    """Normalize a table's code and unit columns so they can be compared with plain equality."""
    return df.withColumns(build_normalization_exprs(table))


@dataclass(frozen=True)
class LabTables:
    """Reader for the tables under `data_dir`, each a Parquet file or directory named `<table>.parquet`.

    Attributes:
        facility_ids: The facilities that every table is filtered to, or None for all.
        substitutes: DataFrames that override a table's files, such as a stream or a revised copy.
        sample_filters: Filters applied to the normalized samples, and therefore to everything joined to them.
        normalized: Tables that are already normalized, so filters on their codes can be pushed down to the scan.
    """

    spark: SparkSession
    data_dir: str
    facility_ids: Collection[int] | None = None
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    sample_filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    normalized: frozenset[str] = frozenset()

    def for_facility(self, facility_id: int | None) -> LabTables:
        """Return a copy further filtered to one facility, or this instance if `facility_id` is None."""
        if facility_id is None:
            return self
        is_included = self.facility_ids is None or facility_id in self.facility_ids
        return replace(self, facility_ids=(facility_id,) if is_included else ())

    def substitute(self, **tables: DataFrame) -> LabTables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(
            self,
            substitutes={**self.substitutes, **tables},
            normalized=self.normalized.difference(tables),
        )

    def where_samples(
        self, sample_filter: Callable[[DataFrame], DataFrame]
    ) -> LabTables:
        """Return a copy with an additional filter on the samples table."""
        return replace(self, sample_filters=(*self.sample_filters, sample_filter))

    def path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a table with its declared schema, without normalizing any text."""
        df = self.substitutes.get(table)
        if df is None:
            df = self.spark.read.schema(get_schema(table)).parquet(self.path(table))
            self._check(table)
        return (
            filter_by_facility(df, self.facility_ids)
            if "facility_id" in TABLES[table]
            else df
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its codes normalized."""
        df = (
            self.raw(table)
            if table in self.normalized
            else normalize_codes(self.raw(table), table)
        )
        return (
            reduce(lambda acc, filter_fn: filter_fn(acc), self.sample_filters, df)
            if table == "samples"
            else df
        )

    def lookup(self, table: str) -> DataFrame:
        """Read a normalized table for a join, with a broadcast hint if it is small enough."""
        return self.broadcast_if_small(self.read(table), table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the results or revisions as a file stream, without normalizing any text."""
        reader = self.spark.readStream.schema(get_schema(table))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only as a glob pattern; this one matches just the table path.
        df = reader.parquet(self.path(table).removesuffix(".parquet") + "[.]parquet")
        self._check(table)
        return filter_by_facility(df, self.facility_ids)

    def broadcast_if_small(
        self, df: DataFrame, *source_tables: str, copies: int = 1
    ) -> DataFrame:
        """Add a broadcast hint to `df` if the files of its source tables are small enough.

        Above the limit, `df` is returned unchanged and uses a shuffle join. Tables that grow with the data use
        the session's broadcast threshold as their limit. `copies` is the maximum number of times a row can repeat.
        """
        return F.broadcast(df) if self.are_small(*source_tables, copies=copies) else df

    def are_small(self, *tables: str, copies: int = 1) -> bool:
        """Return whether the tables are file-backed and their total size times `copies` fits the broadcast limit."""
        if any(table in self.substitutes for table in tables):
            return False
        limit = (
            LOOKUP_BROADCAST_BYTES
            if LOOKUP_TABLES.issuperset(tables)
            else _get_broadcast_threshold(self.spark)
        )
        return (
            copies
            * sum(
                files.get_size_in_bytes(self.spark, self.path(table))
                for table in tables
            )
            <= limit
        )

    def tasks_for(self, table: str) -> int:
        """Return the number of partitions needed to process a table in memory, with at least one per core.

        Spark sizes partitions by compressed bytes, which greatly underestimates the in-memory size of these rows.
        """
        return max(
            self.spark.sparkContext.defaultParallelism,
            self.raw(table).count() // workspace.ROWS_PER_TASK + 1,
        )

    def spread_if_large(
        self, df: DataFrame, table: str, *keys: str, joined_to: str | None = None
    ) -> DataFrame:
        """Repartition `df` by `keys` if `table` needs more partitions than a shuffle is guaranteed to have.

        Regardless of the configured shuffle partitions, AQE may coalesce them down to one per core.
        A larger `joined_to` table raises the partition count, up to the shuffle's bypass merge threshold.
        Above that threshold, each task scanning that table would first buffer all its rows in memory.
        """
        sc = self.spark.sparkContext
        num_partitions = self.tasks_for(table)
        if joined_to is not None:
            bypass_threshold = int(
                sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
            )
            num_partitions = max(
                num_partitions, min(self.tasks_for(joined_to), bypass_threshold)
            )
        is_large = num_partitions > min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            sc.defaultParallelism,
        )
        return df.repartition(num_partitions, *keys) if is_large else df

    def _check(self, table: str) -> None:
        """Fail fast on a missing or mistyped column, which a declared schema would hide or only surface mid-job."""
        if files.exists(self.spark, self.path(table)):
            _validate_file_schemas(
                self.spark,
                table,
                self.path(table),
                files.get_modification_time(self.spark, self.path(table)),
            )


@lru_cache(maxsize=1024)
def _validate_file_schemas(
    spark: SparkSession, table: str, path: str, modified_at: int
) -> None:
    """Validate the schemas of the first and last files by name. Cached per table modification time."""
    input_files = sorted(
        spark.read.schema(get_schema(table)).parquet(path).inputFiles()
    )
    for file in map(unquote, {*input_files[:1], *input_files[-1:]}):
        read_options = {} if file.endswith(f"/{table}.parquet") else {"basePath": path}
        validate_schema(table, spark.read.options(**read_options).parquet(file).schema)


# A job's input: the path of a data directory, or an existing LabTables instance.
Source = str | os.PathLike | LabTables


def open_tables(spark: SparkSession, source: Source) -> LabTables:
    return (
        source if isinstance(source, LabTables) else LabTables(spark, os.fspath(source))
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(prefix)
