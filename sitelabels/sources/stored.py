"""Overwrite whole tables or individual partitions so that any Parquet reader sees exactly the current rows.

New files are written to a staging directory and renamed into place once complete. Replaced files are moved to a
`_replaced` directory next to the table, for a retention job to delete. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitelabels.sources import files

# Marks directories written by this module. Directories without the marker are never replaced.
_COMMIT_MARKER = "_STORED"


def replace_dir(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` to populate a staging directory, then swap it in at `path`."""
    if files.exists(spark, path) and not files.exists(
        spark, f"{path}/{_COMMIT_MARKER}"
    ):
        raise FileExistsError(
            f"{path} was not stored by this library, and is left as it is"
        )
    staging_dir, backup_dir = _get_staging_and_backup_dirs(path, uuid.uuid4().hex)
    write_fn(staging_dir)
    files.write_text_atomically(spark, f"{staging_dir}/{_COMMIT_MARKER}", "")
    if files.exists(spark, path):
        files.move(spark, path, backup_dir)
    files.move(spark, staging_dir, path)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads the written files."""
    spark = rows.sparkSession
    replace_dir(
        spark,
        path,
        lambda staging_dir: rows.write.parquet(staging_dir, partitionBy=partition_by),
    )
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df if partition_by is None else stored_df.selectExpr(*rows.columns)


def repartition_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows for a partitioned write, avoiding small files while splitting large partitions across tasks."""
    return rows.hint("rebalance", partition_column)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by an integer `column`, with support for partition-level overwrites.

    Each update is written to a commit log, along with the writer's metadata (`notes`), before its partition
    directories are renamed. If a job fails in between, the next job to access the table completes the renames,
    so the data and metadata stay consistent.
    """

    spark: SparkSession
    path: str
    column: str

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_updates")

    def notes(self) -> dict[str, Any]:
        """Return the metadata that writers committed with the data."""
        return self._last_update()["notes"] if self.exists() else {}

    def partitions(self) -> list[int]:
        """Return the sorted values of the non-empty partitions."""
        if self.exists():
            self._last_update()
        return self._values_in(self.path)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        schema = StructType.fromJson(self._last_update()["schema"])
        paths = [self.path]
        if partitions is not None:
            paths = [
                f"{self.path}/{self.column}={value}"
                for value in set(partitions) & set(self.partitions())
            ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table, or only the given partitions. A listed partition with no new rows is emptied."""
        last_commit = (
            self._last_update() if self.exists() else {"number": 0, "notes": {}}
        )
        commit = {
            "number": last_commit["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "notes": last_commit["notes"] | notes,
        }

        def write_full_table(staging_dir: str) -> None:
            rows.write.parquet(staging_dir, partitionBy=self.column)
            self._record(staging_dir, commit)

        if partitions is None or not last_commit["number"]:
            replace_dir(self.spark, self.path, write_full_table)
            return
        commit["id"] = uuid.uuid4().hex
        staging_dir, _ = _get_staging_and_backup_dirs(self.path, commit["id"])
        rows.write.parquet(staging_dir, partitionBy=self.column)
        written_partitions = set(self._values_in(staging_dir))
        if not written_partitions.issubset(partitions):
            raise ValueError(
                f"Some rows lie outside the partitions of {self.path} that they replace"
            )
        self._record(
            self.path,
            commit | {"emptied": sorted(set(partitions) - written_partitions)},
        )
        self._last_update()

    def _record(self, table_dir: str, commit: dict[str, Any]) -> None:
        files.write_text_atomically(
            self.spark,
            f"{table_dir}/_updates/{commit['number']:010d}.json",
            json.dumps(commit),
        )

    def _last_update(self) -> dict[str, Any]:
        """Return the latest commit record, after completing any of its pending partition renames."""
        commit_files = files.list_matching_names(
            self.spark, f"{self.path}/_updates/*.json"
        )
        if not commit_files:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        commit = json.loads(
            files.read_text(self.spark, f"{self.path}/_updates/{max(commit_files)}")
        )
        staging_dir, backup_dir = _get_staging_and_backup_dirs(
            self.path, commit.get("id", "")
        )
        if "id" in commit and files.exists(self.spark, staging_dir):
            for value in (*commit["emptied"], *self._values_in(staging_dir)):
                partition_dir = f"{self.column}={value}"
                for source, target in (
                    (self.path, backup_dir),
                    (staging_dir, self.path),
                ):
                    if files.exists(self.spark, f"{source}/{partition_dir}"):
                        files.move(
                            self.spark,
                            f"{source}/{partition_dir}",
                            f"{target}/{partition_dir}",
                        )
            files.move(self.spark, staging_dir, f"{backup_dir}/_finished")
        return commit

    def _values_in(self, table_dir: str) -> list[int]:
        partition_dirs = files.list_matching_names(
            self.spark, f"{table_dir}/{self.column}=*"
        )
        return sorted(int(name.partition("=")[2]) for name in partition_dirs)


def _get_staging_and_backup_dirs(path: str, commit_id: str) -> tuple[str, str]:
    """Return the staging directory for a commit and the backup directory for the files it replaces."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        f"{parent}{separator}_drafts/{name}-{commit_id}",
        f"{parent}{separator}_replaced/{name}-{commit_id}",
    )
