"""The detects report as a persisted table, updated incrementally by location from new results and revisions.

Cell arrays are stored unpadded and padded on read. A sample that increases the report's slot count
therefore only requires rewriting its own location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from sitelabels.keys import LOCATION_KEYS
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.operators.layout import CELL_COLUMNS, pad_slots, required_slot_count
from sitelabels.operators.revisions import latest_versions
from sitelabels.plans.core import stages
from sitelabels.plans.reports.detects import (
    DETECTS_STYLE,
    detects_labels,
    add_detect_entries,
)
from sitelabels.plans.reports.report import SAMPLE_HEADER
from sitelabels.sources.ranged import RangePartitionedTable
from sitelabels.sources.tables import LabTables
from sitelabels.sources.workspace import materialize, stage
from sitelabels.spec import VOLATILES, ReportSpec

STORED_COLUMNS = [*DETECTS_STYLE.header, *CELL_COLUMNS, "is_placeholder"]

# Cluster keys by facility so a single-facility batch touches few range partitions, while large facilities can still split.
_LOCATION_HASH_EXPR = "shiftleft(xxhash64(facility_id), 32) | shiftrightunsigned(xxhash64(sys_loc_code), 32)"
_VERSION_COLUMNS = ["result_id", "revision_id", "changed_at"]
# Filter rows with a broadcast join for up to this many locations, and with a shuffle join above that.
_MAX_BROADCAST_LOCATIONS = 1_000_000


class LabelStore:
    """The report persisted in `output_dir`, plus the state needed to update it without rereading earlier batches.

    Attributes:
        labels: The report rows.
        entries: The current results the labels are built from, including non-detects.
        versions: Every revision and reported original result received, with its report location, if any.
    """

    def __init__(
        self, tables: LabTables, output_dir: str, spec: ReportSpec = VOLATILES
    ) -> None:
        self.tables, self.spec = tables, spec
        self.labels = RangePartitionedTable(
            tables.spark, f"{output_dir}/labels", _LOCATION_HASH_EXPR, repr(spec)
        )
        self.entries = RangePartitionedTable(
            tables.spark, f"{output_dir}/label_entries", _LOCATION_HASH_EXPR, repr(spec)
        )
        self.versions = RangePartitionedTable(
            tables.spark, f"{output_dir}/label_versions", "result_id", repr(spec)
        )

    def read(self) -> DataFrame:
        """Read the stored labels and pad them to the detects report format."""
        labels_df = self.labels.read()
        slot_count = labels_df.agg(required_slot_count("chem_cells")).first()[0]
        return pad_slots(labels_df, slot_count).select(
            *DETECTS_STYLE.header, *CELL_COLUMNS
        )

    def absorb(
        self,
        batch_df: DataFrame,
        before_update: Callable[[DataFrame, DataFrame], None] | None = None,
        revisions: DataFrame | None = None,
    ) -> None:
        """Upsert a batch of result versions and rebuild the labels of the affected locations.

        Batches may be replayed or arrive out of order. `before_update` is called with the old and new labels of
        those locations before the labels table changes. Pass the batch's `revisions` if they are already
        available, to avoid a second scan of the batch.
        """
        if revisions is None:
            revisions = stage(
                batch_df.filter("revision_id IS NOT NULL").select(*_VERSION_COLUMNS),
                "revisions",
            )
        screened_df = stages.get_screened_results(
            self.tables.substitute(results=batch_df.filter("NOT is_deleted")), self.spec
        )
        batch_entries_df = add_detect_entries(screened_df).select(
            *_VERSION_COLUMNS, *SAMPLE_HEADER, "entry", "detect_flag", "validated_yn"
        )
        incoming_df = stage(batch_entries_df, "arrived")
        versions_df = self._all_versions(revisions, incoming_df)
        result_locations_df = versions_df.filter("shown_at IS NOT NULL").select(
            "result_id", "shown_at.*"
        )
        # Never evaluated for the first batch, which has no stored rows to filter.
        affected_locations_df = result_locations_df.select(*LOCATION_KEYS).distinct()

        # Fan out each result's latest revision id to every location where a version of that result may be stored.
        latest_revisions_df = latest_versions(
            versions_df.filter("revision_id IS NOT NULL").select(*_VERSION_COLUMNS)
        )
        revision_markers_df = result_locations_df.join(
            latest_revisions_df.selectExpr("result_id", "revision_id AS deciding_id"),
            "result_id",
        ).distinct()
        changes_df = incoming_df.withColumn("deciding_id", F.lit(None).cast("long"))
        if not versions_df.filter("revision_id IS NOT NULL").isEmpty():
            changes_df = changes_df.unionByName(
                materialize(revision_markers_df), allowMissingColumns=True
            )
        had_entries = self.entries.exists()
        entries_df = self.entries.upsert(changes_df, "result_id", _get_current_entries)
        if had_entries:
            affected_locations_df = materialize(affected_locations_df)
            entries_df, _ = _split_by_location(entries_df, affected_locations_df)
        new_labels_df = stage(
            detects_labels(entries_df, self.tables, self.spec).select(*STORED_COLUMNS),
            "labels",
        )

        def merge_labels(stored_df: DataFrame) -> DataFrame:
            old_labels_df, unaffected_df = (
                _split_by_location(stored_df, affected_locations_df)
                if self.labels.exists()
                else (stored_df, None)
            )
            if before_update is not None:
                before_update(old_labels_df, new_labels_df)
            return (
                new_labels_df
                if unaffected_df is None
                else stage(unaffected_df.unionByName(new_labels_df), "revised")
            )

        self.labels.update(affected_locations_df, new_labels_df, merge_labels)

    def _all_versions(self, revisions: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Upsert the batch's versions and return all known versions of its results, possibly with duplicates."""
        reported_versions_df = incoming_df.select(
            *_VERSION_COLUMNS, F.struct(*LOCATION_KEYS).alias("shown_at")
        )
        new_versions_df = reported_versions_df.unionByName(
            revisions.select(*_VERSION_COLUMNS), allowMissingColumns=True
        )
        had_versions = self.versions.exists()
        stored_df = self.versions.upsert(
            new_versions_df, "result_id", _deduplicate_results
        )
        return (
            materialize(stored_df.join(new_versions_df, "result_id", "left_semi"))
            if had_versions
            else stored_df
        )


def _deduplicate_results(rows: DataFrame, same_result: WindowSpec) -> DataFrame:
    row_struct = F.struct(*rows.columns)
    is_duplicate = (
        F.lag(row_struct)
        .over(same_result.orderBy(*rows.columns))
        .eqNullSafe(row_struct)
    )
    return (
        rows.withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )


def _get_current_entries(rows: DataFrame, same_result: WindowSpec) -> DataFrame:
    """Drop revision markers (rows with a `deciding_id`) and the entries they supersede, then deduplicate."""
    with_latest_id_df = rows.withColumn(
        "verdict", F.max("deciding_id").over(same_result)
    )
    current_df = with_latest_id_df.filter(
        "deciding_id IS NULL AND (verdict IS NULL OR revision_id = verdict)"
    )
    return _deduplicate_results(current_df.drop("deciding_id", "verdict"), same_result)


def _split_by_location(
    rows: DataFrame, locations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at the given locations and the rest, using null-safe location matching.

    A large batch affects most locations, so join against the remaining locations instead when there are fewer.
    """
    other_locations_df = materialize(
        join_group_summary(
            rows.select(*LOCATION_KEYS).distinct(),
            locations_df,
            LOCATION_KEYS,
            "left_anti",
        )
    )
    join_options = [
        (locations_df.count(), locations_df, ("semi", "anti")),
        (other_locations_df.count(), other_locations_df, ("anti", "semi")),
    ]
    key_count, keys_df, join_types = min(join_options, key=lambda option: option[0])
    keys_df = F.broadcast(keys_df) if key_count <= _MAX_BROADCAST_LOCATIONS else keys_df
    return tuple(
        join_group_summary(rows, keys_df, LOCATION_KEYS, join_type)
        for join_type in join_types
    )
