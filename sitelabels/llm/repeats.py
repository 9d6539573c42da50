"""Distributed exact substring deduplication: scale an in-memory duplicate search to a corpus of any size.

Every window of text has an *anchor*, a short substring shared by all identical windows. Only text around duplicate
anchors is shuffled for the search, using a partition key (`home`) that co-locates all of its copies:

1. Duplicate rows are collapsed and the documents are hash-partitioned into blocks. This is the only shuffle of the
   full text, and every step reuses it.
2. Each block emits its distinct anchors. An anchor that occurs in several blocks, or repeats within one, gets a
   partition key derived from the page of its first occurrence, so a duplicated passage is shuffled in one piece.
3. The passages around these anchors are shuffled by that key, and the search marks all but the first occurrence.
4. Hot anchors are salted across several keys to limit skew. The few windows left unmarked are regrouped by anchor,
   as contiguous runs, and searched again. If even those could overload one key, they are instead shuffled as
   individual windows, partitioned by content hash.
5. The matches are shuffled back to their blocks and removed from the text.

Hashes are only used for partitioning. The search compares the actual text, so collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitelabels.llm import arrays
from sitelabels.llm.documents import (
    DOC_KEY_COLUMNS,
    identity,
    estimate_total_bytes,
    text_or_empty,
)
from sitelabels.llm.units import Units, iter_anchor_runs

_READ_BYTES = 1 << 20
_SEARCH_BYTES = 40_000
# Up to this many salt bits, an anchor's unmarked windows are regrouped under one key (at worst, 64 keys' passages).
_REGROUP_SALT_BITS = 6

_ANCHOR_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        "anchor": pa.list_(pa.int32()),
        "page": pa.list_(pa.int16()),
        "uses": pa.list_(pa.int32()),
        "repeats": pa.list_(pa.bool_()),
    }
)
_ANCHOR_ORIGIN_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        "anchor": pa.list_(pa.int32()),
        "origin": pa.list_(pa.int64()),
        "salt_bits": pa.list_(pa.int8()),
    }
)
# A row with `content` is a passage to search. A row without is a match: `length` duplicate units from `start`.
# A single-window row has a null `home` and is partitioned by content hash; `also_at` lists its other offsets
# in the same document.
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_order": pa.int64(),
        "doc_key": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "also_at": pa.list_(pa.int64()),
        "content": pa.binary(),
        "home": pa.int32(),
        "salt_bits": pa.int8(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_units": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
        "rows": pa.int64(),
    }
)


@dataclass(frozen=True)
class RepeatSearch:
    """Defines what counts as a duplicate and how to find duplicates among passages that fit in memory.

    Attributes:
        window: Minimum length of a duplicate, in units.
        within_document: Whether a window can be a duplicate of another window in the same document.
        later_copies: Takes passages in corpus order and the `doc_order` of each. Returns a mask of start positions
            of windows that also occur earlier, marking enough of them to cover all such windows.
    """

    units: type[Units]
    window: int
    within_document: bool
    later_copies: Callable[[Units, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PartitionSizes:
    """Partition tuning parameters. They affect performance only, never the result.

    Attributes:
        block_bytes: Bytes of text per task. A task needs several times this much memory.
        page_windows: Page length, in windows.
        home_copies: Maximum occurrences of an anchor under one partition key before the anchor is salted.
    """

    block_bytes: int = 16 << 20
    page_windows: int = 16
    home_copies: int = 256


def remove_repeats(
    docs: DataFrame, search: RepeatSearch, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove duplicate substrings.

    Returns:
        For each input row, its `doc_id`, `n_units`, `n_removed`, the removed `spans` (in units) and the `kept` bytes.
    """
    if search.window < 1:
        raise ValueError("A repeat must be at least one unit long")
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, -(-estimate_total_bytes(docs) // sizes.block_bytes)
    )
    steps = _ExecutorSteps(search, sizes, num_partitions)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "block").groupBy("block")

    def run_search_pass(df: DataFrame) -> DataFrame:
        partition_key = F.coalesce(
            "home",
            F.when(F.isnull("content"), F.hash("doc_key")).otherwise(F.hash("content")),
        )
        partitioned_df = df.repartition(num_partitions, partition_key).withColumn(
            "home", partition_key
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "home", *DOC_KEY_COLUMNS, "start"
        )
        return sorted_df.mapInArrow(
            steps.search_homes, from_arrow_schema(_PASSAGE_SCHEMA)
        )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        *identity(),
        text_or_empty().cast("binary").alias("text"),
    )
    block_id = F.pmod("doc_key", num_partitions).cast("int").alias("block")
    counted_df = texts.mapInArrow(
        _count_duplicate_rows, f"{texts.schema.toDDL()}, rows long"
    )
    blocks = group_by_block(counted_df.select("*", block_id))
    anchors = blocks.applyInArrow(
        lambda block: steps.list_anchors(block), from_arrow_schema(_ANCHOR_SCHEMA)
    )
    buckets = anchors.repartitionById(num_partitions, "bucket").groupBy("bucket")
    origins = buckets.applyInArrow(
        lambda bucket: steps.assign_homes(bucket),
        from_arrow_schema(_ANCHOR_ORIGIN_SCHEMA),
    )
    passages = blocks.cogroup(group_by_block(origins)).applyInArrow(
        lambda block, block_origins: steps.cut_passages(block, block_origins),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )
    exploded_start = F.expr(
        "explode(array_append(coalesce(also_at, array()), start)) AS start"
    )
    matches = run_search_pass(run_search_pass(passages)).select(
        block_id, *DOC_KEY_COLUMNS, exploded_start, "length"
    )
    deduped = blocks.cogroup(group_by_block(matches)).applyInArrow(
        lambda block, block_matches: steps.remove(block, block_matches),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return deduped.withColumn("rows", F.expr("explode(sequence(1, rows))")).drop("rows")


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an `anchor`. `first` and `end` are batch positions; `offset` is relative to `doc`."""

    first: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    offset: np.ndarray
    page: np.ndarray
    anchor: np.ndarray

    def only(self, mask: np.ndarray) -> _AnchorRuns:
        return _AnchorRuns(*(column[mask] for column in self))


class _ExecutorSteps:
    """Steps that run on the executors. The number of anchor buckets equals the number of document blocks."""

    def __init__(self, search: RepeatSearch, sizes: PartitionSizes, num_buckets: int):
        self.search = search
        self.sizes = sizes
        self.buckets = num_buckets
        self.overhang = search.window - 1
        self.anchor_units = (search.window + 1) // 2
        self.page_units = sizes.page_windows * search.window

    def list_anchors(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct anchors, as one row of list columns per bucket."""
        run_columns = [
            (runs.anchor, runs.page, runs.doc)
            for _, runs in self._anchor_runs(_deduplicate_documents(block))
        ]
        if not run_columns:
            return _ANCHOR_SCHEMA.empty_table()
        anchor, page, doc = map(np.concatenate, zip(*run_columns))
        order = np.argsort(anchor)
        offsets = arrays.run_offsets(anchor[order])
        first = np.minimum.reduceat(order, offsets[:-1])
        last = np.maximum.reduceat(order, offsets[:-1])
        columns = {
            "anchor": anchor[first].astype(np.int32),
            "page": page[first],
            "uses": np.diff(offsets).astype(np.int32),
            "repeats": (
                first != last
                if self.search.within_document
                else doc[first] != doc[last]
            ),
        }
        grouped = _collect_lists_by_key("bucket", anchor[first] >> 32, columns)
        return pa.table(
            grouped | {"block": pa.repeat(block["block"][0], len(grouped["bucket"]))},
            schema=_ANCHOR_SCHEMA,
        )

    def assign_homes(self, bucket: pa.Table) -> pa.Table:
        """Return the bucket's duplicate anchors with their first page and salt bits, as one row of lists per block."""
        anchor, page, counts, is_repeated = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in _ANCHOR_SCHEMA.names[2:]
        )
        block = _repeat_per_anchor(bucket, "block")
        order = np.argsort(anchor)
        block_counts = np.diff(arrays.run_offsets(anchor[order]))
        order = order[np.repeat(block_counts > 1, block_counts) | is_repeated[order]]

        offsets = arrays.run_offsets(anchor[order])
        page_ids = (block[order] << 16) | page[order].view(np.uint16)
        origin = np.minimum.reduceat(page_ids, offsets[:-1])
        skew_factor = np.maximum(
            arrays.segment_sums(counts[order], offsets) / self.sizes.home_copies, 1
        )
        salt_bits = np.ceil(np.log2(skew_factor)).astype(np.int8)

        block_order = np.argsort(block[order], kind="stable")
        group_idx = arrays.parent_indices(offsets)[block_order]
        order = order[block_order]
        columns = {
            "anchor": anchor[order],
            "origin": origin[group_idx],
            "salt_bits": salt_bits[group_idx],
        }
        grouped = _collect_lists_by_key("block", block[order], columns)
        return pa.table(
            grouped | {"bucket": pa.repeat(bucket["bucket"][0], len(grouped["block"]))},
            schema=_ANCHOR_ORIGIN_SCHEMA,
        )

    def cut_passages(self, block: pa.Table, anchor_origins: pa.Table) -> pa.Table:
        """Extract the passages to search: maximal runs of consecutive windows that share a partition key."""
        passages = [_PASSAGE_SCHEMA.empty_table()]
        if not len(anchor_origins):
            return passages[0]
        low_bits, origins, salt_bits = (
            pc.list_flatten(anchor_origins[name]).to_numpy()
            for name in _ANCHOR_ORIGIN_SCHEMA.names[2:]
        )
        dup_anchors = (
            _repeat_per_anchor(anchor_origins, "bucket") << 32
        ) | low_bits.view(np.uint32)
        order = np.argsort(dup_anchors)
        dup_anchors = dup_anchors[order]
        origins = origins[order]
        salt_bits = salt_bits[order].astype(np.uint64)
        docs = _deduplicate_documents(block)
        doc_keys = docs.select(DOC_KEY_COLUMNS).combine_chunks()
        for units, runs in self._anchor_runs(docs):
            anchor_idx = np.minimum(
                np.searchsorted(dup_anchors, runs.anchor), len(dup_anchors) - 1
            )
            is_duplicate = dup_anchors[anchor_idx] == runs.anchor
            anchor_idx = anchor_idx[is_duplicate]
            runs = runs.only(is_duplicate)
            salt = arrays.mix64(
                doc_keys["doc_key"].to_numpy()[runs.doc] + runs.page
            ) & ((1 << salt_bits[anchor_idx]) - 1)
            run_salt_bits = salt_bits[anchor_idx].astype(np.int8)
            partition_key = arrays.mix64(
                arrays.mix64(origins[anchor_idx]) + salt
            ).astype(np.int32)

            cumulative_gaps = (
                runs.first - arrays.sizes_to_offsets(runs.end - runs.first)[:-1]
            )
            offsets = arrays.run_offsets(
                partition_key,
                run_salt_bits > 0,
                run_salt_bits > _REGROUP_SALT_BITS,
                cumulative_gaps,
                runs.doc,
            )
            first_run = offsets[:-1]
            last_run = offsets[1:] - 1
            content = units.excerpts(
                runs.first[first_run], runs.end[last_run] + self.overhang
            )
            columns = {
                "start": runs.offset[first_run],
                "content": content,
                "home": partition_key[first_run],
                "salt_bits": run_salt_bits[first_run],
            }
            passages.append(
                _build_passage_table(doc_keys.take(runs.doc[first_run]), **columns)
            )
        return pa.concat_tables(passages).combine_chunks()

    def search_homes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicates in passages sorted by partition key, then corpus order. Existing matches pass through."""
        carryover = _PASSAGE_SCHEMA.empty_table()
        for batch in batches:
            rows = pa.table(batch).cast(_PASSAGE_SCHEMA)
            results = [rows.filter(rows["content"].is_null())]
            rows = pa.concat_tables(
                [carryover, rows.filter(rows["content"].is_valid())]
            ).combine_chunks()
            is_new = np.arange(len(rows)) >= len(carryover)
            group_offsets = arrays.run_offsets(rows["home"].to_numpy())
            for group_slice in arrays.iter_slices(
                arrays.segment_sums(
                    arrays.byte_lengths(rows["content"]), group_offsets
                ),
                _SEARCH_BYTES,
            ):
                row_slice = slice(
                    group_offsets[group_slice.start], group_offsets[group_slice.stop]
                )
                results.extend(self._search(rows[row_slice], is_new[row_slice]))
            if len(rows):
                # The last group may continue in the next batch, which only needs each passage's first occurrence.
                last_group = rows[group_offsets[-2] :]
                content_ids = (
                    last_group["content"]
                    .combine_chunks()
                    .dictionary_encode()
                    .indices.to_numpy()
                )
                carryover = last_group.take(
                    np.unique(content_ids, return_index=True)[1]
                )
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    def remove(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Return every row of the block with its document's matched spans removed."""
        indexed_keys = block.select(DOC_KEY_COLUMNS).append_column(
            "row", pa.array(np.arange(len(block)))
        )
        matches = matches.join(
            indexed_keys, DOC_KEY_COLUMNS, use_threads=False
        ).sort_by("row")
        row, start, length = (
            matches[name].to_numpy() for name in ("row", "start", "length")
        )
        results = []
        for doc_slice, units in self._read(block):
            match_slice = slice(
                *np.searchsorted(row, [doc_slice.start, doc_slice.stop])
            )
            match_starts = (
                units.bounds[row[match_slice] - doc_slice.start] + start[match_slice]
            )
            is_removed = arrays.covered(
                units.bounds[-1], match_starts, match_starts + length[match_slice]
            )
            starts, ends = arrays.find_true_runs(is_removed, units.bounds)
            span_offsets = np.searchsorted(starts, units.bounds)
            doc_starts = units.bounds[arrays.parent_indices(span_offsets)]
            spans = pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts], ["start", "end"]
            )
            counts = np.diff(units.bounds), arrays.segment_sums(
                ends - starts, span_offsets
            )
            columns = [
                block["doc_id"][doc_slice],
                *counts,
                arrays.to_list_array(spans, span_offsets),
                units.without(is_removed),
            ]
            results.append(
                pa.table([*columns, block["rows"][doc_slice]], schema=_RESULT_SCHEMA)
            )
        return pa.concat_tables(results)

    def _search(self, rows: pa.Table, is_new: np.ndarray) -> Iterator[pa.Table]:
        """Yield the matches in the new passages, then the unmarked windows of the salted ones for a second pass."""
        order = np.lexsort(
            [rows[name].to_numpy() for name in ("start", "doc_key", "doc_order")]
        )
        rows, is_new = rows.take(order), is_new[order]
        units = self.search.units(rows["content"].combine_chunks())
        passage_idx = arrays.parent_indices(units.bounds)
        shift = rows["start"].to_numpy() - units.bounds[:-1]
        is_duplicate = self.search.later_copies(units, rows["doc_order"].to_numpy())

        starts, ends = arrays.find_true_runs(
            is_duplicate & is_new[passage_idx], units.bounds
        )
        doc_keys = rows.select([*DOC_KEY_COLUMNS, "also_at"]).take(passage_idx[starts])
        yield _build_passage_table(
            doc_keys,
            start=starts + shift[passage_idx[starts]],
            length=ends - starts + self.overhang,
        )

        salt_bits = rows["salt_bits"].fill_null(0).to_numpy() * is_new
        if not salt_bits.any():
            return
        is_unresolved = (
            (salt_bits > 0)[passage_idx]
            & ~is_duplicate
            & arrays.full_window_mask(units.bounds, self.search.window)
        )
        starts, ends = arrays.find_true_runs(is_unresolved, units.bounds)
        doc_keys = rows.select(DOC_KEY_COLUMNS)
        can_regroup = salt_bits[passage_idx[starts]] <= _REGROUP_SALT_BITS
        if can_regroup.any():
            positions = starts[can_regroup]
            content = units.excerpts(positions, ends[can_regroup] + self.overhang)
            yield self._by_anchor(
                doc_keys.take(passage_idx[positions]),
                positions + shift[passage_idx[positions]],
                content,
            )
        if not can_regroup.all():
            positions = arrays.concat_ranges(starts[~can_regroup], ends[~can_regroup])
            content = units.excerpts(positions, positions + self.search.window)
            yield _distinct_window_rows(
                doc_keys.take(passage_idx[positions]),
                positions + shift[passage_idx[positions]],
                content,
            )

    def _by_anchor(
        self, doc_keys: pa.Table, starts: np.ndarray, content: pa.Array
    ) -> pa.Table:
        """Split passages into runs of windows that share an anchor, using the anchor hash as the partition key."""
        units = self.search.units(content)
        run_starts, run_ends, hashes = map(
            np.concatenate,
            zip(*iter_anchor_runs(units, self.search.window, self.anchor_units)),
        )
        passage_idx = np.searchsorted(units.bounds, run_starts, "right") - 1
        start = starts[passage_idx] + run_starts - units.bounds[passage_idx]
        content = units.excerpts(run_starts, run_ends + self.overhang)
        return _build_passage_table(
            doc_keys.take(passage_idx),
            start=start,
            content=content,
            home=hashes.astype(np.int32),
        )

    def _read(self, docs: pa.Table) -> Iterator[tuple[slice, Units]]:
        for doc_slice in arrays.iter_slices(
            arrays.byte_lengths(docs["text"]), _READ_BYTES
        ):
            yield doc_slice, self.search.units(docs["text"][doc_slice].combine_chunks())

    def _anchor_runs(self, docs: pa.Table) -> Iterator[tuple[Units, _AnchorRuns]]:
        unit_offset = 0
        for doc_slice, units in self._read(docs):
            for run_starts, run_ends, hashes in iter_anchor_runs(
                units, self.search.window, self.anchor_units
            ):
                # The high bits hold the bucket id. Bucket size is constant as the corpus grows, so 32 low bits suffice.
                anchor = hashes % (self.buckets << 32)
                doc_idx = np.searchsorted(units.bounds, run_starts, "right") - 1
                page = ((unit_offset + run_starts) // self.page_units).astype(np.int16)
                block_doc_idx = (doc_slice.start + doc_idx).astype(np.int32)
                yield units, _AnchorRuns(
                    run_starts,
                    run_ends,
                    block_doc_idx,
                    run_starts - units.bounds[doc_idx],
                    page,
                    anchor,
                )
            unit_offset += units.bounds[-1]


def _count_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, offsets = _group_rows(batch[name].to_numpy() for name in DOC_KEY_COLUMNS)
        yield batch.take(order[offsets[:-1]]).append_column(
            "rows", pa.array(np.diff(offsets))
        )


def _deduplicate_documents(block: pa.Table) -> pa.Table:
    """Return one row per document, in an order that is deterministic across task retries."""
    order, offsets = _group_rows(block[name].to_numpy() for name in DOC_KEY_COLUMNS)
    return block.take(order[offsets[:-1]])


def _group_rows(keys: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort rows by key, and the offsets of the resulting groups."""
    keys = list(keys)
    order = np.lexsort(keys[::-1])
    return order, arrays.run_offsets(*(key[order] for key in keys))


def _repeat_per_anchor(table: pa.Table, column_name: str) -> np.ndarray:
    return np.repeat(
        table[column_name].to_numpy().astype(np.int64),
        pc.list_value_length(table["anchor"]).to_numpy(),
    )


def _collect_lists_by_key(
    key_name: str, sorted_keys: np.ndarray, columns: dict[str, np.ndarray]
) -> dict:
    offsets = arrays.run_offsets(sorted_keys)
    list_columns = {
        name: arrays.to_list_array(values, offsets) for name, values in columns.items()
    }
    return {key_name: sorted_keys[offsets[:-1]].astype(np.int32), **list_columns}


def _distinct_window_rows(
    doc_keys: pa.Table, starts: np.ndarray, content: pa.Array
) -> pa.Table:
    """Return one row per distinct window in each document, with its other start offsets in `also_at`."""
    keys = [
        content.dictionary_encode().indices.to_numpy(),
        *(doc_keys[name].to_numpy() for name in DOC_KEY_COLUMNS),
    ]
    order, offsets = _group_rows(keys)
    first = order[offsets[:-1]]
    other_starts = arrays.to_list_array(
        np.delete(starts[order], offsets[:-1]), offsets - np.arange(len(offsets))
    )
    return _build_passage_table(
        doc_keys.take(first),
        start=starts[first],
        also_at=other_starts,
        content=content.take(first),
    )


def _build_passage_table(
    doc_keys: pa.Table, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a `_PASSAGE_SCHEMA` table from the given columns. The rest default to null, or empty for `also_at`."""
    defaults = {
        field.name: pa.nulls(len(doc_keys), field.type) for field in _PASSAGE_SCHEMA
    }
    # Spark transfers long runs of null lists to Python much more slowly than runs of empty lists.
    defaults["also_at"] = arrays.to_list_array(
        np.empty(0, np.int64), np.zeros(len(doc_keys) + 1, np.int32)
    )
    return pa.table(
        defaults | dict(zip(doc_keys.column_names, doc_keys.columns)) | columns,
        schema=_PASSAGE_SCHEMA,
    )
