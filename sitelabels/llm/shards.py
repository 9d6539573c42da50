"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

The output directory contains the shards (`shard-000000.bin`, ...), a Parquet index, and `manifest.json`, which is
written last. Shards hold only fixed-size sequences, so the offset of any slot (a position in training order) can be
computed directly. A trainer reads the shards sequentially and only needs to checkpoint its next slot to resume.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm import arrays
from sitelabels.llm.documents import (
    DOC_KEY_COLUMNS,
    identity,
    estimate_total_bytes,
    text_or_empty,
)
from sitelabels.llm.feistel import FeistelPermutation
from sitelabels.llm.tokenization import get_max_token_id, token_ids
from sitelabels.sources.files import exists, get_qualified_uri, write_text_atomically
from sitelabels.sources.workspace import stage

MANIFEST_FILENAME = "manifest.json"
# One count per stream is collected to the driver and broadcast, so past this limit streams get longer instead.
MAX_STREAMS = 1 << 22
_SEQUENCE_SCHEMA = (
    "stream int, place long, n_tokens long, doc_ids array<long>, token_ids binary"
)
_INDEX_SCHEMA = "slot long, sequence_no long, n_tokens long, doc_ids array<long>, shard int, byte_offset long, ids_crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Output layout settings. Together with the documents and the tokenizer, they fully determine the shard bytes.

    Attributes:
        end_id: End-of-text token id, appended to each document and used to pad the last sequence of a stream.
        seed: Seed for the shuffle permutation. Use a different one for each epoch.
        stream_bytes: Approximate bytes of text per stream, a hash partition of documents that is concatenated
            and then split into sequences.
    """

    end_id: int
    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    seed: int = 0
    stream_bytes: int = 8 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. `id_type` is a NumPy dtype and `index` is the index directory name."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    seed: int
    index: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)


def write_training_shards(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    layout: ShardLayout,
    passes: int = 2,
) -> DataFrame:
    """Tokenize all rows, split them into sequences, assign slots with a seeded permutation, and write the shards.

    A null or empty text produces only the end-of-text token, and a long text spans as many sequences as needed.
    Every row is written, including those with null or duplicate ids. Empty input produces a manifest with no shards.
    Columns other than `doc_id` and `text` are ignored. Shards are written atomically, so failed tasks and
    interrupted runs are safe to retry, but a directory that already has a manifest raises `FileExistsError`.

    Args:
        output_dir: A directory accessible to both Spark and PyArrow from every executor.
        passes: Number of slot ranges to shuffle one after another. More passes need less scratch space.

    Returns:
        The index, with one row per `slot`: its `sequence_no` before shuffling, `n_tokens` excluding padding, the
        `doc_ids` it contains, its `shard` and `byte_offset`, and the `ids_crc32` checksum of the written bytes.
    """
    spark = docs.sparkSession
    if exists(spark, f"{output_dir}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{output_dir} already holds finished shards")
    id_type = (
        "<u2"
        if max(get_max_token_id(tokenizer_path), layout.end_id) < 1 << 16
        else "<u4"
    )
    sequences, num_sequences = _assign_slots(
        stage(_build_sequences(docs, tokenizer_path, layout, id_type), "sequences"),
        layout.seed,
    )
    index_name = f"index-{uuid.uuid4().hex}"
    manifest = Manifest(
        num_sequences,
        layout.sequence_length,
        layout.sequences_per_shard,
        id_type,
        layout.end_id,
        layout.seed,
        index_name,
    )

    sequences = sequences.withColumn(
        "shard", F.expr(f"int(slot DIV {layout.sequences_per_shard})")
    )
    write_partition = partial(
        _write_shard, folder_uri=get_qualified_uri(spark, output_dir), manifest=manifest
    )
    index_dfs = [spark.createDataFrame([], _INDEX_SCHEMA)]
    shards_per_pass = max(-(-manifest.shards // passes), 1)
    for first_shard in range(0, manifest.shards, shards_per_pass):
        pass_df = sequences.filter(
            F.col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        sorted_df = pass_df.repartitionById(
            shards_per_pass, F.col("shard") - first_shard
        ).sortWithinPartitions("slot")
        index_dfs.append(
            stage(sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA), "shard-index")
        )

    reduce(DataFrame.union, index_dfs).write.parquet(f"{output_dir}/{index_name}")
    write_text_atomically(
        spark,
        f"{output_dir}/{MANIFEST_FILENAME}",
        json.dumps(asdict(manifest), indent=2),
    )
    return spark.read.parquet(f"{output_dir}/{index_name}")


def read_sequences(folder_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Meant for the trainer; needs no Spark session."""
    fs, shard_dir = FileSystem.from_uri(folder_uri)
    with fs.open_input_stream(f"{shard_dir}/{MANIFEST_FILENAME}") as stream:
        manifest = Manifest(**json.load(stream))
    first_shard, slots_to_skip = divmod(first_slot, manifest.sequences_per_shard)
    for shard in range(first_shard, manifest.shards):
        with fs.open_input_file(f"{shard_dir}/{shard_filename(shard)}") as stream:
            stream.seek(
                min(slots_to_skip * manifest.stride, stream.size())
                if shard == first_shard
                else 0
            )
            while sequence := stream.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.id_type)


def shard_filename(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _build_sequences(
    docs: DataFrame, tokenizer_path: str, layout: ShardLayout, id_type: str
) -> DataFrame:
    def split_stream(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
        data, byte_offsets = arrays.to_bytes(stream["ids"].combine_chunks())
        ids = data.view(id_type)
        starts = np.arange(0, len(ids), layout.sequence_length)
        ends = np.minimum(starts + layout.sequence_length, len(ids))
        padded = np.pad(
            ids, (0, -len(ids) % layout.sequence_length), constant_values=layout.end_id
        )
        doc_offsets = byte_offsets // ids.itemsize
        first_docs = np.searchsorted(doc_offsets, starts, "right") - 1
        end_docs = np.searchsorted(doc_offsets, ends)
        doc_ids = (
            stream["doc_id"]
            .combine_chunks()
            .take(arrays.concat_ranges(first_docs, end_docs))
        )
        return pa.table(
            {
                "stream": pa.repeat(stream["stream"][0], len(starts)),
                "place": np.arange(len(starts)),
                "n_tokens": ends - starts,
                "doc_ids": arrays.to_list_array(
                    doc_ids, arrays.sizes_to_offsets(end_docs - first_docs)
                ),
                "token_ids": arrays.from_bytes(padded, np.append(starts, len(padded))),
            }
        )

    num_streams = min(
        estimate_total_bytes(docs) // layout.stream_bytes + 1, MAX_STREAMS
    )
    ids = token_ids(
        docs.sparkSession, text_or_empty(), tokenizer_path, layout.end_id, id_type
    )
    tokenized = docs.select(F.col("doc_id").cast("long"), *identity(), ids.alias("ids"))
    partitioned = tokenized.withColumn(
        "stream", F.pmod("doc_key", num_streams).cast("int")
    ).repartitionById(num_streams, "stream")
    return partitioned.groupBy("stream").applyInArrow(split_stream, _SEQUENCE_SCHEMA)


def _assign_slots(sequences: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Add `sequence_no`, a global index across streams, and its permuted `slot`. Also return the sequence count."""
    counts = sequences.groupBy("stream").count().toArrow()
    stream_offsets = arrays.sizes_to_offsets(
        np.bincount(counts["stream"].to_numpy(), counts["count"].to_numpy()).astype(
            np.int64
        )
    )
    permutation = FeistelPermutation(int(stream_offsets[-1]), seed)
    broadcast_offsets = sequences.sparkSession.sparkContext.broadcast(stream_offsets)

    def add_slot_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_numbers = (
                broadcast_offsets.value[batch["stream"].to_numpy()]
                + batch["place"].to_numpy()
            )
            slots = permutation.forward(sequence_numbers)
            yield batch.append_column(
                "sequence_no", pa.array(sequence_numbers)
            ).append_column("slot", pa.array(slots))

    return (
        sequences.mapInArrow(
            add_slot_columns, f"{_SEQUENCE_SCHEMA}, sequence_no long, slot long"
        ),
        permutation.size,
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder_uri: str, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    """Write one partition (a sorted range of slots) to a hidden temp file, then rename it. Yield its index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, shard_dir = FileSystem.from_uri(folder_uri)
    fs.create_dir(shard_dir)
    filename = shard_filename(first_batch["shard"][0].as_py())
    temp_path = f"{shard_dir}/_{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            data, batch_offsets = arrays.to_bytes(batch["token_ids"])
            file_offsets = stream.tell() + batch_offsets[:-1]
            stream.write(data)
            checksums = np.fromiter(
                map(zlib.crc32, data.reshape(-1, manifest.stride)), np.int64
            )
            index_rows = batch.select(
                ["slot", "sequence_no", "n_tokens", "doc_ids", "shard"]
            )
            yield index_rows.append_column(
                "byte_offset", pa.array(file_offsets)
            ).append_column("ids_crc32", pa.array(checksums))
    fs.move(temp_path, f"{shard_dir}/{filename}")
