"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

The packing plan is computed from the histogram of piece lengths, which has at most `capacity` entries for any corpus.
Pieces are then ranked within each length in parallel, and each rank maps to a slot in the plan. The whole corpus is
therefore solved as a single bin packing problem, and the result does not depend on the input partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.bin_packing import BinGroup, pack_histogram
from sitelabels.llm.documents import nest_document, unnest_document, text_or_empty
from sitelabels.llm.tokenization import token_ids
from sitelabels.operators.hot_groups import add_row_numbers
from sitelabels.sources.workspace import stage

SEQUENCE_CAPACITY = 2048
ID_BYTES = 4
_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Null or empty text yields a single one-token piece.
    Every row is processed, including duplicates and rows with null or non-unique ids. Empty input gives empty output.

    Returns:
        `doc_id`, zero-based `piece`, `start` within the document, `length`, `token_ids` as little-endian unsigned
        32-bit integers, and their checksum `ids_crc32`. Other input columns are dropped.
    """
    ids = token_ids(docs.sparkSession, text_or_empty(), tokenizer_path, eos_id)
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    end_offsets = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
    exploded = docs.select("doc_id", ids.alias("ids")).select(
        "*", F.posexplode(end_offsets).alias("piece", "end")
    )
    length = F.least("end", F.lit(capacity))
    start = F.col("end") - length
    piece_tokens = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    pieces = exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        piece_tokens.alias("token_ids"),
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add or replace the zero-based `sequence_id` and `offset`, the piece's position within that sequence.

    Combinations of pieces that dominate their alternatives are assigned first, and the rest are packed by best fit.
    Pieces of equal length are assigned in order of `doc_id`, `piece` and `ids_crc32`, and duplicate rows each get
    their own slot. Empty input gives empty output. Drop `token_ids` beforehand if only the layout is needed.
    """
    key_cols = [
        "length",
        "doc_id",
        "piece",
        "ids_crc32",
        F.monotonically_increasing_id().alias("row_id"),
    ]
    staged_pieces = stage(nest_document(pieces, *key_cols), "pieces")
    histogram = dict(
        staged_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    plan = [
        dict(zip(_PLAN_COLUMNS, row))
        for row in _iter_plan_rows(pack_histogram(histogram, capacity))
    ]
    plan_table = pa.Table.from_pylist(
        plan, pa.schema(dict.fromkeys(_PLAN_COLUMNS, pa.int64()))
    )

    ranked = add_row_numbers(
        staged_pieces.drop("document"),
        ["length"],
        ["doc_id", "piece", "ids_crc32", "row_id"],
    )
    # The plan is safe to broadcast: it has a few sequence layouts per distinct length, so capacity bounds its size.
    with_plan = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan_table)), "length"
    )
    assignments = with_plan.filter(
        "row_no >= first_rank AND row_no < end_rank"
    ).selectExpr(
        "row_id",
        "first_sequence + (row_no - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (row_no - first_rank) % per_sequence * length AS offset",
    )
    packed = staged_pieces.select("row_id", "document").join(
        assignments.hint("shuffle_hash"), "row_id"
    )
    return unnest_document(
        packed, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `token_ids` and its pieces' `doc_ids` and `offsets` in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_plan_rows(plan: Sequence[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield a `_PLAN_COLUMNS` row for each length in each bin group, giving the range of piece ranks assigned to it."""
    assigned, first_sequence = Counter(), 0
    for contents, n_sequences in plan:
        offset = 0
        for length, per_sequence in contents:
            yield length, assigned[length] + 1, assigned[
                length
            ] + per_sequence * n_sequences + 1, per_sequence, first_sequence, offset
            assigned[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
