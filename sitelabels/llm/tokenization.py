"""Tokenize text with a Hugging Face `tokenizers` file, for the operators that prepare training sequences."""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from sitelabels.llm import arrays
from sitelabels.llm.pretokenize import BATCH_BYTES, encode_by_chunks

_BYTES_PER_CALL = 8 << 10


def token_ids(
    spark: SparkSession,
    text_col: Column,
    tokenizer_path: str,
    eos_id: int,
    id_dtype: str = "<u4",
) -> Column:
    """Return a binary column with each text's packed token ids, followed by `eos_id`.

    Special token strings in the input are encoded as ordinary text. The tokenizer file is read once, on the driver.
    """
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    use_chunks = _is_byte_level_bpe(json.loads(tokenizer_json.value))

    def create_kernel() -> arrays.Kernel:
        encoder = _HuggingFaceEncoder(tokenizer_json.value)

        def encode(texts: pa.Array) -> pa.Array:
            ids = (
                encode_by_chunks(texts, encoder.stretches)
                if use_chunks
                else encoder.whole_texts(texts)
            )
            offsets = arrays.list_offsets(ids)
            ids_with_eos = np.insert(
                ids.flatten().to_numpy().astype(id_dtype, copy=False),
                offsets[1:],
                eos_id,
            )
            return arrays.from_bytes(ids_with_eos, offsets + np.arange(len(offsets)))

        return encode

    return arrays.apply_arrow_kernel(
        F.make_valid_utf8(text_col),
        create_kernel,
        "binary",
        BATCH_BYTES if use_chunks else 1 << 20,
    )


def get_max_token_id(tokenizer_path: str) -> int:
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where each token character maps to one input byte."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            character in model["vocab"]
            for character in pre_tokenizers.ByteLevel.alphabet()
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class _HuggingFaceEncoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def whole_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
        )

    def stretches(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in batches, then use byte lengths to split the token ids back into one list per chunk."""
        sizes = arrays.byte_lengths(chunks)
        texts = chunks.cast(pa.string())
        id_batches = (
            self._ids(texts[batch_slice].to_pylist())
            for batch_slice in arrays.iter_slices(sizes, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        return arrays.to_list_array(
            ids,
            np.searchsorted(
                arrays.sizes_to_offsets(self.token_bytes[ids]),
                arrays.sizes_to_offsets(sizes),
            ),
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        is_pretokenized = isinstance(text, list)
        return self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids
