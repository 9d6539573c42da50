"""Test the pipeline stages individually and end to end. The documents and their email address are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sitelabels.llm import arrays
from sitelabels.llm.pretokenize import resolve_tokenizer_path
from sitelabels.llm.queries import TRAINING_TOKENIZER
from sitelabels.sources import files
from sitelabels.sources.workspace import get_checkpoint_dir
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "line",
    "fingerprint",
    "pii_spans",
    "length",
    "offset",
    "document",
    "n_chars",
    "a.b",
)
BOILERPLATE_LINE = "Subscribe to our weekly newsletter today"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write the input tables and return their directory and the expected output text by document ID."""
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_text(rng, rng.randint(40, 900)) for doc_id in range(100, 130)
    } | {130: generate_text(rng, 4000)}
    low_quality_texts = {
        doc_id: generate_text(rng, rng.randint(40, 900)).replace(" ", "### ")
        for doc_id in range(200, 212)
    }
    injected_texts = {
        101: f"{BOILERPLATE_LINE}\n{clean_texts[101]}",
        102: f"{clean_texts[102]}\n{BOILERPLATE_LINE}!",
        103: f"{clean_texts[103]} ann@example.org",
        131: f"{clean_texts[130]} furthermore",
        132: "too short",
    }
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_documents_df(
        spark, (clean_texts | low_quality_texts | injected_texts).items()
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in range(110, 130)] + [
        (doc_id, 0) for doc_id in range(200, 208)
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir, clean_texts | {
        101: injected_texts[101],
        103: f"{clean_texts[103]} [EMAIL]",
    }


def test_packed_tokens_reflect_all_stages(spark, corpus):
    data_dir, expected = corpus
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [1, 2, 3, None, None]),
        ("line_dedup", []),
        ("simhash_near_dedup", [2, 3, 4, None]),
        ("pii", []),
        ("best_fit_packing", []),
    ],
)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, corpus, output_dir, name, dropped
):
    documents = [
        *make_edge_case_documents(),
        (9, generate_text(random.Random(2), 100_000)),
    ]
    docs_df = create_documents_df(spark, documents, CONFLICTING_COLUMNS)
    STAGES[name](spark, docs_df, corpus[0]).write.parquet(output_dir)
    result_df = spark.read.parquet(output_dir)
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes and {
            row[3:] for row in result_df.collect()
        } == {("mine",) * len(CONFLICTING_COLUMNS)}
    assert Counter(row.doc_id for row in result_df.collect()) + Counter(
        dropped
    ) == Counter(row[0] for row in documents)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus, name):
    assert (
        STAGES[name](spark, create_documents_df(spark, []), corpus[0]).collect() == []
    )


def test_worker_releases_unused_arrow_memory_before_task_ends(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr(arrays.F, "arrow_udf", lambda function, _: function)
    for result in arrays.apply_arrow_kernel(
        iter([pa.array(["ab", "cd"])]), lambda: lambda texts: texts, "string", 2
    ):
        events.extend(result.to_pylist())
    assert events == ["ab", "cd", "released"]


def test_line_dedup_leaves_no_corpus_copy_in_checkpoint_dir(spark, small_data):
    rng = random.Random(2)
    texts = [rng.randbytes(2000).hex() for _ in range(500)]
    size_before = files.get_size_in_bytes(spark, get_checkpoint_dir(spark))
    deduplicated_df = STAGES["line_dedup"](
        spark, create_documents_df(spark, enumerate(texts)), small_data
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(texts)
    assert (
        files.get_size_in_bytes(spark, get_checkpoint_dir(spark)) - size_before
        < sum(map(len, texts)) / 10
    )
