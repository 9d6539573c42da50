"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.llm.documents import WORD_PATTERN, identity

Document = tuple[int | None, str | None]


def create_documents_df(
    spark: SparkSession,
    documents: Iterable[Document],
    conflicting_columns: Iterable[str] = (),
) -> DataFrame:
    """Create a three-partition DataFrame with a null `lang` and a string column for each conflicting name."""
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(documents), 3), "doc_id long, text string"
    )
    return docs_df.withColumns(
        {"lang": F.lit(None).cast("string")}
        | {name: F.lit("mine") for name in conflicting_columns}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def deduplicate_and_sort(docs_df: DataFrame) -> list[Document]:
    """Return the distinct documents in corpus order."""
    return [
        row[2:]
        for row in sorted(
            docs_df.select(*identity(), "doc_id", "text").distinct().collect(),
            key=_corpus_sort_key,
        )
    ]


def _corpus_sort_key(row: tuple) -> tuple:
    return row[:2]


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = (
        "an",
        "ber",
        "ci",
        "dö",
        "el",
        "fa",
        "gu",
        "ho",
        "ña",
        "que",
        "ri",
        "to",
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty and blank texts, null and duplicate IDs, duplicate rows and non-ASCII text."""
    rng = random.Random(0)
    text_a, text_b, text_c = (generate_text(rng, 60) for _ in range(3))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, text_a),
        (4, text_a),
        (5, f"{text_b}\n{text_a}"),
        (5, f"{text_c}\n\n{text_b}\r\n"),
        (None, f"{text_c} and more"),
        (None, "only one word"),
        (None, None),
        (-7, f"😀 日本語 ÉCOLE École {text_a}"),
        (2**63 - 2, f"  {text_b}  "),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
