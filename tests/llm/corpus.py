"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\tthree",
    "It's 12 o'clock; we'll go.\n\n  Then   stop.  ",
    "ÄÖÜ äöü İstanbul ǅ ß",
    "no\u00a0break\u2003em\u0085next\x1c\x1fend",
    "日本語の文。もう一つ！ 🙂🙂 e\u0301",
    "nul\x00inside ▁marker <unk> <s> <|endoftext|> \ufeff\ufffd",
    "x" * 20_000,
    "again " * 5_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    return " ".join(_make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    return "".join(
        "ka lo mi ne su ta ri po de fu".split()[int(digit)] for digit in str(word_id)
    )


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with ``n_partitions`` partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        n_partitions
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create edge-case documents, with nulls in every column, a duplicate row and a reused id."""
    rows = [
        (n, text, "en", f"s{n % 2}", len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, None, None, None), (None, "without an id", None, None, None)]
    rows += [(50, "delivered twice", "de", "s0", 15)] * 2 + [
        (50, "same id", None, "s1", None)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
