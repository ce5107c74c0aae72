"""Fixtures for the text operators. ``TOKENIZER_DIR`` points to the vocabulary directory."""

from __future__ import annotations

import pytest
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tripwatch.llm import recipe
from tripwatch.llm.byte_bpe import SPLIT_PATTERN
from tripwatch.llm.vocabularies import read_ranks, vocabulary_path


@pytest.fixture(scope="session")
def documents(spark: SparkSession, sample_dir: str) -> DataFrame:
    return recipe.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_texts(documents: DataFrame) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.fixture(scope="session")
def library_bpe() -> tiktoken.Encoding:
    ranks = read_ranks(vocabulary_path(recipe.BPE_RANKS_FILE))
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
