"""Configuration and models shared by the built-in queries and the corpus pipeline.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a
subset of them (doc_id, quality, toxic) and ``pages`` (page_id, url, html), each stored as
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.llm.byte_bpe import serialise_model
from tripwatch.llm.mixing import cyclic_weights
from tripwatch.llm.token_counts import UnigramModel
from tripwatch.llm.toxicity import SeverityModel, fit_severity
from tripwatch.llm.vocabularies import read_ranks, vocabulary_path

SOURCE_WEIGHTS = cyclic_weights((5, 2, 1))
MIX_BUDGET = 1.5
MAX_COPIES = 2

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
UNIGRAM_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_bpe_model(tokenizer_dir: str | None = None) -> bytes:
    return serialise_model(read_ranks(vocabulary_path(BPE_RANKS_FILE, tokenizer_dir)))


def load_unigram_model(tokenizer_dir: str | None = None) -> UnigramModel:
    return UnigramModel.load(vocabulary_path(UNIGRAM_MODEL_FILE, tokenizer_dir))


def train_severity_model(docs: DataFrame, data_dir: str) -> SeverityModel:
    """Train a harmless/mild/severe model on ``docs`` using the binary labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_severity(docs, labels, grade_column="toxic", split_top_grade=True)
