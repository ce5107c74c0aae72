"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return rows of ``docs`` unchanged, including any extra columns. Null text is
treated as empty, null ids sort last and a null source is treated as a separate source. Every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwatch.llm import recipe
from tripwatch.llm.byte_bpe import round_trip_documents
from tripwatch.llm.documents import to_utf8_bytes
from tripwatch.llm.exact_dedup import drop_exact_duplicates
from tripwatch.llm.mixing import mix_sources
from tripwatch.llm.simhash import drop_near_duplicates
from tripwatch.llm.toxicity import drop_toxic
from tripwatch.session import materialize_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Nothing is dropped unless the labels include both toxic and non-toxic examples. The model is
    trained on the documents in ``sf_dir``, so ``docs`` need not contain any labelled documents.
    """
    training_docs = recipe.read_table(spark, sf_dir, "documents")
    return drop_toxic(docs, recipe.train_severity_model(training_docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest id.

    Fully identical rows are also reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Rows without words are dropped."""
    return mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.MIX_BUDGET, recipe.MAX_COPIES
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for empty text) and whether they round-trip."""
    return round_trip_documents(docs, recipe.load_bpe_model()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == to_utf8_bytes()).alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
