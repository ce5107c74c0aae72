"""Queries that apply each text operator to a full table in a data directory (see ``recipe``).

Where a query can be expressed in SQL, ``<NAME>_SQL`` holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.llm import recipe
from tripwatch.llm.byte_bpe import round_trip_documents
from tripwatch.llm.exact_dedup import exact_duplicates
from tripwatch.llm.html_text import extract_main_text
from tripwatch.llm.language_model import score_documents
from tripwatch.llm.mixing import plan_mix
from tripwatch.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from tripwatch.llm.simhash import near_duplicates
from tripwatch.llm.span_dedup import remove_repeated_spans
from tripwatch.llm.token_counts import count_tokens
from tripwatch.llm.toxicity import score_toxicity
from tripwatch.session import materialize_table


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return recipe.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(_read_documents(spark, data_dir))


LM_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM split
), endings AS (
    SELECT *, lag(word) OVER earlier || ' ' || word AS pair,
           lag(word, 2) OVER earlier || ' ' || lag(word) OVER earlier || ' ' || word AS triple
    FROM places WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place, greatest(count(*) OVER () - size, 1) AS c0,
           count(word) OVER (PARTITION BY word)
               - count(word) OVER (PARTITION BY word, doc_id) AS c1,
           count(pair) OVER (PARTITION BY pair)
               - count(pair) OVER (PARTITION BY pair, doc_id) AS c2,
           count(triple) OVER (PARTITION BY triple)
               - count(triple) OVER (PARTITION BY triple, doc_id) AS c3
    FROM endings
), scores AS (
    SELECT doc_id, c1 = 0 AS unseen, least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER earlier
                WHEN c2 > 0 THEN c2 / lag(c1) OVER earlier
                ELSE greatest(c1, 1) / c0 END AS ratio
    FROM counts WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (unseen) AS n_unseen,
       coalesce(sum(log10(ratio) + steps * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = _read_documents(spark, data_dir, "source")
    plan = plan_mix(docs, recipe.SOURCE_WEIGHTS, recipe.MIX_BUDGET, recipe.MAX_COPIES)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    counts = count_tokens(_read_documents(spark, data_dir), recipe.load_unigram_model())
    return counts.select("doc_id", "n_tokens", "n_pre_tokens")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 = harmless, 2 = severe) and classification."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, recipe.train_severity_model(docs, data_dir)).drop(
        "text"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


EXACT_DEDUP_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM compared
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed ranges."""
    return remove_repeated_spans(_read_documents(spark, data_dir))


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    round_trip = round_trip_documents(
        _read_documents(spark, data_dir), recipe.load_bpe_model()
    )
    return round_trip.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using per-language cutoffs."""
    signals = materialize_table(
        measure_quality(_read_documents(spark, data_dir, "lang")).drop("text")
    )
    cutoffs = calibrate_cutoffs(signals, recipe.read_table(spark, data_dir, "labels"))
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flagged = apply_cutoffs(signals, cutoffs)
    return flagged.select(
        "doc_id", *signal_columns, "base_failed", "kept", "failed_rules"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = recipe.read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )
