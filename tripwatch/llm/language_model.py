"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) using counts and joins.

1. Documents are grouped into blocks of about a million words and written to a table bucketed by block.
2. Each block is exploded into n-grams. These are pre-aggregated, so even the most frequent n-gram
   is shuffled only once per block, and then hash-partitioned into shards.
3. Each shard aggregates its part of the count table and joins it to the n-grams it received.
4. The joined counts are regrouped by block, where word scores are computed and summed per document.

The n-grams for each block and shard are packed into a single row: one Spark row per n-gram would
make the shuffle several times the size of the corpus. Blocks and shards grow in number rather than
size, so no table is pruned, broadcast or collected.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.llm.documents import annotate, doc_id
from tripwatch.llm.packing import pack, unpack
from tripwatch.session import scratch_path

_NGRAMS_SCHEMA = "block long, shard long, gaps binary, counts binary"
_JOINED_COUNTS_SCHEMA = "block long, shard long, totals binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unseen long, log10_score double"
)


@dataclass(frozen=True)
class _ModelConfig:
    order: int
    backoff: float
    corpus_words: int
    shards: int


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_words: int = 1_000_000,
    shard_ngrams: int = 2_000_000,
) -> DataFrame:
    """Score each document against the n-grams of ``corpus``, or leave-one-out by default.

    Text is lowercased and split on whitespace. A word's score is the count of its longest matching
    n-gram divided by the count of that n-gram's context, times ``backoff`` per dropped context word.
    An out-of-vocabulary word backs off once more, to a count of one. Context never crosses document
    boundaries. N-grams are identified by a 64-bit hash.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unseen``, the summed ``log10_score`` and
    ``perplexity`` for every row. Null and empty texts score 0 and have a null perplexity.
    Duplicate rows contribute to each other's counts. IDs are only passed through and may be null.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    blocks = _assign_blocks(docs, block_words, scored=True, counted=corpus is None)
    if corpus is not None:
        blocks = blocks.unionByName(
            _assign_blocks(corpus, block_words, scored=False, counted=True)
        )
    blocks = _write_bucketed_table(blocks, "block")
    total_words, corpus_words = blocks.selectExpr(
        "coalesce(sum(n_words), 0)", "coalesce(sum(n_words) FILTER (WHERE counted), 0)"
    ).first()
    config = _ModelConfig(
        order, backoff, corpus_words, 1 + order * total_words // shard_ngrams
    )

    ngrams = blocks.groupBy("block").applyInArrow(
        lambda rows: _shard_ngram_counts(config, rows), _NGRAMS_SCHEMA
    )
    joined_counts = ngrams.groupBy("shard").applyInArrow(
        _join_count_table, _JOINED_COUNTS_SCHEMA
    )
    by_block = (
        blocks.filter("scored").groupBy("block").cogroup(joined_counts.groupBy("block"))
    )
    scores = by_block.applyInArrow(
        lambda block, totals: _sum_scores(config, block, totals), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _assign_blocks(
    docs: DataFrame, block_words: int, scored: bool, counted: bool
) -> DataFrame:
    """Assign each partition's rows to blocks of about ``block_words`` words, without a shuffle."""

    def make_block_assigner() -> Callable[[bytes], tuple[int, int]]:
        word_offset = 0

        def assign_block(text: bytes) -> tuple[int, int]:
            nonlocal word_offset
            block_index, n_words = word_offset // block_words, len(text.split())
            word_offset += n_words + 1
            return block_index, n_words

        return assign_block

    lowercased_df = docs.select(
        doc_id(), F.expr("lower(coalesce(string(text), '')) AS text")
    )
    assigned_df = annotate(
        lowercased_df,
        F.col("text").cast("binary"),
        "run long, n_words long",
        make_block_assigner,
    )
    return assigned_df.selectExpr(
        f"shiftleft(2 * run + int({scored}), 32) + spark_partition_id() AS block",
        "doc_id",
        "text",
        "n_words",
        f"{scored} AS scored",
        f"{counted} AS counted",
    )


def _write_bucketed_table(df: DataFrame, key: str) -> DataFrame:
    """Write a bucketed table to shared scratch storage so grouping by ``key`` needs no shuffle.

    Writing the rows also keeps their keys stable across task retries.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    # There are few keys, each with a lot of data, so extra buckets reduce task skew.
    writer = df.write.bucketBy(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark, "buckets"), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved its files and buckets, which outlive the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _hash_ngrams(order: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes and a mask of their positions, by order and last word."""
    tokens = (
        pc.ascii_split_whitespace(block["text"])
        .combine_chunks()
        .flatten()
        .cast(pa.binary())
    )
    tokens = tokens.filter(pc.not_equal(tokens, b"")).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[tokens.indices.to_numpy()]
    lengths = block["n_words"].to_numpy()
    position = np.arange(len(word_hashes)) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    hashes = np.tile(word_hashes, (order, 1))
    for lower_order, higher_order in itertools.pairwise(hashes):
        context = lower_order[:-1] * np.uint64(0x9E3779B97F4A7C15)
        higher_order[1:] += context ^ (context >> np.uint64(32))
    valid_mask = position >= np.arange(order)[:, None]
    return hashes[valid_mask], valid_mask


def _shard_ngram_counts(config: _ModelConfig, block: pa.Table) -> pa.Table:
    """Count each distinct n-gram in a block and partition the results into shards by hash range."""
    ngrams, counts = np.unique(_hash_ngrams(config.order, block)[0], return_counts=True)
    counts *= block["counted"][0].as_py()
    shard = (ngrams >> np.uint64(32)) * np.uint64(config.shards) >> np.uint64(32)
    starts = np.flatnonzero(_mark_value_changes(shard))
    shard_slices = list(
        itertools.starmap(slice, itertools.pairwise([*starts, len(ngrams)]))
    )
    deltas = (
        np.diff(ngrams[shard_slice], prepend=np.uint64(0))
        for shard_slice in shard_slices
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_slices)),
            "shard": shard[starts].astype(np.int64),
            "gaps": pa.array(map(pack, deltas), pa.binary()),
            "counts": pa.array(
                (pack(counts[shard_slice]) for shard_slice in shard_slices), pa.binary()
            ),
        }
    )


def _join_count_table(shard: pa.Table) -> pa.Table:
    """Build one shard of the count table and look up every block's n-grams in it."""
    block_hashes = [unpack(deltas).cumsum() for deltas in shard["gaps"].to_pylist()]
    counts = [unpack(counts) for counts in shard["counts"].to_pylist()]
    ngrams = pa.table(
        {"ngram": np.concatenate(block_hashes), "count": np.concatenate(counts)}
    )
    count_table = ngrams.group_by("ngram", use_threads=False).aggregate(
        [("count", "sum")]
    )
    totals = count_table["count_sum"].take(
        pc.index_in(ngrams["ngram"], count_table["ngram"])
    )
    by_block = np.split(
        totals.to_numpy(), np.cumsum([len(hashes) for hashes in block_hashes])[:-1]
    )
    return shard.select(["block", "shard"]).append_column(
        "totals", [list(map(pack, by_block))]
    )


def _sum_scores(
    config: _ModelConfig, block: pa.Table, joined_counts: pa.Table
) -> pa.Table:
    """Score every word in a block from its joined counts and sum the scores by document."""
    if not len(block):
        return pa.table({})
    lengths = block["n_words"].to_numpy()
    counted = block["counted"][0].as_py()
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    hashes, valid_mask = _hash_ngrams(config.order, block)
    totals = map(unpack, joined_counts.sort_by("shard")["totals"].to_pylist())
    counts = np.zeros(valid_mask.shape, np.int64)
    counts[valid_mask] = _get_occurrence_counts(
        hashes,
        np.concatenate([np.zeros(0, np.uint64), *totals]).view(np.int64),
        np.broadcast_to(doc_indices, valid_mask.shape)[valid_mask] if counted else None,
    )

    # An n-gram matches only if its suffixes do, so the number of matches is the highest matched order.
    matched_order = np.count_nonzero(counts, axis=0)
    word_indices = np.arange(len(doc_indices))
    reference_words = config.corpus_words - lengths[doc_indices] * counted
    ngram_counts = np.where(
        matched_order > 0, counts[matched_order - 1, word_indices], 1
    )
    context_counts = np.where(
        matched_order > 1,
        counts[np.maximum(matched_order - 2, 0), word_indices - 1],
        reference_words,
    )
    backoffs = valid_mask.sum(axis=0) - matched_order
    scores = np.log10(
        ngram_counts.clip(1) / context_counts.clip(1)
    ) + backoffs * math.log10(config.backoff)

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(dtype)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": lengths,
            "n_backoffs": sum_by_document(backoffs, np.int64),
            "n_unseen": sum_by_document(matched_order == 0, np.int64),
            "log10_score": sum_by_document(scores, np.float64),
        }
    )


def _get_occurrence_counts(
    hashes: np.ndarray, totals: np.ndarray, leave_out_docs: np.ndarray | None
) -> np.ndarray:
    """Map hash-sorted ``totals`` to each occurrence, optionally excluding its own document's count."""
    sort_indices = np.argsort(hashes, kind="stable")
    is_new_ngram = _mark_value_changes(hashes[sort_indices])
    sorted_counts = totals[is_new_ngram.cumsum(dtype=np.int32) - 1]
    if leave_out_docs is not None:
        group_ids = (
            is_new_ngram | _mark_value_changes(leave_out_docs[sort_indices])
        ).cumsum(dtype=np.int32)
        sorted_counts -= np.bincount(group_ids)[group_ids]
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts


def _mark_value_changes(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed
