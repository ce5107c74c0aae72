"""Deduplicate passages by hashing sliding spans of sentences.

Each span is hashed and joined to the first document that contains it, and sentences covered by any
later occurrence are removed. The join involves only hashes and positions. A span shared by every
document is aggregated before the shuffle, and adaptive query execution splits its skewed partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import named_exprs
from tripwatch.llm.documents import (
    annotate,
    restore_columns,
    row_key,
    stash_columns,
    to_utf8_bytes,
)
from tripwatch.session import materialize_table

# A sentence ends after its closing punctuation and trailing whitespace, or at a line break.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*\s+)"""
)
_WORD_PATTERN = re.compile(r"\S+")
# Sentences with more words than this are treated as unpunctuated and split into shorter ones.
RUN_ON_WORDS = 50
_PIECE_WORDS = 12

_SPANS_SCHEMA = (
    "spans array<struct<span: binary, first: int, stop: int, seen_above: boolean>>"
)
_DEDUPED_TEXT_SCHEMA = (
    "text string, n_removed_sentences long, n_removed_words long,"
    " removed array<struct<start: int, stop: int>>"
)
RESULT_COLUMNS = ("text", "n_removed_sentences", "n_removed_words", "removed")


@dataclass(frozen=True)
class SpanRule:
    """Minimum span length thresholds that exclude coincidental matches.

    A span needs at least ``sentences`` sentences and ``min_words`` words, so "Yes. No. Why?" is
    ignored. A span with at least ``passage_words`` words qualifies regardless of sentence count.
    """

    sentences: int = 3
    min_words: int = 20
    passage_words: int = 25

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.passage_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def spans(self, word_counts: np.ndarray) -> list[tuple[int, int]]:
        """Return the shortest qualifying spans that start or end at each sentence.

        Together they cover every sentence of any longer span, including the first and last.
        """
        n_sentences = len(word_counts)
        backward = (
            (n_sentences - stop, n_sentences - first)
            for first, stop in self._forward(word_counts[::-1])
        )
        return sorted({*self._forward(word_counts), *backward})

    def _forward(self, word_counts: np.ndarray) -> Iterator[tuple[int, int]]:
        starts = np.arange(len(word_counts))
        cumulative_words = word_counts.cumsum()
        min_word_stops, passage_stops = (
            cumulative_words.searchsorted(cumulative_words - word_counts + threshold)
            + 1
            for threshold in (self.min_words, self.passage_words)
        )
        stops = np.minimum(
            np.maximum(starts + self.sentences, min_word_stops), passage_stops
        )
        return enumerate(stops[stops <= len(word_counts)].tolist())


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a span that occurred earlier in any document.

    "Earlier" means a smaller ``doc_id``, or a smaller offset in the same text. Spans are compared
    by a 128-bit hash of their whitespace-normalised sentences. Every row is returned, with its
    remaining ``text``, ``n_removed_sentences``, ``n_removed_words`` and the ``removed`` code point
    ranges of the original text. Unpunctuated text, such as a transcript, is split at
    content-defined boundaries so that its duplicate passages are also detected.

    Texts without duplicates, including nulls, are unchanged; fully duplicated texts become empty.
    Rows with the same id, or both with null ids, are unordered and are not deduplicated against
    each other.
    """
    keyed_docs = stash_columns(
        docs, row_key(), F.col("text").cast("string").alias("whole")
    )
    hashed = annotate(
        keyed_docs,
        to_utf8_bytes("whole"),
        _SPANS_SCHEMA,
        lambda: partial(_hash_spans, rule),
    )
    spans = materialize_table(hashed.select("row_key", F.inline("spans")))

    distinct_doc_spans = spans.filter("NOT seen_above")
    canonical_ids = distinct_doc_spans.groupBy("span").agg(
        *named_exprs(owner="min(row_key.doc_id)", holders="count(*)")
    )
    # Materialize the aggregate so the join reads a plain scan and Spark can split skewed keys.
    canonical_ids = materialize_table(
        canonical_ids.filter("holders > 1").drop("holders")
    )
    cross_doc_duplicates = distinct_doc_spans.join(canonical_ids, "span").filter(
        "NOT (row_key.doc_id <=> owner)"
    )
    duplicates = cross_doc_duplicates.select(spans.columns).union(
        spans.filter("seen_above")
    )
    # The size of each collected set is bounded by the document's sentence count.
    removal_ranges = duplicates.groupBy("row_key").agg(
        F.collect_set(F.array("first", "stop")).alias("cuts")
    )

    keyed_docs = keyed_docs.join(removal_ranges, "row_key", "left")
    removal_input = F.when(
        F.col("cuts").isNotNull(),
        F.struct(to_utf8_bytes("whole").alias("text"), "cuts"),
    )
    deduped = annotate(
        keyed_docs, removal_input, _DEDUPED_TEXT_SCHEMA, lambda: _remove_sentences
    )
    return restore_columns(
        deduped.withColumn("text", F.coalesce("text", "whole")), docs, RESULT_COLUMNS
    )


def find_sentence_boundaries(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the last."""
    start = len(text) - len(text.lstrip())
    bounds = [
        start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    long_sentences = (
        span for span in pairwise(bounds) if span[1] - span[0] > 2 * RUN_ON_WORDS
    )
    return sorted(
        [
            *bounds,
            *(
                offset
                for span in long_sentences
                for offset in _find_run_on_breaks(text, *span)
            ),
        ]
    )


def _find_run_on_breaks(text: str, start: int, stop: int) -> list[int]:
    """Return offsets that split a run-on sentence before each word with a window's minimum hash.

    This is winnowing (Schleimer et al., 2003): except near its ends, a passage splits at the same
    words regardless of its position in the text.
    """
    words = text[start:stop].split()
    if len(words) <= RUN_ON_WORDS:
        return []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    window_min = sliding_window_view(hashes, _PIECE_WORDS).min(axis=1)
    max_window_min = sliding_window_view(
        np.pad(window_min, _PIECE_WORDS - 1), _PIECE_WORDS
    ).max(axis=1)
    starts = np.fromiter(
        (word.start() for word in _WORD_PATTERN.finditer(text, start, stop)), np.int64
    )
    return starts[1:][(hashes == max_window_min)[1:]].tolist()


def _hash_spans(rule: SpanRule, encoded: bytes) -> tuple[list[tuple]]:
    """Return each distinct span's first occurrence and the ranges duplicated within the text."""
    text = encoded.decode(errors="replace")
    sentences = [
        text[start:stop].split()
        for start, stop in pairwise(find_sentence_boundaries(text))
    ]
    digests = b"".join([xxhash.xxh3_128_digest(" ".join(words)) for words in sentences])
    first_seen, duplicate_ranges = {}, []
    for first, stop in rule.spans(np.fromiter(map(len, sentences), np.int64)):
        span_hash = xxhash.xxh3_128_digest(digests[16 * first : 16 * stop])
        if span_hash in first_seen:
            duplicate_ranges.append((first, stop))
        else:
            first_seen[span_hash] = (span_hash, first, stop, False)
    return (
        [
            *first_seen.values(),
            *((None, *span, True) for span in _merge_ranges(duplicate_ranges)),
        ],
    )


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent sentence ranges."""
    merged = []
    for first, stop in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([first, stop])
    return merged


def _remove_sentences(work: dict | None) -> tuple:
    if work is None:
        return None, 0, 0, []
    text = work["text"].decode(errors="replace")
    bounds = find_sentence_boundaries(text)
    ranges = _merge_ranges(work["cuts"])
    segments, removed, position = [], [], 0
    for first, stop in ranges:
        start, end = bounds[first], bounds[stop]
        space_before = position + len(text[position:start].rstrip())
        space_after = start + len(text[start:end].rstrip())
        # Keep the whitespace on whichever side of the removed range has more line breaks.
        if first and text.count("\n", space_after, end) > text.count(
            "\n", space_before, start
        ):
            start, end = space_before, space_after
        segments.append(text[position:start])
        removed.append((start, end))
        position = end
    n_removed_words = sum(len(text[start:end].split()) for start, end in removed)
    return (
        "".join([*segments, text[position:]]),
        sum(b - a for a, b in ranges),
        n_removed_words,
        removed,
    )
