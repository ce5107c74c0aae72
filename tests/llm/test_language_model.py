from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import (
    assert_query_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_text_df, split_words
from tripwatch.llm import queries
from tripwatch.llm.language_model import score_documents
from tripwatch.llm.packing import pack, unpack

COLUMNS = ("doc_id", "n_words", "n_backoffs", "log10_score")


def count_ngrams(text: str | None, order: int) -> Counter:
    words = split_words((text or "").lower())
    spans = (
        (end - n, end)
        for n in range(order + 1)
        for end in range(max(n, 1), len(words) + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans)


def brute_force_score(
    doc_id: int | None, text: str | None, counts: Counter, order: int
) -> tuple:
    words = split_words((text or "").lower())
    log_score = 0.0
    backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while ngram and not counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        log_score += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
    return doc_id, len(words), backoffs, log_score + backoffs * math.log10(0.4)


def generate_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, rng.randrange(60), 30) for _ in range(60)),
            ]
        )
    )
    return [*rows, rows[-1], (None, generate_text(rng, 20, 30))]


@pytest.mark.parametrize(("order", "block_words"), [(1, 10**6), (3, 200), (5, 900)])
def test_leave_one_out_scores_match_brute_force(spark, order, block_words):
    rows = generate_corpus(1)
    corpus_counts = sum((count_ngrams(text, order) for _, text in rows), Counter())
    scores_df = score_documents(
        create_text_df(spark, rows), None, order, 0.4, block_words, shard_ngrams=2000
    )
    expected = [
        brute_force_score(*row, corpus_counts - count_ngrams(row[1], order), order)
        for row in rows
    ]
    assert_rows_equal(collect_sorted_rows(scores_df, *COLUMNS), expected)


def test_scores_documents_with_separate_training_corpus(spark):
    rows = generate_corpus(2)
    training_rows = generate_corpus(3)
    counts = sum((count_ngrams(text, 3) for _, text in training_rows), Counter())
    scores_df = score_documents(
        create_text_df(spark, rows),
        create_text_df(spark, training_rows),
        shard_ngrams=5000,
    )
    assert_rows_equal(
        collect_sorted_rows(scores_df, *COLUMNS),
        [brute_force_score(*row, counts, 3) for row in rows],
    )


def test_texts_without_words_have_null_perplexity(spark):
    scores_df = score_documents(create_text_df(spark, [(1, None), (2, " ")]))
    assert collect_sorted_rows(scores_df) == [
        (1, 0, 0, 0, 0.0, None),
        (2, 0, 0, 0, 0.0, None),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        spark, queries.lm_scores, queries.LM_SCORES_SQL, [sample_dir]
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers
