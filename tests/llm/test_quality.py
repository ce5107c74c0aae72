from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_text_df, split_words
from tripwatch.llm import queries
from tripwatch.llm.quality import (
    apply_cutoffs,
    calibrate_cutoffs,
    measure_quality,
    max_tolerance_rank,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    starts_by_ngram = {}
    for start in range(len(words) - 7):
        starts_by_ngram.setdefault(" ".join(words[start : start + 8]), []).append(start)
    repeated_positions = {
        n + i
        for starts in starts_by_ngram.values()
        if starts[1:]
        for n in starts
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def create_labelled_metrics(spark, rows: list[tuple]):
    """Create labelled quality metrics for 1000-character documents, varying only symbol counts."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, n_symbols long, quality int"
    )
    return df.selectExpr(
        "*",
        "200 AS n_words",
        "1000 AS word_chars",
        "5 AS n_lines",
        "false AS base_failed",
        *(
            f"0 AS {name}"
            for name in ("n_dup_lines", "n_repeat_words", "n_stutter_words")
        ),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(17)
    fragments = ["a ", "b ", "a b a b ", "é#", "\n", "\r\n", "x|y\n", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)),
    ]
    actual = collect_sorted_rows(
        measure_quality(create_text_df(spark, enumerate(texts))),
        "doc_id",
        *BASE_COLUMNS,
    )
    assert actual == [
        (doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("n", [0, 1, 58, 89, 90, 500, 3000])
def test_tolerance_rank_matches_exact_binomial_tail(n):
    def binomial_lower_tail(limit: int) -> Fraction:
        return sum(
            Fraction(math.comb(n, k) * 19 ** (n - k), 20**n) for k in range(limit)
        )

    rank = max_tolerance_rank(n, 0.05, 0.01)
    assert binomial_lower_tail(rank) <= 0.01 < binomial_lower_tail(rank + 1)


def test_tolerance_rank_matches_normal_approximation_for_large_holdout():
    assert max_tolerance_rank(10**9, 0.05, 0.01) == pytest.approx(
        5e7 - 2.3263 * 4.75e7**0.5, abs=3
    )


def test_calibrates_cutoffs_per_stratum_and_skips_small_strata(spark):
    rows = [("prose", 10, 1)] * 300 + [("prose", 100, 0)] * 30 + [("prose", 55, None)]
    rows += (
        [(None, 100, 1)] * 300
        + [(None, 400, 0)] * 30
        + [("rare", 0, 1), ("rare", 900, 0)] * 9
    )
    metrics_df = create_labelled_metrics(spark, rows)
    cutoffs_df = calibrate_cutoffs(metrics_df, metrics_df)
    expected = [
        ("prose", "symbols", 55, 300, 0, 30),
        (None, "symbols", 250, 300, 0, 30),
    ]
    assert collect_sorted_rows(cutoffs_df) == expected
    rejected_df = apply_cutoffs(metrics_df, cutoffs_df).filter("NOT kept")
    assert collect_sorted_rows(
        rejected_df.groupBy("lang", "n_symbols", "failed_rules").count()
    ) == [
        ("prose", 100, ["symbols"], 30),
        (None, 400, ["symbols"], 30),
    ]


def test_risk_bound_holds_in_all_strata_when_classes_overlap(spark):
    rng = random.Random(18)
    rows = [(f"l{n % 20}", rng.randrange(500), 1) for n in range(20_000)]
    rows += [(f"l{n % 20}", rng.randrange(300, 700), 0) for n in range(20_000)]
    metrics_df = create_labelled_metrics(spark, rows)
    cutoffs = calibrate_cutoffs(
        metrics_df, metrics_df, risk=0.1, rejection_cost=0
    ).collect()
    true_risks = [1 - (row.cutoff + 1) / 500 for row in cutoffs]
    assert len(cutoffs) == 20 and 0 < max(true_risks) <= 0.1
    max_false_rejections = math.ceil(max_tolerance_rank(1000, 0.1, 0.05 / 20) / 6) - 1
    assert max(row.good_rejected for row in cutoffs) == max_false_rejections


def test_query_computes_metrics_for_every_document(spark, sample_dir, sample_texts):
    actual = collect_sorted_rows(
        queries.quality_rules(spark, sample_dir), "doc_id", *BASE_COLUMNS, "kept"
    )
    expected = [
        (doc_id, *compute_base_counts(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert [row[:-1] for row in actual] == expected
    assert {row[-2:] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }
