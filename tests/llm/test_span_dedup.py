from __future__ import annotations

import random
from itertools import combinations, pairwise

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, create_text_df
from tripwatch.llm.span_dedup import (
    RUN_ON_WORDS,
    SpanRule,
    remove_repeated_spans,
    find_sentence_boundaries,
)


def sentences(rng: random.Random, *lengths: int) -> str:
    return " ".join(f"{generate_text(rng, word_count)}." for word_count in lengths)


def brute_force_span_dedup(
    documents: list[list[str]], rule: SpanRule
) -> list[list[str]]:
    """Remove repeated spans by checking every contiguous sentence span of any length."""
    seen, deduplicated = set(), []
    for document in documents:
        duplicate_indices = set()
        for start, stop in combinations(range(len(document) + 1), 2):
            span = tuple(document[start:stop])
            word_count = len(" ".join(span).split())
            meets_min_length = (
                len(span) >= rule.sentences and word_count >= rule.min_words
            )
            if span in seen and (meets_min_length or word_count >= rule.passage_words):
                duplicate_indices.update(range(start, stop))
            seen.add(span)
        deduplicated.append(
            [
                sentence
                for i, sentence in enumerate(document)
                if i not in duplicate_indices
            ]
        )
    return deduplicated


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    text = ' Pi is 3.14. "Really?" Yes…\nNo stop\n\n終わり。Last'
    actual = [
        text[start:stop] for start, stop in pairwise(find_sentence_boundaries(text))
    ]
    assert actual == [
        "Pi is 3.14. ",
        '"Really?" ',
        "Yes…\n",
        "No stop\n\n",
        "終わり。",
        "Last",
    ]
    assert find_sentence_boundaries("") == [0] and find_sentence_boundaries(" \n") == [
        2
    ]


def test_span_dedup_matches_brute_force(spark):
    rng = random.Random(7)
    rule = SpanRule(sentences=3, min_words=8, passage_words=14)
    pool = [
        sentences(rng, word_count)
        for word_count in (1, 1, 2, 2, 3, 3, 4, 4, 5, 8, 9, 15)
    ]
    documents = [rng.choices(pool, k=rng.randrange(14)) for _ in range(80)]
    docs_df = create_text_df(
        spark, enumerate(rng.choice([" ", "\n", " \t"]).join(d) for d in documents)
    )
    actual = sorted(remove_repeated_spans(docs_df, rule).collect())
    for row, original, expected in zip(
        actual, documents, brute_force_span_dedup(documents, rule), strict=True
    ):
        assert row.text.split() == " ".join(expected).split()
        assert row.n_removed_sentences == len(original) - len(expected)
        assert row.n_removed_words == len(" ".join(original).split()) - len(
            row.text.split()
        )


def test_keeps_duplicate_passage_only_in_first_document(spark):
    rng = random.Random(8)
    passage = sentences(rng, 2, 25, 20, 9, 1)
    contexts = [(sentences(rng, 12, 9), sentences(rng, 8, 14)) for _ in range(200)]
    docs_df = create_text_df(
        spark, enumerate(f"{prefix} {passage}\n{suffix}" for prefix, suffix in contexts)
    )
    first, *rest = sorted(remove_repeated_spans(docs_df).collect())
    assert passage in first.text and first.removed == []
    for row, (prefix, suffix) in zip(rest, contexts[1:], strict=True):
        assert row.text == f"{prefix}\n{suffix}"
        assert row.removed == [(len(prefix), len(prefix) + 1 + len(passage))]


def test_detects_duplicate_passage_without_punctuation(spark):
    rng = random.Random(10)
    passage = [f"shared{i}" for i in range(51)]

    def generate_unique_words() -> str:
        return " ".join(f"own{rng.getrandbits(48)}" for _ in range(rng.randrange(60)))

    contexts = [(generate_unique_words(), generate_unique_words()) for _ in range(100)]
    docs_df = create_text_df(
        spark,
        enumerate(" ".join([prefix, *passage, suffix]) for prefix, suffix in contexts),
    )
    first, *rest = sorted(remove_repeated_spans(docs_df).collect())
    assert first.removed == []
    for row, (prefix, suffix) in zip(rest, contexts[1:], strict=True):
        assert row.n_removed_words > len(passage) / 2
        unique_words = [word for word in row.text.split() if word not in passage]
        assert unique_words == f"{prefix} {suffix}".split()


def test_splits_only_sentences_exceeding_run_on_limit():
    rng = random.Random(11)
    at_limit, run_on = (
        sentences(rng, word_count) for word_count in (RUN_ON_WORDS, RUN_ON_WORDS + 1)
    )
    assert find_sentence_boundaries(at_limit) == [0, len(at_limit)]
    chunks = [
        run_on[start:stop] for start, stop in pairwise(find_sentence_boundaries(run_on))
    ]
    assert (
        len(chunks) > 3
        and [word for chunk in chunks for word in chunk.split()] == run_on.split()
    )


def test_handles_duplicate_ids_nulls_and_short_spans(spark):
    rng = random.Random(9)
    text_a, text_b, text_c = (sentences(rng, 10, 10, 10) for _ in range(3))
    unchanged_rows = [
        (1, text_a),
        (1, text_a),
        (3, "Yes. No. Why?"),
        (4, "Yes. No. Why?"),
        (5, None),
        (None, text_b),
    ]
    duplicate_rows = [(2, text_a), (6, f"{text_c} {text_c}"), (None, text_a)]
    actual = collect_sorted_rows(
        remove_repeated_spans(create_text_df(spark, unchanged_rows + duplicate_rows)),
        "doc_id",
        "text",
    )
    assert sorted(actual, key=str) == sorted(
        [*unchanged_rows, (2, ""), (6, f"{text_c} "), (None, "")], key=str
    )
