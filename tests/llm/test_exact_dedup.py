from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_query_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_text_df, split_words
from tripwatch.llm import queries
from tripwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tripwatch.llm.radix_trie import RadixTrie

KEYS_STRATEGY = st.lists(st.text("ab\x00", max_size=6).map(str.encode))


def brute_force_exact_dedup(rows: list[tuple]) -> Counter:
    groups, results = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        ids = [member[2] for member in sorted(members)]
        digest = sha256(content.encode()).hexdigest()
        results.update(
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        )
    return results


@given(KEYS_STRATEGY)
def test_trie_tracks_minimum_value_and_count_per_key(keys):
    trie = RadixTrie()
    for index, key in reversed(list(enumerate(keys))):
        trie.insert(key, (index,))
    actual = sorted((key, node.owner, len(node.claims)) for key, node in trie.spill())
    assert actual == [
        (key, (keys.index(key),), keys.count(key)) for key in sorted(set(keys))
    ]


@given(KEYS_STRATEGY, st.integers(1, 4))
def test_spilling_sorted_keys_does_not_split_groups(keys, spill_interval):
    trie, spilled = RadixTrie(), []
    for index, key in enumerate(sorted(keys)):
        trie.insert(key, (index,))
        if index % spill_interval == 0:
            spilled += trie.spill(keep=key)
    actual = sorted((key, len(node.claims)) for key, node in [*spilled, *trie.spill()])
    assert actual == sorted(Counter(keys).items())


@pytest.mark.parametrize("trie_bytes", [0, 5_000, 10**8])
def test_groups_match_brute_force_at_any_spill_threshold(spark, trie_bytes):
    rng = random.Random(6)
    short_texts = [
        "".join(rng.choices("abé \n", k=rng.randrange(6))) for _ in range(500)
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *short_texts, *["a very common text"] * 300])
    )
    rows += [
        rows[5],
        rows[5],
        (None, "a very common text"),
        (None, "alone"),
        (None, "alone"),
    ]
    actual_df = exact_duplicates(
        create_text_df(spark, rows), trie_bytes=trie_bytes
    ).drop("row_key")
    assert Counter(collect_sorted_rows(actual_df)) == brute_force_exact_dedup(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "ab  "),
        (4, "c"),
        (4, "c"),
        (4, "d"),
        (None, "e"),
    ]
    deduplicated_df = drop_exact_duplicates(create_text_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == [
        (2, "a  b"),
        (4, "c"),
        (4, "d"),
        (None, "e"),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        spark, queries.exact_dedup, queries.EXACT_DEDUP_SQL, [sample_dir]
    )
