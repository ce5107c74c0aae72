from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_text_df, split_words
from tripwatch.llm import queries
from tripwatch.llm.binary_trie import BinaryTrieForest
from tripwatch.llm.components import connected_components
from tripwatch.llm.hamming_join import find_hamming_edges
from tripwatch.llm.simhash import add_fingerprints, drop_near_duplicates

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def find_close_pairs(values, max_distance: int) -> list[tuple]:
    pairs = combinations(values, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def propagate_min_labels(labels: dict, edges: list[tuple]) -> dict:
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "two shingles can only tie"]
    actual = collect_sorted_rows(
        add_fingerprints(create_text_df(spark, enumerate(texts))),
        "doc_id",
        "fingerprint",
    )
    assert [value & ALL_BITS for _, value in actual] == list(map(fingerprint, texts))


@given(
    st.sets(st.frozensets(st.sampled_from([0, 1, 2, 17, 31, 32, 62, 63])), min_size=1)
)
def test_trie_traversal_finds_exactly_the_pairs_within_hamming_distance(bit_sets):
    keys = sorted(sum(1 << bit for bit in bits) for bits in bit_sets)
    forest = BinaryTrieForest(np.array(keys, np.uint64), np.array([0]))
    leaf_batches = forest.close_leaves(
        forest.zero[forest.forks], forest.one[forest.forks], 2
    )
    actual = [
        tuple(sorted((keys[a], keys[b])))
        for leaves in leaf_batches
        for a, b in zip(*leaves)
    ]
    assert sorted(actual) == find_close_pairs(keys, 2)


@pytest.mark.parametrize("free_bits", [12, 20, 24])
def test_pruning_connected_subtrees_preserves_components(free_bits):
    keys = sorted(random.Random(free_bits).sample(range(2**free_bits), 1500))
    forest = BinaryTrieForest(np.array(keys, np.uint64), np.array([0]))
    roots = forest.classes(forest.zero[forest.forks], forest.one[forest.forks], 3)
    expected = propagate_min_labels(dict(zip(keys, keys)), find_close_pairs(keys, 3))
    assert [keys[root] for root in roots] == list(expected.values())


@pytest.mark.parametrize(
    ("distance", "task_leaves"), [(4, 10**6), (4, 150), (0, 2), (7, 10**6)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, task_leaves):
    rng = random.Random(10)
    # Build a skewed group sharing its first bit block, then extend it with chains of bit flips.
    values = [0xABC << 52 | rng.getrandbits(52) for _ in range(200)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted({value - (value >> 63 << 64) for value in values})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_hamming_edges(fingerprints_df, distance, task_leaves)
    )
    expected = propagate_min_labels(
        dict(zip(values, values)), find_close_pairs(values, distance)
    )
    assert propagate_min_labels(dict(zip(values, values)), edges) == expected


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(11).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1100)),
        (7, 7),
        (5000, 5000),
    ]
    actual = dict(
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    star_labels = dict.fromkeys([*range(1001, 1100), 2000], 1000)
    assert actual == dict.fromkeys(range(1, 300), 0) | star_labels


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(12)
    base_text, other_text, null_id_text = (generate_text(rng, 3000) for _ in range(3))
    rows = [
        (2, base_text),
        (2, base_text),
        (3, f"{base_text.upper()} more"),
        (None, base_text),
        (2, other_text),
    ]
    rows += [(5, None), (4, " "), (None, null_id_text), (None, null_id_text)]
    actual = collect_sorted_rows(drop_near_duplicates(create_text_df(spark, rows)))
    assert actual == [
        *sorted([(2, base_text), (2, other_text)]),
        (4, " "),
        (None, null_id_text),
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in sorted(sample_texts.items())
    }
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    canonical_ids = propagate_min_labels(
        min_id_by_fingerprint, find_close_pairs(min_id_by_fingerprint, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", canonical_ids[value], canonical_ids[value] == doc_id)
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_dedup(spark, sample_dir)) == expected
