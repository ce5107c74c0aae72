from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import split_words
from tripwatch.llm import queries
from tripwatch.llm.mixing import (
    mix_sources,
    weights_by_source,
    plan_mix,
    cyclic_weights,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict, weight_cycle=(5, 2, 1)) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[rank % len(weight_cycle)]
        for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_plan_matches_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        copy_counts = [row.copies for row in rows if row.size]
        assert set(copy_counts) <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
        assert abs(sum(copy_counts) - sampling_rate * len(copy_counts)) < 1
        n_sampled_words = sum(row.size * row.copies for row in rows)
        assert abs(n_sampled_words - target) <= max(row.size for row in rows)


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(4)
    # The emoji sorts last by code point, although its UTF-16 form sorts before U+FF21.
    sources = ["big"] * 8 + ["", "B", "a", "é", "Ａ", "🙂", None]
    rows = [
        (n, "w " * rng.choice([1, 7, 7, 7, 40, 300]), rng.choice(sources))
        for n in range(900)
    ]
    rows += [
        (900, None, "blank"),
        (901, " ", "big"),
        (None, "no id", None),
        rows[0],
        rows[0],
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_meet_targets_regardless_of_partitioning(uneven):
    weight_fn = cyclic_weights((5, 2, 1))
    plan, repartitioned_plan = (
        plan_mix(uneven.repartition(n), weight_fn, 1.5).collect() for n in (1, 5)
    )
    assert_plan_matches_targets(plan)
    assert Counter(plan) == Counter(repartitioned_plan) and len(plan) == 905
    assert all(row.size == len(split_words(row.text)) for row in plan)
    assert {row.copies for row in plan if not row.size} == {0}


def test_mixed_row_counts_match_plan(uneven):
    weight_fn = weights_by_source({"big": 3, None: 1, "absent": 9})
    plan = plan_mix(uneven, weight_fn, max_copies=3.5, seed=1).collect()
    expected = Counter(row[:3] for row in plan for _ in range(row.copies))
    assert (
        Counter(
            collect_sorted_rows(mix_sources(uneven, weight_fn, max_copies=3.5, seed=1))
        )
        == expected
    )
    assert (
        Counter(
            collect_sorted_rows(mix_sources(uneven, weight_fn, max_copies=3.5, seed=2))
        )
        != expected
    )
    assert {source for _, _, source in expected} == {"big", None}


def test_oversized_budget_is_capped_by_max_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    plan_df = plan_mix(docs, cyclic_weights([1]), budget=9, max_copies=2)
    assert collect_sorted_rows(plan_df, "doc_id", "target", "copies") == [
        (1, 4.0, 2),
        (2, 2.0, 2),
    ]


def test_query_meets_source_targets(spark, sample_dir, sample_texts):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_plan_matches_targets(plan)
    assert sorted(row.doc_id for row in plan) == sorted(sample_texts)
    assert all(
        row.taken == row.copies * len(split_words(sample_texts[row.doc_id]))
        for row in plan
    )


@pytest.mark.parametrize("weights", [[], [-1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        cyclic_weights(weights)
