"""Connect fingerprints within a Hamming distance by self-joining their binary trie.

Node pairs are traversed top-down and pruned once their prefixes differ by more than the maximum
distance. Spark expands a pair while it has too many leaves for one task, which also mitigates skew
from clusters of similar fingerprints. Smaller pairs are traversed locally within a task.

Fingerprints within ``k`` bits match on at least one of ``k + 1`` blocks. The trie is therefore built
once with each block rotated to the front, and that block must match exactly. Otherwise nothing
could be pruned near the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs, union_all
from tripwatch.llm.binary_trie import BinaryTrieForest
from tripwatch.llm.documents import limit_arrow_batch_size
from tripwatch.session import broadcast_if_small, materialize_table

_PAIR_KEYS = ["rotation", "low", "high"]
_BITS_PER_STEP = 2


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, task_leaves: int = 250_000
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprints`` has one row per distinct 64-bit ``fingerprint``. Instead of all pairs, a task
    emits at most one edge per leaf, to a representative of its local connected component.
    ``task_leaves`` only controls whether a node pair is expanded by Spark or traversed in a task.
    """
    if not 0 <= max_distance < 64 or task_leaves < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and task_leaves at least 2"
        )
    depth = 64 // (max_distance + 1)
    rotations = F.lit([block * depth for block in range(max_distance + 1)])
    leaves = fingerprints.select("fingerprint", F.explode(rotations).alias("rotation"))
    leaves = leaves.selectExpr(
        "rotation", f"{_rotate_left('fingerprint', 'rotation')} AS key"
    )
    leaves = derive(leaves, partner=_key_prefix(depth))

    # Each row is a leaf under one node of a pair; `partner` holds the other node's prefix.
    small_pairs = []
    while True:
        prefix = _key_prefix(depth)
        leaves = derive(
            leaves,
            low=f"least({prefix}, partner)",
            high=f"greatest({prefix}, partner)",
            in_high=f"{prefix} > partner",
        )
        pair_sizes = leaves.groupBy(*_PAIR_KEYS).agg(
            *named_exprs(size="count(*)", in_high="count_if(in_high)")
        )
        large_pairs = materialize_table(pair_sizes.filter(F.col("size") > task_leaves))
        small_pair_leaves = leaves.join(
            broadcast_if_small(large_pairs), _PAIR_KEYS, "left_anti"
        )
        small_pairs.append(_group_keys_by_pair(small_pair_leaves))
        large_pairs = large_pairs.filter("low = high OR in_high BETWEEN 1 AND size - 1")
        if large_pairs.isEmpty():
            break
        step = min(_BITS_PER_STEP, 64 - depth)
        depth += step
        large_pair_leaves = leaves.join(
            broadcast_if_small(large_pairs), _PAIR_KEYS, "left_semi"
        )
        leaves = materialize_table(
            _expand_node_pairs(large_pair_leaves, depth, step, max_distance)
        )

    edges = limit_arrow_batch_size(union_all(small_pairs)).mapInArrow(
        lambda batches: _walk_pairs(batches, max_distance),
        "rotation int, a long, b long",
    )
    return edges.selectExpr(
        *(
            f"{_rotate_left(endpoint, '64 - rotation')} AS {endpoint}"
            for endpoint in "ab"
        )
    )


def _rotate_left(value: str, bits: str) -> str:
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, 64 - ({bits}))"


def _key_prefix(depth: int) -> str:
    return f"shiftrightunsigned(key, {64 - depth})"


def _expand_node_pairs(
    leaves: DataFrame, depth: int, step: int, max_distance: int
) -> DataFrame:
    """Pair each leaf's node at ``depth`` with its partner's descendants within ``max_distance``."""
    branches = leaves.select(
        "*", F.explode(F.lit(list(range(1 << step)))).alias("branch")
    )
    partner_expr = f"shiftleft(partner, {step}) | branch AS partner"
    expanded_df = branches.selectExpr("rotation", "key", partner_expr)
    return expanded_df.filter(
        f"bit_count({_key_prefix(depth)} ^ partner) <= {max_distance}"
    )


def _group_keys_by_pair(leaves: DataFrame) -> DataFrame:
    """Collect each small pair's keys into one row. A self-pair lists its keys only once."""
    pairs = leaves.groupBy(*_PAIR_KEYS).agg(
        *named_exprs(
            lows="collect_list(IF(in_high, NULL, key))",
            highs="collect_list(IF(in_high, key, NULL))",
        )
    )
    pairs = pairs.filter(
        "IF(low = high, size(lows) > 1, size(lows) > 0 AND size(highs) > 0)"
    )
    return pairs.selectExpr(
        "rotation", "IF(low = high, array(lows), array(lows, highs)) AS sides"
    )


def _walk_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sides = batch["sides"].flatten()
        side_to_pair = batch["sides"].value_parent_indices().to_numpy()
        leaf_to_side = sides.value_parent_indices().to_numpy()
        keys = sides.flatten().to_numpy().view(np.uint64)
        keys = keys[np.lexsort((keys, leaf_to_side))]
        forest = BinaryTrieForest(
            keys, leaf_to_side.searchsorted(np.arange(len(sides)))
        )

        # A self-pair reduces to pairing the two children of each internal node in its subtree.
        is_self_pair = (np.bincount(side_to_pair) == 1)[side_to_pair]
        internal_nodes = forest.forks[
            is_self_pair[leaf_to_side[forest.forks - forest.leaves]]
        ]
        left = np.concatenate(
            [forest.zero[internal_nodes], forest.roots[~is_self_pair][0::2]]
        )
        right = np.concatenate(
            [forest.one[internal_nodes], forest.roots[~is_self_pair][1::2]]
        )

        representatives = forest.classes(left, right, max_distance)
        linked_leaves = np.flatnonzero(representatives != np.arange(len(keys)))
        yield pa.record_batch(
            {
                "rotation": batch["rotation"].take(
                    side_to_pair[leaf_to_side[linked_leaves]]
                ),
                "a": keys[linked_leaves].view(np.int64),
                "b": keys[representatives[linked_leaves]].view(np.int64),
            }
        )
