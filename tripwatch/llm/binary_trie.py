"""Pairwise traversal of binary tries over 64-bit keys, vectorised across node pairs with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Node pairs are processed depth first in batches of at most this size, to bound memory use.
_PAIRS_PER_STEP = 1 << 15


class BinaryTrieForest:
    """Path-compressed binary tries, one for each run of sorted, distinct ``keys``.

    Node ``i < len(keys)`` is the leaf for key ``i``. Node ``len(keys) + i`` is the branch node
    where keys ``i`` and ``i + 1`` diverge. A node's ``mask`` marks the prefix bits that all keys in
    its subtree share with its ``key``.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray) -> None:
        self.leaves = size = len(keys)
        suffix_masks = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        suffix_masks[starts[1:] - 1] = 0
        self.key = np.concatenate([keys, keys[:-1]])
        self.mask = ~np.concatenate([np.zeros(size, np.uint64), suffix_masks])
        self.forks = size + np.flatnonzero(suffix_masks)

        # Merge adjacent subtrees bottom-up. ``subtree_root`` is only valid at their end leaves.
        self.zero, self.one, first, last = (
            np.arange(2 * size - 1) % size for _ in range(4)
        )
        subtree_root = np.arange(size)
        height = np.bitwise_count(suffix_masks)
        for level in np.unique(height[height > 0]):
            splits = np.flatnonzero(height == level)
            branches = size + splits
            self.zero[branches], self.one[branches] = (
                subtree_root[splits],
                subtree_root[splits + 1],
            )
            first[branches], last[branches] = (
                first[subtree_root[splits]],
                last[subtree_root[splits + 1]],
            )
            subtree_root[first[branches]] = subtree_root[last[branches]] = branches
        self.roots = subtree_root[starts]
        self._first = first
        self._last = last

    def classes(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Label each leaf with the smallest leaf in its connected component of ``close_leaves``."""
        root = np.arange(self.leaves)
        labels = np.arange(len(self.key))
        nodes = labels.copy()
        # Visit small subtrees first: in dense clusters they merge early and can then be pruned.
        order = np.argsort(~(self.mask[left] & self.mask[right]), kind="stable")
        for pairs in self.close_leaves(left[order], right[order], max_distance, labels):
            if _union_pairs(root, *pairs):
                run_ids = np.cumsum(root != np.roll(root, 1))
                labels[:] = np.where(
                    run_ids[self._first] == run_ids[self._last],
                    root[self._first],
                    nodes,
                )
        return root

    def close_leaves(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_distance: int,
        labels: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaf pairs under the given node pairs within Hamming distance ``max_distance``.

        Node pairs with the same component in ``labels`` are skipped. The caller may update
        ``labels`` during iteration.
        """
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_STEP:
                mid = len(left) // 2
                stack += [(left[mid:], right[mid:]), (left[:mid], right[:mid])]
                continue
            left_mask = self.mask[left]
            right_mask = self.mask[right]
            prefix_distance = np.bitwise_count(
                (self.key[left] ^ self.key[right]) & left_mask & right_mask
            )
            labels_differ = True if labels is None else labels[left] != labels[right]
            candidates = np.flatnonzero(
                (prefix_distance <= max_distance) & labels_differ
            )
            left = left[candidates]
            right = right[candidates]
            descend_left = (left_mask <= right_mask)[candidates]
            shallower = np.where(descend_left, left, right)
            deeper = np.where(descend_left, right, left)
            is_leaf_pair = shallower < self.leaves
            if is_leaf_pair.any():
                yield shallower[is_leaf_pair], deeper[is_leaf_pair]
                shallower = shallower[~is_leaf_pair]
                deeper = deeper[~is_leaf_pair]
            if len(shallower):
                children = np.concatenate([self.zero[shallower], self.one[shallower]])
                stack.append((children, np.concatenate([deeper, deeper])))


def _union_pairs(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> bool:
    """Union each pair's components in place under the smallest root. Return whether any merged."""
    merged = False
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        merged = True
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent
    return merged
