"""A compressed radix trie over byte strings that tracks each key's records and their minimum."""

from __future__ import annotations

from collections.abc import Iterator

# Approximate Python memory overhead of one record and any nodes it adds, excluding edge labels.
_CLAIM_BYTES = 400


class Node:
    """A trie node and its incoming edge label.

    If a key ends here, the node is terminal: ``claims`` holds its records, ``owner`` the smallest.
    """

    __slots__ = ("label", "children", "owner", "claims")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: tuple | None = None
        self.claims: list[tuple] = []


class RadixTrie:
    """Groups records by key. Keys share a terminal node only if they are byte-for-byte equal."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.bytes_since_spill = 0

    def insert(self, key: bytes, record: tuple) -> None:
        node, depth = self.root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                self.bytes_since_spill += len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                split_node = node.children[key[depth]] = Node(child.label[:prefix_len])
                child.label = child.label[prefix_len:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, depth = child, depth + len(child.label)
        node.owner = min(node.owner or record, record)
        node.claims.append(record)
        self.bytes_since_spill += _CLAIM_BYTES

    def spill(self, keep: bytes | None = None) -> Iterator[tuple[bytes, Node]]:
        """Evict all subtrees not on the path to ``keep``, or the whole trie if ``keep`` is None.

        If given, ``keep`` must be an inserted key. Yields each evicted key and its terminal node.
        """
        if keep is None:
            subtrees, self.root = [(b"", self.root)], Node(b"")
        else:
            subtrees, node, depth = [], self.root, 0
            while node is not None:
                depth += len(node.label)
                next_node = (
                    node.children.pop(keep[depth]) if depth < len(keep) else None
                )
                subtrees += [(keep[:depth], child) for child in node.children.values()]
                node.children = {keep[depth]: next_node} if next_node else {}
                node = next_node
        self.bytes_since_spill = 0
        while subtrees:
            prefix, node = subtrees.pop()
            key = prefix + node.label
            if node.claims:
                yield key, node
            subtrees += [(key, child) for child in node.children.values()]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
