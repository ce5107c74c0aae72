"""Find exact duplicates with Patricia tries, comparing full strings to rule out hash collisions.

Each input task first groups its duplicates locally, so a heavily duplicated text is shuffled once
per trie rather than once per row. The strings are then partitioned by length and content hash, and
a second trie per partition selects the surviving rows. Members are never collected in one task:
they stay in local groups, bounded by the first trie's size, and are joined one-to-one to the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.llm.documents import (
    ROW_KEY_TYPE,
    WHITE_SPACE,
    select_rows_by_key,
    map_partitions,
    row_key,
    to_utf8_bytes,
)
from tripwatch.llm.radix_trie import Node, RadixTrie
from tripwatch.session import materialize_table

_GROUPS_SCHEMA = f"content binary, text_sha256 string, owner_chars long, members array<{ROW_KEY_TYPE}>"
_GROUP_RESULTS_SCHEMA = (
    "group_id long, keep_id long, group_size long, holds_owner boolean"
)
_OUTPUT_BYTES = 1 << 20


def exact_duplicates(
    docs: DataFrame, ignored: bytes = WHITE_SPACE, trie_bytes: int = 32 << 20
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored``.

    Each group keeps the row with the most code points, breaking ties by smallest ``doc_id``.
    Returns, for every row: ``doc_id``, the survivor's ``keep_id``, ``group_size``, ``kept``, the
    ``text_sha256`` of the compared bytes, and ``row_key``.

    Null, empty and blank texts form one group. Null IDs sort last in ties, and only one copy of a
    repeated row is kept. A trie spills subtrees when it exceeds ``trie_bytes``.
    """
    rows = docs.select(to_utf8_bytes(), row_key()).select("text", "row_key.*")
    groups = map_partitions(
        rows, _GROUPS_SCHEMA, partial(_group_local_duplicates, ignored, trie_bytes)
    )
    groups = materialize_table(
        groups.withColumn("group_id", F.monotonically_increasing_id())
    )

    candidates = groups.selectExpr(
        "content",
        "owner_chars",
        "members[0] AS owner",
        "group_id",
        "size(members) AS n_members",
    )
    # Sorting delivers strings one subtree at a time and lets Spark spill pending rows to disk.
    candidates = candidates.repartition(F.length("content"), F.xxhash64("content"))
    candidates = candidates.sortWithinPartitions("content")
    group_results = map_partitions(
        candidates, _GROUP_RESULTS_SCHEMA, partial(_resolve_group_owners, trie_bytes)
    )

    members = groups.join(group_results, "group_id").select(
        "*", F.posexplode("members").alias("place", "row_key")
    )
    return members.selectExpr(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        "holds_owner AND place = 0 AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, ignored: bytes = WHITE_SPACE) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``, with all their columns."""
    return select_rows_by_key(docs, exact_duplicates(docs, ignored).filter("kept"))


def _survivor_sort_key(n_chars: int, doc_id: int | None, text_hash: int) -> tuple:
    """Return a key that sorts the survivor first. Null IDs are equal, so they never reach ``<``."""
    return -n_chars, doc_id is None, doc_id, text_hash


def _group_local_duplicates(
    ignored: bytes, trie_bytes: int, rows: Iterator[tuple]
) -> Iterator[list]:
    """Emit one row per distinct string in each spill, with its local survivor as first member."""
    entries = (
        (
            text.translate(None, ignored),
            _survivor_sort_key(len(text.decode(errors="replace")), *key),
        )
        for text, *key in rows
    )
    for terminals in _spilled_terminals(entries, trie_bytes, in_order=False):
        yield [
            [content for content, _ in terminals],
            [hashlib.sha256(content).hexdigest() for content, _ in terminals],
            [-node.owner[0] for _, node in terminals],
            [
                [sort_key[2:] for sort_key in sorted(node.claims)]
                for _, node in terminals
            ],
        ]


def _resolve_group_owners(trie_bytes: int, groups: Iterator[tuple]) -> Iterator[list]:
    """Resolve the global survivor and total row count for each local group's string."""
    entries = (
        (content, (_survivor_sort_key(n_chars, **survivor_key), group_id, size))
        for content, n_chars, survivor_key, group_id, size in groups
    )
    for terminals in _spilled_terminals(entries, trie_bytes, in_order=True):
        results = []
        for _, node in terminals:
            (_, _, keep_id, _), survivor_group_id, _ = node.owner
            total = sum(size for _, _, size in node.claims)
            results += [
                (group_id, keep_id, total, group_id == survivor_group_id)
                for _, group_id, _ in node.claims
            ]
        yield list(zip(*results))


def _spilled_terminals(
    entries: Iterable[tuple[bytes, tuple]], trie_bytes: int, in_order: bool
) -> Iterator[list[tuple[bytes, Node]]]:
    """Insert strings and payloads into a trie, and yield spilled terminal nodes in batches.

    With sorted input, subtrees outside the latest string's path are complete, so each string is
    yielded exactly once.
    """

    def iter_terminals() -> Iterator[tuple[bytes, Node]]:
        trie = RadixTrie()
        for content, payload in entries:
            trie.insert(content, payload)
            if trie.bytes_since_spill > trie_bytes:
                yield from trie.spill(keep=content if in_order else None)
        yield from trie.spill()

    batch, batch_bytes = [], 0
    for terminal in iter_terminals():
        batch.append(terminal)
        batch_bytes += len(terminal[0]) + 100 * len(terminal[1].claims)
        if batch_bytes > _OUTPUT_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
