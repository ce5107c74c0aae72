"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.llm.components import connected_components
from tripwatch.llm.documents import annotate, select_rows_by_key, row_key, to_utf8_bytes
from tripwatch.llm.hamming_join import find_hamming_edges
from tripwatch.session import materialize_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return annotate(
        docs,
        to_utf8_bytes(),
        "fingerprint long",
        lambda: partial(_compute_simhash, shingle_words),
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns, for every row: ``doc_id``, ``fingerprint``, the component's smallest id as
    ``component_id``, whether the row is that canonical document (``kept``), and ``row_key``.

    Texts without words are linked like any others. ``component_id`` is null only if all ids in the
    component are null. Duplicate rows get the same ``kept`` flag, and ties between different texts
    with the same id are broken by text hash. Fingerprints are deduplicated before the Hamming join,
    so exact duplicates do not increase its size.
    """
    doc_fingerprints = add_fingerprints(docs.select(row_key(), "text"), shingle_words)
    doc_fingerprints = materialize_table(
        doc_fingerprints.select("row_key", "fingerprint")
    )
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
    unique_fingerprints = materialize_table(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
    )

    roots = connected_components(find_hamming_edges(unique_fingerprints, max_distance))
    components = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = components.groupBy("root").agg(
        F.min("claim")["row_key"].alias("owner")
    )
    # Materialize the aggregate so the join reads a plain scan and Spark can split skewed keys.
    canonical_lookup = components.join(
        materialize_table(canonical_keys), "root"
    ).select("fingerprint", "owner")
    return doc_fingerprints.join(canonical_lookup, "fingerprint").selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "owner.doc_id AS component_id",
        "row_key = owner AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per ``near_duplicates`` component, preserving all columns."""
    return select_rows_by_key(
        docs, near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return (
        int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
        ),
    )
