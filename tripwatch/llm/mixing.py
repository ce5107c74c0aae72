"""Mix sources to target weights by systematic sampling.

Each source's documents are assigned consecutive intervals sized by their expected number of copies.
The intervals are shifted by one random offset, and a document is emitted once per integer in its
interval, so its copy count is its expected value rounded up or down. Ordering documents by size
keeps each source's word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import join_null_safe
from tripwatch.llm.documents import (
    WORD_PATTERN,
    doc_id,
    restore_columns,
    stash_columns,
    to_utf8_bytes,
)
from tripwatch.session import broadcast_if_small, materialize, materialize_table

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

PLAN_COLUMNS = ("size", "source_size", "target", "copies")

# Decimal sums are exact, so no integer boundary is double-counted or missed as the prefix sum grows.
_COPIES_TYPE = "decimal(24, 12)"
# Number of hash bits used to salt documents with the same source and size.
_SALT_BITS = 12
_CELL_TYPE = "struct<source: string, size: long, salt: long>"


def weights_by_source(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, with ``None`` for the null source. Unlisted sources get 0."""
    _validate_weights(list(weights.values()))

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        source_order = F.asc_nulls_last("source")
        partitioned_df = sources.repartitionByRange(source_order).withColumn(
            "part", F.spark_partition_id()
        )
        partitioned_df = materialize(partitioned_df)
        offsets = partitioned_df.groupBy("part").count()
        offsets = offsets.select(
            "part", _exclusive_prefix_sum("count", [], ["part"]).alias("start")
        )
        rank = (
            F.col("start")
            + F.row_number().over(Window.partitionBy("part").orderBy(source_order))
            - 1
        )
        weight = F.get(
            F.lit(list(map(float, weights))), (rank % len(weights)).cast("int")
        )
        return partitioned_df.join(offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each row.

    Allocates ``budget`` times the total word count across sources by weight. Each target is capped
    at ``max_copies`` times the source's size, and the excess goes to other sources up to their caps.

    Null is treated as a separate source. Rows without words get no copies. Duplicate rows are sampled
    individually, and ties in size are ordered by a seeded hash of ID and text, so the result does
    not depend on input partitioning.
    """
    return restore_columns(
        _sample_copies(docs, weighting, budget, max_copies, seed), docs, PLAN_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated by the number of copies ``plan_mix`` assigns it."""
    sampled_df = _sample_copies(docs, weighting, budget, max_copies, seed)
    return restore_columns(
        sampled_df.select("*", F.explode(F.array_repeat(F.lit(0), "copies"))), docs
    )


def _sample_copies(
    docs: DataFrame, weighting: Weighting, budget: float, max_copies: float, seed: int
) -> DataFrame:
    if budget < 0 or max_copies < 0:
        raise ValueError("budget and max_copies must not be negative")
    rows = stash_columns(
        docs,
        F.col("source").cast("string").alias("source"),
        F.regexp_count(to_utf8_bytes().cast("string"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), doc_id(), to_utf8_bytes()).alias("lot"),
    )
    cell = F.struct("source", "size", F.shiftright("lot", 64 - _SALT_BITS)).cast(
        _CELL_TYPE
    )
    rows = rows.withColumn("cell", cell).drop("source", "size")

    cells = materialize_table(
        rows.select("cell.*").groupBy("source", "size", "salt").count()
    )
    source_sizes = cells.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size")
    )
    sources = _with_targets(
        materialize(weighting(source_sizes)), budget, max_copies
    ).withColumns(
        {
            "rate": F.expr("coalesce(try_divide(target, source_size), 0)").cast(
                _COPIES_TYPE
            ),
            "offset": (
                F.pmod(F.xxhash64(F.lit(seed), "source"), 10**9) / 10**9
            ).cast(_COPIES_TYPE),
        }
    )
    cells = _with_start_offsets(
        join_null_safe(cells, broadcast_if_small(sources), ["source"], "inner")
    )

    start = F.col("start") + _exclusive_prefix_sum("expected", ["cell"], ["lot"]).cast(
        _COPIES_TYPE
    )
    intervals = rows.join(cells, "cell").withColumn("start", start)
    return intervals.withColumn(
        "copies", F.expr("int(floor(start + expected) - floor(start))")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: float) -> DataFrame:
    """Add targets, raising the words per unit weight until uncapped sources exhaust the budget."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_start_offsets(cells: DataFrame) -> DataFrame:
    """Compute the start offset of each (source, size, salt) cell within its source.

    The prefix sum has three levels: sizes within a source, salts within a size and rows within a
    cell. This avoids putting a whole source in one window partition, even if all sizes are equal.
    """
    cells = cells.withColumn("expected", F.expr("IF(size > 0, rate, 0)"))
    length = F.col("expected") * F.col("count").cast("decimal(13, 0)")
    cells = cells.withColumn("length", length.cast(_COPIES_TYPE))
    size_totals = cells.groupBy("source", "size").agg(
        F.sum("length").cast(_COPIES_TYPE).alias("length")
    )
    size_offset = (
        _exclusive_prefix_sum("length", ["source"], ["size"])
        .cast(_COPIES_TYPE)
        .alias("smaller")
    )
    cells = join_null_safe(
        cells,
        size_totals.select("source", "size", size_offset),
        ["source", "size"],
        "inner",
    )
    salt_offset = _exclusive_prefix_sum("length", ["source", "size"], ["salt"]).cast(
        _COPIES_TYPE
    )
    return cells.select(
        F.struct("source", "size", "salt").cast(_CELL_TYPE).alias("cell"),
        "size",
        "source_size",
        "target",
        "expected",
        (F.col("offset") + F.col("smaller") + salt_offset).alias("start"),
    )


def _exclusive_prefix_sum(
    value: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "give at least one weight, and only finite ones that are not negative"
        )
