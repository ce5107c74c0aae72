"""Exact order statistics without sorting an entire group in a single task.

Rows are first aggregated into a *histogram*: one row per key and distinct ``value``, with its count
as ``weight``. Each group's values are then split into ordered buckets, and oversized buckets are
subdivided. Buckets are sorted independently and only their totals are combined in one task, so a
single group can span the entire dataset.

Keys must not be null and values must be finite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import add_up, derive, named_exprs
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import log_bucket
from tripwatch.session import broadcast_if_small, materialize, materialize_table

# Adjacent bucket boundaries differ by about 1.6%.
_BUCKET_STEPS = 64
# Buckets with more distinct values are split into 2**8 equal-width sub-buckets from min to max.
BUCKET_VALUES = 500_000
_PART_BITS = 8
# Low-order bits of the bucket ID reserved for successive levels of sub-buckets.
_SPARE_BITS = 40


def build_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences of each ``column`` value per key, and materialize them for reuse."""
    histogram = df.groupBy(*keys, *named_exprs(value=column)).agg(
        *named_exprs(weight="count(*)")
    )
    return materialize_table(histogram)


def add_cumulative_weights(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's ``total`` weight and cumulative weights to a histogram.

    ``below`` excludes the current value's weight and ``through`` includes it.
    """
    histogram = with_buckets(histogram, keys)
    return _rank_within(histogram, _rank_buckets(histogram, keys), keys)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    min_rows: int = 1,
) -> DataFrame:
    """Return the ``total`` row count and linearly interpolated quantiles for each key.

    Keys with fewer than ``min_rows`` rows are omitted. Only buckets that contain a requested
    quantile position are sorted.
    """
    bucket_filters, agg_exprs = [], {}
    for name, probability in quantiles.items():
        position = f"({double_literal(probability)} * (total - 1))"
        bucket_filters.append(
            f"_start <= ceil({position}) AND _end > floor({position})"
        )
        lower = f"min(value) FILTER (WHERE through > floor({position}))"
        upper = f"min(value) FILTER (WHERE through > ceil({position}))"
        agg_exprs[name] = f"{lower} + {position} % 1 * ({upper} - {lower})"
    histogram = with_buckets(build_histogram(df, keys, column), keys)
    buckets = (
        _rank_buckets(histogram, keys)
        .filter(f"total >= {min_rows}")
        .filter(" OR ".join(bucket_filters))
    )
    return (
        _rank_within(histogram, buckets, keys)
        .groupBy(*keys, "total")
        .agg(*named_exprs(**agg_exprs))
    )


def with_buckets(
    histogram: DataFrame, keys: Sequence[str], max_values: int = BUCKET_VALUES
) -> DataFrame:
    """Add an order-preserving ``_bucket`` ID to a histogram, splitting oversized buckets."""
    bucket_keys = [*keys, "_bucket"]
    coarse_bucket_sql = (
        f"shiftleft(bigint({log_bucket('value', _BUCKET_STEPS)}), {_SPARE_BITS})"
    )
    histogram = derive(histogram, _bucket=coarse_bucket_sql)
    if histogram.count() <= max_values:
        return histogram
    for shift in reversed(range(0, _SPARE_BITS, _PART_BITS)):
        agg_exprs = named_exprs(
            _values="count(*)", _low="min(value)", _width="max(value) - min(value)"
        )
        oversized = materialize(
            histogram.groupBy(*bucket_keys)
            .agg(*agg_exprs)
            .filter(f"_values > {max_values}")
        )
        if oversized.isEmpty():
            break
        sub_bucket_sql = (
            f"coalesce(floor((value - _low) / _width * {2**_PART_BITS - 1}), 0)"
        )
        histogram = histogram.join(broadcast_if_small(oversized), bucket_keys, "left")
        histogram = derive(
            histogram, _bucket=f"_bucket + shiftleft({sub_bucket_sql}, {shift})"
        )
        histogram = histogram.drop("_values", "_low", "_width")
    return histogram


def _rank_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bucket's position range ``[_start, _end)`` within its sorted group."""
    group_window = Window.partitionBy(*keys)
    window_sums = {
        "_end": F.sum("weight").over(group_window.orderBy("_bucket")),
        "total": F.sum("weight").over(group_window),
    }
    buckets = add_up(histogram, [*keys, "_bucket"], ["weight"]).withColumns(window_sums)
    return buckets.selectExpr(*keys, "_bucket", "_end - weight AS _start", *window_sums)


def _rank_within(
    histogram: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bucket_keys = [*keys, "_bucket"]
    running_weight = F.sum("weight").over(
        Window.partitionBy(*bucket_keys).orderBy("value")
    )
    return (
        histogram.join(buckets, bucket_keys)
        .withColumn("_within", running_weight)
        .transform(
            derive, below="_start + _within - weight", through="_start + _within"
        )
        .drop("_bucket", "_start", "_end", "_within")
    )
