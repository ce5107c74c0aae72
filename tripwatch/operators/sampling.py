"""Fixed-size random samples for manual audits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import named_exprs
from tripwatch.operators.checks import Check
from tripwatch.operators.trips import with_feed_and_date
from tripwatch.session import broadcast_if_small, materialize

# The probability that a day has too few candidates is below exp(-_CONFIDENCE).
_CONFIDENCE = 60


def sample_days(trips: DataFrame, size: int = 300, seed: int = 0) -> DataFrame:
    """Sample ``size`` trips without replacement from each pickup date, or all if it has fewer.

    Each row is assigned a random key, and the rows with the smallest keys per day are selected.
    A threshold based on the daily row count filters out most rows before the shuffle (Meng,
    "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013). Adds ``dataset``,
    ``run_date`` and ``day_trips``, the day's population size.
    """
    dated_trips = with_feed_and_date(trips)
    daily_counts = materialize(
        dated_trips.groupBy("run_date").agg(*named_exprs(day_trips="count(*)"))
    )
    oversample_size = math.ceil(
        size + _CONFIDENCE + math.sqrt(_CONFIDENCE * (_CONFIDENCE + 2 * size))
    )
    rank_window = Window.partitionBy("run_date").orderBy("_draw")
    return (
        dated_trips.withColumn("_draw", F.rand(seed))
        .join(broadcast_if_small(daily_counts), "run_date")
        .filter(f"_draw * day_trips < {oversample_size}")
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(f"_place <= {size}")
        .drop("_draw", "_place")
    )


def estimate_compliance(sample: DataFrame, rule: Check) -> DataFrame:
    """Estimate a rule's daily compliance rate from a ``sample_days`` sample."""
    by_day = sample.groupBy("run_date", *named_exprs(trips="day_trips"))
    return by_day.agg(
        *named_exprs(
            sample_size="count(*)", estimate=f"avg(int({rule.row_condition()}))"
        )
    )
