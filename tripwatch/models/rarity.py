"""Unsupervised anomaly scoring for trips.

The model is a set of conditional histograms, such as "fare given distance", which extends the
histogram-based outlier score (Goldstein and Dengel, KI-2012) to dependent features. Training is
one counting pass and scoring is a few lookups. Nothing is sampled, missing and infinite values are
modelled like any other, and each score reports its main cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import is_finite, log_bucket
from tripwatch.functions.times import seconds_between
from tripwatch.operators.trips import common_columns
from tripwatch.session import broadcast_if_small, materialize
from tripwatch.sources.feeds import FHVH, detect_dataset

_MEASURES = ("miles", "minutes", "fare", "tip", "other_charges")
_BIN_STEPS = 3
# Sentinel bin for null, NaN and infinite values, and the tail distance assigned to it.
_UNKNOWN_BIN = -(2**31)
_UNKNOWN_TAIL_DISTANCE = 3
# Fraction of a histogram in each tail, outside its typical range.
_TAIL_FRACTION = 0.1
# Surprise for a combination unseen in training; high enough to flag a trip on its own.
_UNSEEN_SURPRISE = 40.0

_BIN_EXPRS = {
    "anything": "0",
    "origin": "pickup_zone",
    "destination": "dropoff_zone",
    "weekend": "weekday(pickup_date) >= 5",
    "hour": "hour(pickup_at)",
    **{
        name: f"IF({is_finite(name)}, {log_bucket(name, _BIN_STEPS)}, NULL)"
        for name in _MEASURES
    },
}

# Maps each aspect of a trip to its (conditioning bin, observed bin).
ASPECTS = {
    "pickup_zone": ("anything", "origin"),
    "dropoff_zone": ("anything", "destination"),
    "time_of_day": ("weekend", "hour"),
    "distance": ("origin", "miles"),
    "duration": ("miles", "minutes"),
    "fare": ("miles", "fare"),
    "tip": ("fare", "tip"),
    "other_charges": ("fare", "other_charges"),
}
_ASPECT_KEYS = ("dataset", "aspect")


def trip_features(trips: DataFrame) -> DataFrame:
    """Project a raw or clean priced feed to the common columns plus minutes, tip and other charges."""
    feed = detect_dataset(trips)
    if feed.metered:
        tip = "tip_amount"
        other_charges = "total_amount - fare_amount - tip_amount"
    elif feed == FHVH:
        tip = "tips"
        other_charges = "tolls + bcf + sales_tax + congestion_surcharge + airport_fee"
    else:
        raise ValueError(
            f"{feed.name} trips have no distances or charges to learn from"
        )
    minutes = f"{seconds_between(feed.pickup, feed.dropoff)} / 60"
    rounded_charges = f"rint(({other_charges}) * 100) / 100"
    return common_columns(
        trips, minutes=minutes, tip=tip, other_charges=rounded_charges
    )


def fit_rarity_model(features: DataFrame) -> DataFrame:
    """Compute a ``surprise`` per ``dataset``, ``aspect`` index, ``given`` and ``observed`` bin.

    Surprise is rarity scaled up by tail distance. Rarity alone would rank a normal trip between two
    low-volume zones above a 100x fare, once a broken meter has produced many such fares.
    """
    bin_pairs = ", ".join(
        f"({given}_bin AS given, {observed}_bin AS observed)"
        for given, observed in ASPECTS.values()
    )
    return (
        _with_bins(features)
        .selectExpr("dataset", f"posexplode(array({bin_pairs})) AS (aspect, bins)")
        .groupBy(*_ASPECT_KEYS, "bins.given", "bins.observed")
        .agg(*named_exprs(trips="count(*)"))
        .transform(_add_rarity)
        .transform(_add_tail_distance)
        .selectExpr(
            *_ASPECT_KEYS, "given", "observed", "rarity * (1 + remoteness) AS surprise"
        )
    )


def score_trips(
    features: DataFrame, model: DataFrame, threshold: float = 15.0
) -> DataFrame:
    """Add ``score`` (surprise summed over all aspects), ``main_cause`` and ``is_anomaly``."""
    # Hash to a single join key so that all aspects share one lookup table.
    key_template = "xxhash64(dataset, {}, {}, {})"
    cells = model.groupBy(
        *named_exprs(_cell=key_template.format("aspect", "given", "observed"))
    )
    lookup = broadcast_if_small(materialize(cells.min("surprise")))
    scored = _with_bins(features)
    for index, (name, (given, observed)) in enumerate(ASPECTS.items()):
        keyed = derive(
            scored, _cell=key_template.format(index, f"{given}_bin", f"{observed}_bin")
        )
        scored = keyed.join(lookup.toDF("_cell", f"{name}_surprise"), "_cell", "left")
    default_surprise = double_literal(_UNSEEN_SURPRISE)
    surprises = {
        name: f"coalesce({name}_surprise, {default_surprise})" for name in ASPECTS
    }
    cause_clauses = " ".join(
        f"WHEN {surprise} THEN '{name}'" for name, surprise in surprises.items()
    )
    return (
        derive(scored, largest=f"greatest({', '.join(surprises.values())})")
        .selectExpr(
            *features.columns,
            f"{' + '.join(surprises.values())} AS score",
            f"CASE largest WHEN 0 THEN NULL {cause_clauses} END AS main_cause",
        )
        .transform(derive, is_anomaly=f"score > {double_literal(threshold)}")
    )


def _with_bins(features: DataFrame) -> DataFrame:
    bins = {
        f"{name}_bin": f"coalesce(int({expr}), {_UNKNOWN_BIN})"
        for name, expr in _BIN_EXPRS.items()
    }
    return derive(features, **bins)


def _add_rarity(cells: DataFrame) -> DataFrame:
    """Add ``rarity``: the negative log probability in excess of the aspect's mean.

    Subtracting the mean keeps high-cardinality aspects from dominating. Counts are leave-one-out,
    and sparse histograms are smoothed towards the aspect's marginal frequencies. Probabilities are
    floored at ``1 / all_trips``.
    """
    marginals = {
        "all_trips": F.sum("trips").over(Window.partitionBy(*_ASPECT_KEYS)),
        "given_trips": F.sum("trips").over(Window.partitionBy(*_ASPECT_KEYS, "given")),
        "observed_trips": F.sum("trips").over(
            Window.partitionBy(*_ASPECT_KEYS, "observed")
        ),
    }
    probability = "(trips - 1 + observed_trips / all_trips) / given_trips"
    mean_rarity = F.expr("sum(trips * rarity / all_trips)").over(
        Window.partitionBy(*_ASPECT_KEYS)
    )
    return (
        cells.withColumns(marginals)
        .transform(derive, rarity=f"-ln(greatest({probability}, 1 / all_trips))")
        .withColumn("average", mean_rarity)
        .transform(derive, rarity="greatest(rarity - average, 0D)")
    )


def _add_tail_distance(cells: DataFrame) -> DataFrame:
    """Add ``remoteness``: a measure's natural-log distance outside its histogram's typical range.

    Zones and hours are categorical, so their distance is always zero.
    """
    histogram_window = Window.partitionBy(*_ASPECT_KEYS, "given")
    known_count = F.expr(f"sum(IF(observed = {_UNKNOWN_BIN}, 0, trips))")
    cdf = F.try_divide(
        known_count.over(histogram_window.orderBy("observed")),
        known_count.over(histogram_window),
    )
    bounds = {
        name: F.expr(f"min(IF(share >= {quantile}, bigint(observed), NULL))").over(
            histogram_window
        )
        for name, quantile in (("low", _TAIL_FRACTION), ("high", 1 - _TAIL_FRACTION))
    }
    is_measure = ", ".join(
        str(observed in _MEASURES) for _, observed in ASPECTS.values()
    )
    return derive(
        cells.withColumn("share", cdf).withColumns(bounds),
        remoteness=f"""CASE WHEN NOT array({is_measure})[aspect] THEN 0
            WHEN observed = {_UNKNOWN_BIN} THEN {_UNKNOWN_TAIL_DISTANCE}
            ELSE greatest(low - observed, observed - high, 0) / {_BIN_STEPS} END""",
    )
