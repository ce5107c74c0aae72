"""Normalize feeds to a common schema so that analyses can be reused across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwatch.functions.frames import derive
from tripwatch.operators.cleaning import with_trip_times
from tripwatch.sources.feeds import Feed, detect_dataset

ROUTE_KEYS = ("pickup_zone", "dropoff_zone")
# Zone 0 means unknown; the comparison also filters out nulls.
HAS_ROUTE = "pickup_zone != 0 AND dropoff_zone != 0"

# Common columns that some feeds lack, mapped to their data type and candidate source columns.
_OPTIONAL_COLUMNS = {
    "vendor_id": ("INT", ("VendorID",)),
    "base": ("STRING", ("dispatching_base_num",)),
    "miles": ("DOUBLE", ("trip_distance", "trip_miles")),
    "fare": ("DOUBLE", ("fare_amount", "base_passenger_fare")),
}


def get_trip_key_columns(feed: Feed) -> list[str]:
    """Return the natural key for matching metered trips across deliveries, as they have no ID."""
    if not feed.metered:
        raise ValueError(f"{feed.name} trips cannot be matched across deliveries")
    return ["VendorID", feed.pickup, feed.dropoff, "PULocationID", "DOLocationID"]


def with_feed_and_date(trips: DataFrame, date_column: str = "run_date") -> DataFrame:
    """Add the feed name as ``dataset`` and the pickup date, the grouping keys of most reports."""
    feed = detect_dataset(trips)
    key_exprs = {"dataset": f"'{feed.name}'", date_column: f"date({feed.pickup})"}
    return derive(with_trip_times(trips), **key_exprs)


def common_columns(trips: DataFrame, **extra: str) -> DataFrame:
    """Project a raw or cleaned feed onto the *common columns* so that feeds can be unioned.

    These are ``dataset``, ``pickup_date``, ``pickup_at``, ``dropoff_at``, ``pickup_zone``,
    ``dropoff_zone``, ``vendor_id``, ``base``, ``miles`` and ``fare``. Missing columns are null.
    ``extra`` maps additional column names to SQL expressions over the feed's source columns.
    """
    feed = detect_dataset(trips)
    optional_exprs = []
    for name, (data_type, sources) in _OPTIONAL_COLUMNS.items():
        source = next((column for column in sources if column in feed.columns), "NULL")
        optional_exprs.append(f"CAST({source} AS {data_type}) AS {name}")
    return with_trip_times(trips).selectExpr(
        f"'{feed.name}' AS dataset",
        f"date({feed.pickup}) AS pickup_date",
        f"{feed.pickup} AS pickup_at",
        f"{feed.dropoff} AS dropoff_at",
        "PULocationID AS pickup_zone",
        "DOLocationID AS dropoff_zone",
        *optional_exprs,
        *(f"{expr} AS {name}" for name, expr in extra.items()),
    )
