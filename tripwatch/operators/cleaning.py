"""Clean raw trip feeds.

Every step is a projection or a filter, so cleaning runs in the scan stage, requires no shuffle and
works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType

from tripwatch.functions.frames import derive, find_field
from tripwatch.functions.literals import double_literal, quoted
from tripwatch.functions.times import parse_timestamp, seconds_between
from tripwatch.sources.feeds import DATE_KEYS, Feed, detect_dataset

# Defaults for missing values in the metered feeds.
NUMERIC_DEFAULTS = {
    "passenger_count": 0.0,
    "trip_distance": 0.0,
    "RatecodeID": 1,
    "fare_amount": 0.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 0.0,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
}
CODE_DEFAULTS = {
    "store_and_fwd_flag": "N",
    "PULocationID": 0,
    "DOLocationID": 0,
    "payment_type": 1,
}

# Amount columns that must be non-negative, and the maximum valid fare.
CLAMPED_COLUMNS = ("fare_amount", "total_amount")
MAX_FARE = 500_000


def clean_trips(raw_df: DataFrame, day: date | None = None) -> DataFrame:
    """Clean a feed, optionally filtering to trips picked up on ``day``.

    For every feed, cast the trip times to timestamps and add the pickup year, month and day. For
    metered feeds, also fill and clamp values, add ``trip_duration`` and drop invalid rows. This
    operation is idempotent.
    """
    feed = detect_dataset(raw_df)
    trips = filter_day(with_trip_times(raw_df), feed.pickup, day)
    if feed.metered:
        trips = (
            fill_and_clamp_values(trips, feed)
            .transform(filter_range, "fare_amount", 0, MAX_FARE)
            .transform(add_trip_duration, feed.pickup, feed.dropoff)
            .transform(filter_positive_duration)
        )
    return _move_extra_columns_last(add_date_parts(trips, feed.pickup), feed)


def with_trip_times(raw_df: DataFrame) -> DataFrame:
    """Cast the pickup and drop-off columns to timestamps, leaving other columns unchanged."""
    feed = detect_dataset(raw_df)
    return cast_timestamps(raw_df, (feed.pickup, feed.dropoff))


def cast_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to ``TIMESTAMP_NTZ``, preserving order. Unparseable strings become null."""
    casts = {}
    for name in columns:
        field = find_field(df.schema, name)
        if field is None:
            raise ValueError(f"the time column {name} is missing")
        column_sql = quoted(field.name)
        if isinstance(field.dataType, StringType):
            casts[column_sql] = parse_timestamp(column_sql)
        elif not isinstance(field.dataType, TimestampNTZType):
            casts[column_sql] = f"CAST({column_sql} AS TIMESTAMP_NTZ)"
    if not casts:
        return df
    # Catalyst would inline a plain projection into every downstream filter and parse each string
    # repeatedly. A generator blocks that pushdown, even when it yields a single row.
    struct_fields = ", ".join(f"{cast} AS {name}" for name, cast in casts.items())
    converted_df = df.selectExpr(
        "*", f"explode(array(struct({struct_fields}))) AS _times"
    )
    names = map(quoted, df.columns)
    return converted_df.selectExpr(
        *(f"_times.{name}" if name in casts else name for name in names)
    )


def add_date_parts(df: DataFrame, time_column: str) -> DataFrame:
    """Add the partition keys ``year``, ``month`` and ``day``."""
    time_sql = quoted(time_column)
    return derive(
        df, year=f"year({time_sql})", month=f"month({time_sql})", day=f"day({time_sql})"
    )


def filter_day(df: DataFrame, time_column: str, day: date | None) -> DataFrame:
    """Filter to ``day``, if given, with a range predicate that costs two comparisons per row.

    Input with integer ``year``, ``month`` and ``day`` columns is assumed to be partitioned by
    ``time_column``, as the tables are, and is also filtered on those keys for partition pruning.
    """
    if day is None:
        return df
    partition_fields = [find_field(df.schema, key) for key in DATE_KEYS]
    if all(
        field and isinstance(field.dataType, IntegralType) for field in partition_fields
    ):
        df = df.filter(f"year = {day.year} AND month = {day.month} AND day = {day.day}")
    time_sql = quoted(time_column)
    day_start = f"TIMESTAMP_NTZ '{day}'"
    return df.filter(
        f"{time_sql} >= {day_start} AND {time_sql} < {day_start} + INTERVAL 1 DAY"
    )


def fill_and_clamp_values(df: DataFrame, feed: Feed) -> DataFrame:
    """Fill missing values in a metered feed, then clamp negative fares and totals to zero."""
    filled_df = fill_code_defaults(fill_numeric_defaults(df, feed), feed)
    return clamp_negative(filled_df, CLAMPED_COLUMNS)


def fill_numeric_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    """Fill null and NaN amounts and measures with 0, and missing rate codes with the standard rate."""
    return df.fillna(_get_feed_defaults(NUMERIC_DEFAULTS, feed))


def fill_code_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    """Fill missing store-and-forward flags, zones and payment types. ``VendorID`` is not filled."""
    return df.fillna(_get_feed_defaults(CODE_DEFAULTS, feed))


def repairable_columns(feed: Feed) -> list[str]:
    return list(_get_feed_defaults(NUMERIC_DEFAULTS | CODE_DEFAULTS, feed))


def clamp_negative(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clamp negative values to zero in each column independently, preserving nulls."""
    return df.withColumns(
        {name: F.expr(f"IF({quoted(name)} < 0, 0, {quoted(name)})") for name in columns}
    )


def filter_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``column`` is between ``low`` and ``high``, inclusive."""
    column_sql = quoted(column)
    return df.filter(
        f"{column_sql} >= {double_literal(low)} AND {column_sql} <= {double_literal(high)}"
    )


def add_trip_duration(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``trip_duration`` in fractional minutes, from timestamps truncated to whole seconds."""
    return derive(
        df, trip_duration=f"{seconds_between(quoted(start), quoted(end))} / 60"
    )


def filter_positive_duration(df: DataFrame) -> DataFrame:
    """Drop trips whose duration is zero, negative or null."""
    return df.filter("trip_duration > 0")


def with_drop_reason(raw_df: DataFrame) -> DataFrame:
    """Add the first applicable drop ``reason`` to a metered feed, without filling or clamping.

    The reason is null if and only if ``clean_trips`` keeps the row.
    """
    feed = detect_dataset(raw_df)
    if not feed.metered:
        raise ValueError(f"cleaning drops no {feed.name} rows")
    return derive(
        with_trip_times(raw_df),
        reason=f"""CASE
            WHEN fare_amount > {MAX_FARE} AND NOT isnan(fare_amount) THEN 'fare_too_high'
            WHEN {feed.pickup} IS NULL OR {feed.dropoff} IS NULL THEN 'missing_time'
            WHEN {seconds_between(feed.pickup, feed.dropoff)} <= 0 THEN 'bad_duration'
        END""",
    )


def _move_extra_columns_last(trips: DataFrame, feed: Feed) -> DataFrame:
    """Move unexpected columns to the end, so all tables of a feed share their leading columns."""
    expected_columns = {
        name.lower() for name in (*feed.columns, "trip_duration", *DATE_KEYS)
    }
    ordered_columns = sorted(
        trips.columns, key=lambda name: name.lower() not in expected_columns
    )
    return (
        trips
        if ordered_columns == trips.columns
        else trips.select(*map(quoted, ordered_columns))
    )


def _get_feed_defaults(defaults: Mapping[str, object], feed: Feed) -> dict[str, object]:
    return {name: value for name, value in defaults.items() if name in feed.columns}
