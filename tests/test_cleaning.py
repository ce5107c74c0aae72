"""Tests for feed detection and cleaning, using individual rows with known expected results."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, isnan, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.samples import (
    DRIFTED_SCHEMA,
    MAY_1,
    MORNING,
    make_drifted_trip,
    create_df,
    make_trip,
)
from tripwatch.operators.audits import get_dropped_trips
from tripwatch.operators.cleaning import cast_timestamps, clamp_negative, clean_trips
from tripwatch.sources.feeds import (
    FEEDS,
    FOR_HIRE_FEEDS,
    GREEN,
    YELLOW,
    UnknownFeedError,
    detect_dataset,
)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_detects_feed_and_cleans_to_declared_schema(spark, feed):
    raw_df = create_df(spark, [make_trip(feed)], feed.schema)
    assert detect_dataset(raw_df) == detect_dataset(clean_trips(raw_df)) == feed
    assert clean_trips(raw_df).dtypes == create_df(spark, [], feed.clean_schema).dtypes


@pytest.mark.parametrize(
    "schema", ["fare_amount DOUBLE", "TPEP_PICKUP_DATETIME STRING"]
)
def test_rejects_input_without_exact_marker_column(spark, schema):
    with pytest.raises(UnknownFeedError):
        detect_dataset(create_df(spark, [], schema))


def test_rejects_feed_without_dropoff_column(spark):
    with pytest.raises(ValueError, match=YELLOW.dropoff):
        clean_trips(create_df(spark, []).drop(YELLOW.dropoff))


def test_fares_are_filled_then_clamped_then_filtered(spark):
    fares = [None, nan, -5.0, -inf, 400000.0, 500000.0, 500000.01, inf]
    raw_df = create_df(
        spark, [make_trip(VendorID=i, fare_amount=fare) for i, fare in enumerate(fares)]
    )
    expected = [0.0, 0.0, 0.0, 0.0, 400000.0, 500000.0]
    assert collect_sorted_rows(clean_trips(raw_df), "VendorID", "fare_amount") == list(
        enumerate(expected)
    )


def test_only_fare_and_total_are_clamped(spark):
    raw_df = create_df(spark, [make_trip(total_amount=-3.0, tip_amount=-1.0)])
    assert collect_sorted_rows(clean_trips(raw_df), "total_amount", "tip_amount") == [
        (0.0, -1.0)
    ]


def test_clamp_negative_preserves_nulls(spark):
    raw_df = create_df(spark, [make_trip(fare_amount=None)])
    assert collect_sorted_rows(
        clamp_negative(raw_df, ["fare_amount"]), "fare_amount"
    ) == [(None,)]


def test_fills_nulls_only_in_columns_with_defaults(spark):
    timestamps = {GREEN.pickup: MORNING, GREEN.dropoff: MORNING + timedelta(minutes=1)}
    row = clean_trips(create_df(spark, [timestamps], GREEN.schema)).first().asDict()
    assert {name for name in row if row[name] is None} == {
        "VendorID",
        "ehail_fee",
        "trip_type",
    }
    assert (row["RatecodeID"], row["payment_type"], row["store_and_fwd_flag"]) == (
        1,
        1,
        "N",
    )
    assert (row["PULocationID"], row["DOLocationID"], row["passenger_count"]) == (
        0,
        0,
        0.0,
    )


@pytest.mark.parametrize(
    ("pickup", "seconds", "minutes"),
    [
        ("2024-05-01 08:00:00", 90, [1.5]),
        ("2024-05-01 08:00:00", 0, []),
        ("2024-05-01 08:00:00", -1, []),
        ("2024-05-01 08:00:00.1", 0.8, []),
        ("2024-05-01 08:00:00.9", 0.2, [1 / 60]),
        ("1969-12-31 23:59:59.9", 0.2, [1 / 60]),
        ("1969-12-31 23:59:58", 0.5, []),
        ("2024-03-10 01:50:00", 4800, [80.0]),
        ("2024-03-10 02:30:00", 2400, [40.0]),
    ],
)
def test_duration_uses_whole_wall_clock_seconds(spark, pickup, seconds, minutes):
    raw_df = create_df(
        spark, [make_trip(at=datetime.fromisoformat(pickup), seconds=seconds)]
    )
    assert [row.trip_duration for row in clean_trips(raw_df).collect()] == minutes


def test_date_filter_and_partition_columns_use_pickup_date(spark):
    start = datetime(2024, 5, 1)
    end = datetime(2024, 5, 2)
    microsecond = timedelta(microseconds=1)
    pickups = [start - microsecond, start, end - microsecond, end]
    rows = [make_trip(at=pickup, VendorID=i) for i, pickup in enumerate(pickups)]
    cleaned_df = clean_trips(create_df(spark, rows), MAY_1)
    assert collect_sorted_rows(cleaned_df, "VendorID", "year", "month", "day") == [
        (1, 2024, 5, 1),
        (2, 2024, 5, 1),
    ]


def test_casts_only_complete_valid_timestamp_strings(spark):
    valid_timestamps = {
        "2024-05-01 08:00:00": MORNING,
        "  2024-05-01T08:00:00 ": MORNING,
        "2024-05-01 08:00:00.1234567": MORNING + timedelta(microseconds=123456),
    }
    # Synthetic malformed timestamps.
    invalid_timestamps = [
        *(
            "",
            "junk",
            "2024",
            "2024-05-01",
            "2024-05-01 08:00",
            "05/01/2024 08:00",
            None,
        ),
        *(
            "2024-5-1 8:0:0",
            "2024-04-31 08:00:00",
            "2024-05-01 24:00:00",
            "0000-01-01 00:00:00",
        ),
        *("2024-05-01 08:00:00Z", "2024-05-01 08:00:00\n", "2024-05-01 08:00:00."),
    ]
    raw_df = create_df(
        spark,
        [{"a": t, "b": t} for t in [*valid_timestamps, *invalid_timestamps]],
        "a STRING, b STRING",
    )
    assert dict(
        collect_sorted_rows(cast_timestamps(raw_df, ["B"]))
    ) == valid_timestamps | dict.fromkeys(invalid_timestamps)


def test_drifted_schema_keeps_column_case_and_appends_extra_column(spark):
    raw_df = create_df(
        spark,
        [make_drifted_trip(make_trip(), airport_fee=None, RatecodeID=nan)],
        DRIFTED_SCHEMA,
    )
    cleaned_df = clean_trips(raw_df)
    assert (
        "airport_fee" in cleaned_df.columns and cleaned_df.columns[-1] == "booking_fee"
    )
    assert collect_sorted_rows(
        cleaned_df, "airport_fee", "RatecodeID", "booking_fee"
    ) == [(0.0, 1.0, None)]


@pytest.mark.parametrize("feed", FOR_HIRE_FEEDS, ids=lambda feed: feed.name)
def test_for_hire_feeds_keep_all_rows(spark, feed):
    raw_df = create_df(spark, [make_trip(feed, seconds=-60), {}], feed.schema)
    assert collect_sorted_rows(clean_trips(raw_df), "year", "PULocationID") == [
        (2024, 1),
        (None, None),
    ]


TIMESTAMP_STRATEGY = (
    st.none() | st.datetimes(MORNING, MORNING + timedelta(seconds=3)) | st.datetimes()
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(TIMESTAMP_STRATEGY, TIMESTAMP_STRATEGY, st.none() | st.floats()),
        min_size=20,
        max_size=40,
    )
)
def test_cleaning_is_idempotent_and_all_dropped_rows_are_reported(spark, cases):
    rows, expected_ids = [], []
    for i, (pickup, dropoff, fare) in enumerate(cases):
        timestamps = {YELLOW.pickup: pickup, YELLOW.dropoff: dropoff}
        rows.append(make_trip(VendorID=i, fare_amount=fare, **timestamps))
        has_positive_duration = (
            pickup and dropoff and dropoff.replace(microsecond=0) > pickup
        )
        if has_positive_duration and (fare is None or isnan(fare) or fare <= 500000):
            expected_ids.append((i,))
    raw_df = create_df(spark, rows)
    cleaned_df = clean_trips(raw_df)
    assert collect_sorted_rows(cleaned_df, "VendorID") == expected_ids
    assert sorted(
        expected_ids + collect_sorted_rows(get_dropped_trips(raw_df), "VendorID")
    ) == collect_sorted_rows(raw_df, "VendorID")
    assert_dataframes_equal(clean_trips(cleaned_df), cleaned_df)
