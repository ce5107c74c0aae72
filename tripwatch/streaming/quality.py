"""Incrementally update trip statistics. Late-arriving trips update their period with no cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import add_up
from tripwatch.functions.times import seconds_between
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.diagnostics import (
    ZONE_DAY_KEYS,
    ZONE_COUNT_COLUMNS,
    build_daily_scorecard,
    build_zone_indicators,
)
from tripwatch.sources.feeds import FHVH, Feed
from tripwatch.sources.files import replace_partitions
from tripwatch.streaming.landing import Landing
from tripwatch.streaming.periods import MONTHS, PERIOD, PeriodTable, read_periods

_ZONE_SCHEMA = """run_date DATE, pickup_zone INT, row_count BIGINT, complying_fares BIGINT,
    known_vendors BIGINT"""
_DAY_SCHEMA = """run_date DATE, row_count BIGINT, fare_compliance DOUBLE,
    vendor_completeness DOUBLE, pickup_zones BIGINT, passed BOOLEAN"""
_HOUR_SCHEMA = """hour_start TIMESTAMP_NTZ, pickup_zone INT, trips BIGINT, timed_trips BIGINT,
    wait_seconds DOUBLE"""
_HOUR_KEYS = ("hour_start", "pickup_zone")
_HOUR_SUMS = ("trips", "timed_trips", "wait_seconds")


def track_daily_quality(
    spark: SparkSession, landing: Landing, feed: Feed, output_path: str
) -> None:
    """Maintain quality check results and statistics per pickup date for a metered feed.

    Ratios and distinct counts are not additive, but counts per date and zone are. Those are merged
    into ``<output_path>/zones``, and the results in ``<output_path>/days`` are derived from them.
    """
    staging_path = landing.pending("zones")
    zones_table = PeriodTable(
        f"{output_path}/zones", staging_path, _ZONE_SCHEMA, "run_date", MONTHS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scorecard_df = build_daily_scorecard(
            _accumulate_batch(
                zones_table, batch_df, batch_id, ZONE_DAY_KEYS, ZONE_COUNT_COLUMNS
            )
        )
        replace_partitions(
            zones_table.with_period(scorecard_df), f"{output_path}/days", [PERIOD]
        )

    trips_df = clean_trips(landing.rows(spark, feed.schema))
    landing.run(build_zone_indicators(trips_df).writeStream.foreachBatch(process_batch))


def read_daily_quality(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current results of ``track_daily_quality``, one row per date."""
    return read_periods(spark, f"{output_path}/days", _DAY_SCHEMA)


def track_hourly_waits(spark: SparkSession, landing: Landing, output_path: str) -> None:
    """Maintain the high-volume feed's trip counts and wait time per clock hour and pickup zone."""
    hourly_table = PeriodTable(
        output_path, landing.pending("hours"), _HOUR_SCHEMA, "hour_start", MONTHS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _accumulate_batch(hourly_table, batch_df, batch_id, _HOUR_KEYS, _HOUR_SUMS)

    has_valid_wait = "request_datetime <= pickup_datetime"
    wait_seconds = seconds_between("request_datetime", "pickup_datetime")
    midnight = "date(pickup_datetime)::TIMESTAMP_NTZ"
    trips_df = landing.rows(spark, FHVH.schema).filter("pickup_datetime IS NOT NULL")
    trip_metrics_df = trips_df.selectExpr(
        f"{midnight} + hour(pickup_datetime) * INTERVAL 1 HOUR AS hour_start",
        "PULocationID AS pickup_zone",
        "1L AS trips",
        f"IF({has_valid_wait}, 1L, 0L) AS timed_trips",
        f"IF({has_valid_wait}, {wait_seconds}, 0D) AS wait_seconds",
    )
    landing.run(trip_metrics_df.writeStream.foreachBatch(process_batch))


def read_hourly_waits(spark: SparkSession, output_path: str) -> DataFrame:
    """Read ``track_hourly_waits`` results. Wait metrics exclude trips requested after pickup."""
    return read_periods(spark, output_path, _HOUR_SCHEMA).selectExpr(
        *_HOUR_KEYS,
        "trips",
        "timed_trips",
        "try_divide(wait_seconds, timed_trips) AS mean_wait_seconds",
    )


def _accumulate_batch(
    table: PeriodTable,
    batch_df: DataFrame,
    batch_id: int,
    group_keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum a batch by key, reading it only once, and add the sums to the stored totals."""

    def merge_totals(existing_df: DataFrame, batch_totals_df: DataFrame) -> DataFrame:
        return add_up(existing_df.unionByName(batch_totals_df), group_keys, sum_columns)

    return table.merge(
        batch_df.sparkSession,
        batch_id,
        lambda: add_up(batch_df, group_keys, sum_columns),
        merge_totals,
    )
