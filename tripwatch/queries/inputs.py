"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``.

``yellow_trips``, ``green_trips``, ``fhvh_trips`` and ``fhv_trips`` are the raw feeds.
``yellow_late_trips`` holds late-arriving yellow trips, ``published_metrics`` is a log of daily
quality metrics, and ``quality_rulesets`` holds ruleset documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import union_all
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.history import METRIC_LOG_SCHEMA, get_metric_points
from tripwatch.operators.trips import common_columns
from tripwatch.session import run_in_parallel
from tripwatch.sources.feeds import FEEDS, Feed
from tripwatch.sources.files import scan_parquet

LATE_DELIVERY = "yellow_late_trips"
METRIC_LOG = "published_metrics"
RULESETS = "quality_rulesets"
TRIP_TABLES = (*(f"{feed.name}_trips" for feed in FEEDS), LATE_DELIVERY)

# Models are trained on data before this date and evaluated on data from this date onward.
TRAINING_END = date(2024, 5, 1)


def input_path(data_dir: str, table: Feed | str) -> str:
    name = f"{table.name}_trips" if isinstance(table, Feed) else table
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: Feed | str) -> DataFrame:
    return scan_parquet(spark, input_path(data_dir, table))


def read_clean(
    spark: SparkSession, data_dir: str, table: Feed | str, day: date | None = None
) -> DataFrame:
    return clean_trips(read_raw(spark, data_dir, table), day)


def read_raw_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> list[DataFrame]:
    return run_in_parallel(spark, lambda feed: read_raw(spark, data_dir, feed), feeds)


def read_clean_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed | str] = FEEDS
) -> list[DataFrame]:
    return run_in_parallel(spark, lambda feed: read_clean(spark, data_dir, feed), feeds)


def apply_to_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an operator to each raw feed and union the results."""
    return union_all(
        run_in_parallel(
            spark, lambda feed: operator(read_raw(spark, data_dir, feed)), feeds
        )
    )


def read_common_trips(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read and clean the given feeds, then union them using the common schema."""
    return apply_to_feeds(
        spark, data_dir, feeds, lambda df: common_columns(clean_trips(df))
    )


def read_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(METRIC_LOG_SCHEMA).parquet(
        input_path(data_dir, METRIC_LOG)
    )


def read_published_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_metric_points(read_metric_log(spark, data_dir))
