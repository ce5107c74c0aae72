"""Append newly arrived trips to partitions by year, month and day, exactly once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwatch.functions.frames import join_null_safe, union_all
from tripwatch.operators.checks import DEFAULT_CHECKS, Ruleset
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.evaluation import evaluate_by_day
from tripwatch.session import run_in_parallel, materialize_table
from tripwatch.sources import catalog
from tripwatch.sources.feeds import DATE_KEYS, Feed, UnknownFeedError, detect_dataset
from tripwatch.sources.files import (
    cluster_by_day,
    collect_day_numbers,
    literal_path,
    filter_by_days,
    read_folder,
    replace_partitions,
    scan_parquet,
)
from tripwatch.sources.footers import group_by_schema
from tripwatch.sources.results import DEFAULT_CONTEXT, publish_results
from tripwatch.sources.staging import append_batch
from tripwatch.sources.warehouse import Warehouse
from tripwatch.streaming.landing import Landing

_UNRECOGNISED = "unrecognised_files"


def ingest_incremental(
    spark: SparkSession, landing: Landing, feed: Feed, output: str
) -> None:
    """Clean one feed's unprocessed files and append the trips to a Parquet directory.

    The file sink logs committed files in the output directory, so readers never see rows from a
    partially written batch.
    """
    trips = cluster_by_day(clean_trips(landing.rows(spark, feed.schema)))
    landing.run(
        trips.writeStream.format("parquet")
        .partitionBy(*DATE_KEYS)
        .option("path", output)
    )


def read_ingested(spark: SparkSession, output: str, feed: Feed) -> DataFrame:
    """Read the trips that ``ingest_incremental`` wrote to ``output``."""
    return read_folder(spark, output, feed.clean_schema)


def ingest_distinct(
    spark: SparkSession, landing: Landing, feed: Feed, warehouse: Warehouse
) -> None:
    """Clean, deduplicate and load one feed's new files into its table.

    Duplicates are dropped however late they arrive. They share the original's pickup date, so each
    batch is only compared with existing rows in the same day partitions.
    """
    table = catalog.register_table(spark, warehouse, feed)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        def deduplicate() -> DataFrame:
            df = materialize_table(
                catalog.evolve_schema(batch_df, table, spark).distinct()
            )
            candidates = catalog.find_candidate_matches(
                catalog.scan_table(spark, table), df, collect_day_numbers(df)
            )
            return join_null_safe(df, candidates, df.columns, "left_anti")

        _append(spark, table, landing.pending(feed.name), batch_id, deduplicate)

    trips = clean_trips(landing.rows(spark, feed.schema))
    landing.run(trips.writeStream.foreachBatch(append_new_rows))


def ingest_mixed(
    spark: SparkSession,
    landing: Landing,
    warehouse: Warehouse,
    after_load: Callable[[list[DataFrame]], None] | None = None,
) -> None:
    """Clean files of any feed from one directory, and route each to its feed's table.

    A file's schema determines its feed, so the stream carries paths and only Parquet footers are
    read for routing. New columns are added to the tables. Files that match no feed do not block
    the job and are listed by ``read_unrecognised``. An unreadable file does fail the job, because
    the error may be transient.

    ``after_load`` receives one DataFrame per feed in the batch, containing all stored trips for
    the affected days. If it fails, it is retried when the job restarts.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        dfs_by_feed, unrecognised_paths = _group_files_by_feed(spark, batch_df)

        def load_feed(feed: Feed) -> DataFrame:
            table = catalog.register_table(spark, warehouse, feed)

            def build_trips() -> DataFrame:
                cleaned_dfs = (
                    catalog.evolve_schema(clean_trips(df), table)
                    for df in dfs_by_feed[feed]
                )
                return union_all(cleaned_dfs, allow_missing=True)

            days = _append(
                spark, table, landing.pending(feed.name), batch_id, build_trips
            )
            return filter_by_days(catalog.scan_table(spark, table), days)

        if unrecognised_paths:
            unrecognised_df = batch_df.filter(
                F.col("path").isin(unrecognised_paths)
            ).withColumn("batch", F.lit(batch_id))
            replace_partitions(
                unrecognised_df, warehouse.path(_UNRECOGNISED), ["batch"]
            )
        affected_dfs = run_in_parallel(spark, load_feed, dfs_by_feed)
        if after_load and affected_dfs:
            after_load(affected_dfs)

    landing.run(landing.paths(spark).writeStream.foreachBatch(route_batch))


def run_incremental_job(
    spark: SparkSession,
    landing: Landing,
    warehouse: Warehouse,
    checks: Ruleset = DEFAULT_CHECKS,
    context: str = DEFAULT_CONTEXT,
) -> None:
    """Ingest new files with ``ingest_mixed`` and publish quality results for each affected day.

    Checks are evaluated on all stored trips for a day, including those from earlier batches. Rows
    with a null pickup time are evaluated as a run with no date.
    """

    def evaluate_and_publish(affected_dfs: list[DataFrame]) -> None:
        publish_results(
            evaluate_by_day(affected_dfs, checks), warehouse.results_path, context
        )

    ingest_mixed(spark, landing, warehouse, after_load=evaluate_and_publish)


def read_unrecognised(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the ``path`` of every file that ``ingest_mixed`` could not assign to a feed."""
    return read_folder(spark, warehouse.path(_UNRECOGNISED), "path STRING").select(
        "path"
    )


def _append(
    spark: SparkSession,
    table: str,
    pending: str,
    batch_id: int,
    trips: Callable[[], DataFrame],
) -> list[int]:
    location = catalog.get_writable_location(spark, table)
    days = append_batch(
        spark, pending, batch_id, lambda: cluster_by_day(trips()), location
    )
    catalog.add_partitions(spark, table, days)
    return days


def _group_files_by_feed(
    spark: SparkSession, files: DataFrame
) -> tuple[dict[Feed, list[DataFrame]], list[str]]:
    """Return a batch's raw DataFrames (one per schema) by feed, and the unrecognised paths."""

    def read_files(paths: list[str]) -> DataFrame:
        schema = scan_parquet(spark, literal_path(paths[0])).schema
        return spark.read.schema(schema).parquet(*map(literal_path, paths))

    path_groups = group_by_schema(files)
    dfs_by_feed = defaultdict(list)
    unrecognised_paths = []
    for paths, raw_df in zip(
        path_groups, run_in_parallel(spark, read_files, path_groups)
    ):
        try:
            dfs_by_feed[detect_dataset(raw_df)].append(raw_df)
        except UnknownFeedError:
            unrecognised_paths += paths
    return dfs_by_feed, unrecognised_paths
