"""External catalog tables of trips, partitioned by year, month and day.

Locations are always registered as absolute URIs, since the catalog would resolve a relative path
against its own directory instead of the working directory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwatch.functions.casts import conform_to_schema
from tripwatch.functions.frames import find_field, find_new_fields
from tripwatch.functions.literals import quoted, text_literal
from tripwatch.session import broadcast_if_small, materialize, materialize_table
from tripwatch.sources.feeds import DATE_KEYS, DATE_KEYS_SCHEMA, FEEDS, Feed
from tripwatch.sources.files import (
    absolute_path,
    cluster_by_day,
    to_day_number,
    split_day_number,
    collect_day_numbers,
    list_names,
    make_folder,
    filter_by_days,
    path_exists,
    replace_partitions,
)
from tripwatch.sources.staging import finish_rewrites, rewrite_partitions
from tripwatch.sources.warehouse import Warehouse


class WrongTableError(ValueError):
    """Raised when the target table does not belong to the given feed."""

    def __init__(self, feed: Feed, table: str):
        super().__init__(f"table {table} is not a table of {feed.name} trips")
        self.feed = feed


def create_database(spark: SparkSession, warehouse: Warehouse) -> None:
    location = text_literal(absolute_path(spark, warehouse.path("tables")))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(warehouse.database)} LOCATION {location}"
    )


def register_table(
    spark: SparkSession, warehouse: Warehouse, feed: Feed, name: str | None = None
) -> str:
    """Create a feed's table if it does not exist, and return its qualified name.

    If the location already contains data, its partitions and extra columns are added to the table.
    """
    name = name or feed.table_name
    table = warehouse.table(name)
    if spark.catalog.tableExists(table):
        return table
    location = absolute_path(spark, warehouse.table_path(name))
    existing_df = _read_existing_rows(spark, location, all_columns=True)
    make_folder(spark, location)
    create_database(spark, warehouse)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({feed.schema}, {DATE_KEYS_SCHEMA})
        USING parquet PARTITIONED BY ({", ".join(DATE_KEYS)}) LOCATION {text_literal(location)}"""
    )
    if existing_df is not None:
        evolve_schema(existing_df, table)
        sync_partitions(spark, table)
    return table


def register_tables(spark: SparkSession, warehouse: Warehouse) -> dict[Feed, str]:
    """Create the database and every feed's table, leaving existing tables unchanged."""
    return {feed: register_table(spark, warehouse, feed) for feed in FEEDS}


def validate_target_table(
    spark: SparkSession, warehouse: Warehouse, feed: Feed, name: str
) -> None:
    """Raise if the table is named after another feed or its schema does not identify ``feed``."""
    if any(other != feed and other.table_name == name.lower() for other in FEEDS):
        raise WrongTableError(feed, name)
    if spark.catalog.tableExists(warehouse.table(name)):
        existing_df = spark.table(warehouse.table(name))
    else:
        existing_df = _read_existing_rows(spark, warehouse.table_path(name))
    if existing_df is not None:
        # Match marker columns case-insensitively, because some catalogs lowercase column names.
        matching_feeds = (
            other for other in FEEDS if find_field(existing_df.schema, other.marker)
        )
        if next(matching_feeds, None) != feed:
            raise WrongTableError(feed, name)


def evolve_schema(
    df: DataFrame, table: str, spark: SparkSession | None = None
) -> DataFrame:
    """Add the new columns of ``df`` to a table, and return ``df`` conformed to the table's schema.

    This only changes metadata: existing partitions read the new columns as null, and no column is
    dropped or retyped. A micro-batch has its own session, so pass the job's session as ``spark``.
    """
    spark = spark or df.sparkSession
    schema = spark.table(table).schema
    new_fields = find_new_fields(df.schema, schema)
    if new_fields:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})"
        )
        schema = spark.table(table).schema
    return conform_to_schema(df, schema)


def write_partitioned(
    trips: DataFrame, table: str, day: date | None = None, clustered: bool = False
) -> None:
    """Idempotently load cleaned trips into a table, evolving its schema if needed.

    With ``day``, that partition is overwritten with that day's trips, even if there are none.
    Otherwise, existing rows are kept and only the missing ones are appended, counting duplicates
    as ``EXCEPT ALL`` does. A load that fails on a bad value leaves existing rows in place. Trips
    already ``clustered`` by day skip the shuffle when loaded into an empty table or a single day.
    """
    spark = trips.sparkSession
    location = get_writable_location(spark, table)
    df = evolve_schema(
        trips if day is None else trips.filter(_day_filter_sql(day)), table
    )
    clustered_df = df if clustered else cluster_by_day(df)
    if day is None and list_names(spark, location):
        _add_missing_rows(df, table, location)
    elif day is None:
        _append(clustered_df, location)
        sync_partitions(spark, table)
    elif df.isEmpty():
        _clear_partition(spark, table, to_day_number(day))
    else:
        replace_partitions(clustered_df, location)
        add_partitions(spark, table, [to_day_number(day)])


def append_trips(trips: DataFrame, table: str) -> None:
    """Append all rows to a table without deduplicating. Not idempotent: a rerun adds duplicates."""
    spark = trips.sparkSession
    _append(
        cluster_by_day(evolve_schema(trips, table)), get_writable_location(spark, table)
    )
    add_partitions(spark, table, collect_day_numbers(trips))


def replace_days(trips: DataFrame, table: str) -> None:
    """Overwrite every day partition present in ``trips``. Idempotent."""
    spark = trips.sparkSession
    replace_partitions(
        cluster_by_day(evolve_schema(trips, table)), get_writable_location(spark, table)
    )
    add_partitions(spark, table, collect_day_numbers(trips))


def rewrite_days(
    df: DataFrame,
    table: str,
    days: Collection[int],
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite the partitions for ``days`` with rows derived from those same partitions.

    If the rewrite is interrupted, the next write completes it.
    """
    spark = df.sparkSession
    rewrite_partitions(df, get_table_location(spark, table), DATE_KEYS, repartition_fn)
    add_partitions(spark, table, days)


def find_candidate_matches(
    stored: DataFrame, incoming: DataFrame, days: Collection[int]
) -> DataFrame:
    """Return the stored rows whose hash matches an incoming row. Hash collisions are possible.

    ``days`` must cover ``incoming``. Only those partitions are scanned, and they are not shuffled
    unless the incoming hashes are too many to broadcast.
    """
    row_hash = F.xxhash64(*map(quoted, incoming.columns))
    hashes_df = broadcast_if_small(
        materialize_table(incoming.select(row_hash.alias("_digest")))
    )
    return filter_by_days(stored, days).join(
        hashes_df, row_hash == F.col("_digest"), "left_semi"
    )


def add_partitions(spark: SparkSession, table: str, days: Collection[int]) -> None:
    """Register the given day partitions in the catalog, without listing any other partitions."""
    if days:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition_spec_sql, days))}"
        )
    spark.catalog.refreshTable(table)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Discover and register partitions that were written directly to the table's location."""
    spark.catalog.recoverPartitions(table)


def scan_table(spark: SparkSession, table: str, day: date | None = None) -> DataFrame:
    """Read a table, pruning to a single partition if ``day`` is given."""
    trips = spark.table(table)
    return trips if day is None else trips.filter(_day_filter_sql(day))


def save_table(
    df: DataFrame, warehouse: Warehouse, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire derived table, and return its rows in the column order of ``df``."""
    create_database(df.sparkSession, warehouse)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.saveAsTable(
        warehouse.table(name),
        format="parquet",
        mode="overwrite",
        partitionBy=list(partition_by),
        path=absolute_path(df.sparkSession, warehouse.table_path(name)),
        partitionOverwriteMode="static",
    )
    return df.sparkSession.table(warehouse.table(name)).select(*df.columns)


def save_by_feed(
    df: DataFrame, warehouse: Warehouse, name: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Overwrite the partitions for ``feeds`` in a summary table, and return the whole table.

    The table is partitioned by ``dataset``. A listed feed with no rows in ``df`` has its partition
    emptied. Other feeds' files are not touched.
    """
    spark = df.sparkSession
    table = warehouse.table(name)
    location = absolute_path(spark, warehouse.table_path(name))
    stale = {f"dataset={feed.name}" for feed in feeds}.intersection(
        list_names(spark, location)
    )
    if stale:
        df = materialize(df)
        stale -= {
            f"dataset={row.dataset}"
            for row in df.select("dataset").distinct().collect()
        }
    replace_partitions(df.hint("rebalance", "dataset"), location, ["dataset"])
    for partition in stale:
        df.drop("dataset").limit(0).write.mode("overwrite").parquet(
            f"{location}/{partition}"
        )
    create_database(spark, warehouse)
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} ({df.schema.toNullable().toDDL()})
        USING parquet PARTITIONED BY (dataset) LOCATION {text_literal(location)}""")
    sync_partitions(spark, table)
    return spark.table(table).select(*df.columns)


def get_writable_location(spark: SparkSession, table: str) -> str:
    """Complete any interrupted rewrite of the table, then return its location."""
    location = get_table_location(spark, table)
    if finish_rewrites(spark, location):
        sync_partitions(spark, table)
    return location


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's location. Raise unless it is Parquet, partitioned by year, month and day."""
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    file_format = f"{details.get('provider')} {details.get('serde_library')}".lower()
    if "parquet" not in file_format or details.get("partition_columns") != list(
        DATE_KEYS
    ):
        raise ValueError(
            f"{table} is not a Parquet table partitioned by year, month and day"
        )
    return details["location"]


def _append(df: DataFrame, location: str) -> None:
    df.write.mode("append").partitionBy(*DATE_KEYS).parquet(location)


def _add_missing_rows(df: DataFrame, table: str, location: str) -> None:
    """Append all rows for new days, and only the missing rows for days already in the table."""
    spark = df.sparkSession
    days = collect_day_numbers(df)
    # Registering partitions first also makes files from an interrupted load visible.
    add_partitions(spark, table, days)
    stored = scan_table(spark, table)
    existing_days = collect_day_numbers(filter_by_days(stored, days))
    missing = filter_by_days(df, set(days) - set(existing_days))
    if existing_days:
        overlap = filter_by_days(df, existing_days)
        missing = missing.union(
            overlap.exceptAll(find_candidate_matches(stored, overlap, existing_days))
        )
    _append(cluster_by_day(missing), location)
    spark.catalog.refreshTable(table)


def _read_existing_rows(
    spark: SparkSession, location: str, all_columns: bool = False
) -> DataFrame | None:
    """Read the data at ``location``, or return None if there is none.

    ``all_columns`` enables schema merging, which reads every file's footer.
    """
    if not path_exists(spark, location):
        return None
    try:
        return spark.read.option("mergeSchema", all_columns).parquet(location)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _clear_partition(spark: SparkSession, table: str, day: int) -> None:
    nulls = ", ".join(
        "NULL" for name in spark.table(table).columns if name not in DATE_KEYS
    )
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} {_partition_spec_sql(day)} SELECT {nulls} WHERE false"
    )
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition_spec_sql(day)}")


def _partition_spec_sql(day: int) -> str:
    values = ("NULL" if part is None else part for part in split_day_number(day))
    return f"PARTITION ({', '.join(f'{key} = {value}' for key, value in zip(DATE_KEYS, values))})"


def _day_filter_sql(day: date) -> str:
    return f"year = {day.year} AND month = {day.month} AND day = {day.day}"
