"""Queries that write, maintain and read files, snapshots and catalog tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import join_null_safe, named_exprs, union_all
from tripwatch.plans.compaction import compact_table
from tripwatch.plans.daily import DEFAULT_DAY
from tripwatch.plans.loads import load_feeds, load_trips
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import TRIPS_CTE
from tripwatch.session import materialize
from tripwatch.sources import catalog
from tripwatch.sources.feeds import DATE_KEYS, FEEDS, FHV, FHVH, GREEN, YELLOW
from tripwatch.sources.files import (
    cluster_by_day,
    get_file_stats_by_day,
    replace_partitions,
    write_snapshot,
)
from tripwatch.sources.warehouse import Warehouse


def raw_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yellow feed with its source schema."""
    return inputs.read_raw(spark, data_dir, YELLOW)


RAW_YELLOW_SQL = "SELECT * FROM yellow_trips"


def replaced_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of one day of green trips, then overwrite it with the full feed."""
    warehouse = Warehouse.scratch(spark)
    write_snapshot(inputs.read_clean(spark, data_dir, GREEN, DEFAULT_DAY), warehouse)
    return write_snapshot(inputs.read_clean(spark, data_dir, GREEN), warehouse)


REPLACED_SNAPSHOT_SQL = f"{TRIPS_CTE} SELECT * FROM green"


def partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all green trips partitioned by day, then reload one day; the reload is idempotent."""
    warehouse = Warehouse.scratch(spark)
    trips = inputs.read_clean(spark, data_dir, GREEN)
    load_trips(trips, warehouse)
    return load_trips(trips, warehouse, DEFAULT_DAY)


PARTITIONED_TABLE_SQL = f"{TRIPS_CTE} SELECT * FROM green"


def aligned_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the yellow table's schema for the clean late delivery and return the aligned rows."""
    table = catalog.register_table(spark, Warehouse.scratch(spark), YELLOW)
    return catalog.evolve_schema(
        inputs.read_clean(spark, data_dir, inputs.LATE_DELIVERY), table
    )


ALIGNED_DELIVERY_SQL = f"{TRIPS_CTE} SELECT * FROM late"


def register_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, load and re-register the four tables; return column, row and partition counts."""
    warehouse = Warehouse.scratch(spark)
    tables = catalog.register_tables(spark, warehouse)
    declared_col_counts = {
        feed: len(spark.table(table).columns) for feed, table in tables.items()
    }
    load_feeds(inputs.read_clean_feeds(spark, data_dir), warehouse)
    catalog.register_tables(spark, warehouse)
    summaries = []
    for feed in FEEDS:
        trips = catalog.scan_table(spark, tables[feed])
        agg_exprs = named_exprs(
            table_name=f"'{feed.table_name}'",
            declared_columns=str(declared_col_counts[feed]),
            loaded_columns=str(len(trips.columns)),
            row_count="coalesce(sum(count), 0)",
            partition_count="count(*)",
        )
        summaries.append(trips.groupBy(*DATE_KEYS).count().agg(*agg_exprs))
    return union_all(summaries)


REGISTER_FEED_TABLES_SQL = f"""{TRIPS_CTE}
SELECT layouts.dataset || '_tripdata' AS table_name, declared_columns, loaded_columns,
    count(trips.dataset) AS row_count,
    count(DISTINCT [pickup_date]) FILTER (trips.dataset IS NOT NULL) AS partition_count
FROM (VALUES ('yellow', 22, 23), ('green', 23, 24), ('fhvh', 27, 27), ('fhv', 10, 10))
    layouts (dataset, declared_columns, loaded_columns)
LEFT JOIN trips ON trips.dataset = layouts.dataset
GROUP BY ALL"""


def reload_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yellow trips, overwrite three partitions, and return row count and fare total by day."""
    warehouse = Warehouse.scratch(spark)
    initial_df, late_df = inputs.read_clean_feeds(
        spark, data_dir, (YELLOW, inputs.LATE_DELIVERY)
    )
    table_df = load_trips(initial_df, warehouse)
    for day_offset, source_df in enumerate((late_df, initial_df, late_df)):
        table_df = load_trips(
            source_df, warehouse, DEFAULT_DAY + timedelta(days=day_offset)
        )
    agg_exprs = named_exprs(row_count="count(*)", fare_total="sum(fare_amount)")
    return table_df.groupBy(*DATE_KEYS).agg(*agg_exprs)


RELOAD_DAY_PARTITION_SQL = f"""{TRIPS_CTE}
SELECT year, month, day, count(*) AS row_count, sum(fare_amount) AS fare_total
FROM (
    SELECT * FROM yellow WHERE tpep_pickup_datetime::DATE NOT IN ('2024-05-01', '2024-05-03')
    UNION ALL BY NAME
    SELECT * FROM late WHERE tpep_pickup_datetime::DATE IN ('2024-05-01', '2024-05-03'))
GROUP BY ALL"""


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partitions directly to storage before and after table creation, then recover them."""
    warehouse = Warehouse.scratch(spark)
    trips = inputs.read_clean(spark, data_dir, FHV)
    table_path = warehouse.table_path(FHV.table_name)
    before_cutoff = f"({FHV.pickup} < TIMESTAMP_NTZ '{DEFAULT_DAY}')"
    replace_partitions(cluster_by_day(trips.filter(before_cutoff)), table_path)
    table = catalog.register_table(spark, warehouse, FHV)
    replace_partitions(
        cluster_by_day(trips.filter(f"{before_cutoff} IS NOT TRUE")), table_path
    )
    catalog.sync_partitions(spark, table)
    agg_exprs = named_exprs(
        row_count="count(*)", pickup_zones="count(DISTINCT PUlocationID)"
    )
    return catalog.scan_table(spark, table).groupBy(*DATE_KEYS).agg(*agg_exprs)


RECOVER_PARTITIONS_SQL = f"""{TRIPS_CTE}
SELECT year, month, day, count(*) AS row_count, count(DISTINCT PUlocationID) AS pickup_zones
FROM fhv GROUP BY ALL"""


def compact_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the FHVH feed in six-hour batches, compact the table, and count files per day."""
    trips = inputs.read_clean(spark, data_dir, FHVH)
    table = catalog.register_table(spark, Warehouse.scratch(spark), FHVH)
    location = catalog.get_table_location(spark, table)
    batch_expr = f"coalesce(hour({FHVH.pickup}) DIV 6, 3)"
    for batch_id in range(4):
        catalog.append_trips(trips.filter(f"{batch_expr} = {batch_id}"), table)
    stats_before = materialize(get_file_stats_by_day(spark, location))
    compact_table(spark, table)

    report = trips.groupBy(*DATE_KEYS).agg(
        *named_exprs(appends=f"int(count(DISTINCT {batch_expr}))")
    )
    for stats_df in (
        catalog.scan_table(spark, table)
        .groupBy(*DATE_KEYS)
        .agg(*named_exprs(row_count="count(*)")),
        stats_before.selectExpr(
            *DATE_KEYS, "files AS files_before", "bytes AS bytes_before"
        ),
        get_file_stats_by_day(spark, location).selectExpr(
            *DATE_KEYS, "files AS files_after"
        ),
    ):
        report = join_null_safe(report, stats_df, DATE_KEYS, "left")
    return report


def query_table_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the FHVH feed and read the default day's partition by table name."""
    warehouse = Warehouse.scratch(spark)
    load_trips(inputs.read_clean(spark, data_dir, FHVH), warehouse)
    return catalog.scan_table(spark, warehouse.table(FHVH.table_name), DEFAULT_DAY)


QUERY_TABLE_DAY_SQL = (
    f"{TRIPS_CTE} SELECT * FROM fhvh WHERE pickup_datetime::DATE = '2024-05-01'"
)


def unified_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all four clean feeds in the common schema, partitioned by dataset and pickup date."""
    trips = inputs.read_common_trips(spark, data_dir)
    partition_cols = ("dataset", "pickup_date")
    return catalog.save_table(
        trips, Warehouse.scratch(spark), "all_trips", partition_by=partition_cols
    )


UNIFIED_TRIPS_TABLE_SQL = f"{TRIPS_CTE} SELECT * FROM trips"
