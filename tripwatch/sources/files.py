"""Path-based helpers for Parquet files and directories."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwatch.functions.casts import conform_to_schema
from tripwatch.functions.frames import named_exprs
from tripwatch.sources.feeds import DATE_KEYS, detect_dataset
from tripwatch.sources.warehouse import Warehouse

# A trip's date as yyyymmdd, derived from the partition keys so that filters on it prune partitions.
DAY_NUMBER = "coalesce(year * 10000L + month * 100 + day, 0)"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory with the schema that it was written with."""
    return spark.read.parquet(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return a URI's Hadoop FileSystem and Path via the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark uses when reading or writing ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's direct children. A missing directory counts as empty."""
    return [status.getPath().getName() for status in _glob_status(spark, path, "*")]


def get_last_modified(spark: SparkSession, path: str) -> int | None:
    """Return the latest modification time of a directory's Parquet files, in epoch milliseconds."""
    mtimes = (
        status.getModificationTime()
        for status in _glob_status(spark, path, "*.parquet")
    )
    return max(mtimes, default=None)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return conform_to_schema(
        spark.range(1).filter("false").select(), StructType.fromDDL(schema)
    )


def read_folder(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read an output directory, or return an empty DataFrame if it does not exist yet."""
    if not path_exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(path)


def write_snapshot(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the feed's unpartitioned snapshot, keeping the schema even if empty."""
    return _overwrite_folder(trips, warehouse.snapshot_path(detect_dataset(trips)))


def write_quarantine(df: DataFrame, warehouse: Warehouse, delivery: str) -> DataFrame:
    """Overwrite and return the quarantined rows for one delivery of a feed."""
    return _overwrite_folder(
        df, warehouse.quarantine_path(detect_dataset(df), delivery)
    )


def cluster_by_day(trips: DataFrame) -> DataFrame:
    """Rebalance rows by day before a write to avoid small files.

    Unlike ``repartition``, rebalancing splits a skewed day across as many tasks as it needs.
    """
    return trips.hint("rebalance", *DATE_KEYS)


def replace_partitions(
    df: DataFrame, path: str, keys: Sequence[str] = DATE_KEYS
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    The new files are committed only after every task has succeeded.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def to_day_number(day: date) -> int:
    """Convert a date to a ``yyyymmdd`` integer."""
    return day.year * 10000 + day.month * 100 + day.day


def split_day_number(number: int) -> tuple[int, int, int] | tuple[None, None, None]:
    """Split a ``yyyymmdd`` integer into year, month and day. All three are None for 0."""
    return (
        (number // 10000, number // 100 % 100, number % 100)
        if number
        else (None, None, None)
    )


def day_folder(number: int) -> str:
    values = (
        _NULL_PARTITION if part is None else part for part in split_day_number(number)
    )
    return "/".join(f"{key}={value}" for key, value in zip(DATE_KEYS, values))


def list_stored_days(spark: SparkSession, path: str) -> list[int]:
    """List the day numbers that have a partition directory under ``path``."""
    days = []
    for status in _glob_status(spark, path, "/".join(f"{key}=*" for key in DATE_KEYS)):
        segments = (
            status.getPath().toString().replace(_NULL_PARTITION, "0").split("/")[-3:]
        )
        year, month, day = (int(segment.partition("=")[2]) for segment in segments)
        days.append(year * 10000 + month * 100 + day)
    return days


def get_file_stats_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Return each day partition's file count, total bytes and last modified time (epoch ms)."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    partition_pattern = "/".join(f"{key}=([^/]*)" for key in DATE_KEYS)
    partition_exprs = {
        key: f"try_cast(regexp_extract(path, '{partition_pattern}/[^/]*$', {group_index}) AS INT)"
        for group_index, key in enumerate(DATE_KEYS, start=1)
    }
    last_modified = "max(unix_millis(modificationTime))"
    agg_exprs = named_exprs(
        files="count(*)", bytes="sum(length)", written_at=last_modified
    )
    return files_df.groupBy(*named_exprs(**partition_exprs)).agg(*agg_exprs)


def collect_day_numbers(trips: DataFrame) -> list[int]:
    """Collect the distinct day numbers in ``trips``, using 0 for rows with a null date."""
    return [row[0] for row in trips.selectExpr(DAY_NUMBER).distinct().collect()]


def filter_by_days(trips: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter trips to the given day numbers, with partition pruning on a partitioned source."""
    days_sql = ", ".join(map(str, sorted(days)))
    return trips.filter(f"{DAY_NUMBER} IN ({days_sql})" if days else "false")


def filter_by_day_range(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Filter trips from ``start`` to ``end`` inclusive, pruning like ``filter_by_days``."""
    return trips.filter(
        f"{DAY_NUMBER} BETWEEN {to_day_number(start)} AND {to_day_number(end)}"
    )


def _glob_status(spark: SparkSession, path: str, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal_path(path)}/{pattern}")
    return list(fs.globStatus(hadoop_path) or ())


def _overwrite_folder(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
