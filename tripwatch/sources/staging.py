"""Crash-recoverable writes to partitioned directories.

Plain Parquet has no transactions, so each change is fully written to a staging directory before it
is committed. A later run can finish any change that was fully staged but not committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tripwatch.sources.feeds import DATE_KEYS
from tripwatch.sources.files import (
    day_folder,
    list_names,
    resolve_hadoop_path,
    path_exists,
    replace_partitions,
    list_stored_days,
)

# The leading underscore hides this directory from partition discovery.
_REWRITES_DIR = "_rewrites"


def rewrite_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = DATE_KEYS,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite partitions with rows derived from those same partitions, via a staging copy.

    ``repartition_fn`` controls how rows are distributed across output files. Call
    ``finish_rewrites`` before reading the existing rows.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/{_REWRITES_DIR}/{uuid.uuid4().hex}"
    _writer_with_success_marker(df).parquet(staging_dir)
    staged = spark.read.schema(df.schema).parquet(staging_dir)
    _swap_partitions(
        repartition_fn(staged) if repartition_fn else staged.hint("rebalance", *keys),
        staging_dir,
        path,
        keys,
    )
    for temp_path in (staging_dir, f"{staging_dir}.done"):
        fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def finish_rewrites(
    spark: SparkSession, path: str, keys: Sequence[str] = DATE_KEYS
) -> bool:
    """Complete rewrites that were staged but not committed, and return whether there were any."""
    names = list_names(spark, f"{path}/{_REWRITES_DIR}")
    recovered = False
    for name in names:
        staging_dir = f"{path}/{_REWRITES_DIR}/{name}"
        if f"{name}.done" not in names and path_exists(
            spark, f"{staging_dir}/_SUCCESS"
        ):
            _swap_partitions(
                spark.read.parquet(staging_dir).hint("rebalance", *keys),
                staging_dir,
                path,
                keys,
            )
            recovered = True
    return recovered


def stage_batch(
    spark: SparkSession,
    staging_dir: str,
    batch_id: int,
    build_df: Callable[[], DataFrame],
    keys: Sequence[str] = (),
) -> str:
    """Stage a micro-batch and return its path.

    ``build_df`` is not called if a replay finds the batch already staged. ``staging_dir`` holds
    one batch at a time.
    """
    batch_dir = f"{staging_dir}/batch={batch_id}"
    if not (
        path_exists(spark, batch_dir) and path_exists(spark, f"{staging_dir}/_SUCCESS")
    ):
        writer = _writer_with_success_marker(
            build_df().selectExpr("*", f"{batch_id} AS batch")
        ).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            "batch", *keys
        ).save(staging_dir)
    return batch_dir


def append_batch(
    spark: SparkSession,
    staging_dir: str,
    batch_id: int,
    build_df: Callable[[], DataFrame],
    path: str,
) -> list[int]:
    """Append a micro-batch to the partitions at ``path`` exactly once, and return its day numbers.

    Staged files are moved rather than copied, so a replay only handles the remaining ones.
    """
    batch_dir = stage_batch(spark, staging_dir, batch_id, build_df, DATE_KEYS)
    (fs, source), (_, target) = resolve_hadoop_path(
        spark, batch_dir
    ), resolve_hadoop_path(spark, path)
    days = list_stored_days(spark, batch_dir)
    for partition in map(day_folder, days):
        fs.mkdirs(target.suffix(f"/{partition}"))
        for status in fs.listStatus(source.suffix(f"/{partition}")):
            source_file = status.getPath()
            target_file = target.suffix(
                f"/{partition}/batch-{batch_id}-{source_file.getName()}"
            )
            if not (fs.exists(target_file) or fs.rename(source_file, target_file)):
                raise OSError(f"could not move {source_file} to {target_file}")
    return days


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    writer = df.write.format("parquet")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _swap_partitions(
    staged: DataFrame, staging_dir: str, path: str, keys: Sequence[str]
) -> None:
    replace_partitions(staged, path, keys)
    fs, done_marker = resolve_hadoop_path(staged.sparkSession, f"{staging_dir}.done")
    fs.createNewFile(done_marker)
