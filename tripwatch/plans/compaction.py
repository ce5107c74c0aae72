"""Compact the small files that appends create in a table's day partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwatch.sources.catalog import rewrite_days, scan_table, get_writable_location
from tripwatch.sources.files import DAY_NUMBER, get_file_stats_by_day, filter_by_days

TARGET_BYTES = 128 << 20


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES
) -> list[int]:
    """Compact day partitions whose average file size is below half of ``target_bytes``.

    Returns the day numbers of the rewritten partitions. Rows are unchanged and rerunning is a
    no-op. An interrupted compaction is completed by the next one or by any other table write.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    file_stats = get_file_stats_by_day(spark, get_writable_location(spark, table))
    file_stats = file_stats.filter(f"files > ceil(2 * bytes / {target_bytes})")
    target_files_by_day = dict(
        file_stats.selectExpr(DAY_NUMBER, f"ceil(bytes / {target_bytes})").collect()
    )
    if not target_files_by_day:
        return []

    def repartition_by_output_file(trips: DataFrame) -> DataFrame:
        # The layout has only one row per calendar day, so it is safe to broadcast.
        rows = zip(
            target_files_by_day,
            target_files_by_day.values(),
            accumulate(target_files_by_day.values(), initial=0),
        )
        layout = F.broadcast(
            spark.createDataFrame(rows, "_day LONG, _files INT, _first INT")
        )
        partition_id = F.expr("int(_first + pmod(_lot, _files))")
        return (
            trips.selectExpr(
                "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS _lot"
            )
            .join(layout, F.expr(f"{DAY_NUMBER} = _day"))
            .repartitionById(sum(target_files_by_day.values()), partition_id)
            .drop("_lot", *layout.columns)
        )

    rewrite_days(
        filter_by_days(scan_table(spark, table), target_files_by_day),
        table,
        target_files_by_day,
        repartition_by_output_file,
    )
    return sorted(target_files_by_day)
