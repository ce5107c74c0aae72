"""Merge micro-batches into a Parquet table that is partitioned by day or by month."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import derive
from tripwatch.session import materialize
from tripwatch.sources.files import (
    list_names,
    create_empty_df,
    read_folder,
    replace_partitions,
)
from tripwatch.sources.staging import stage_batch

PERIOD = "period"
# SQL templates that convert a date to a partition value, ``yyyymm`` or ``yyyymmdd``.
MONTHS = "year({0}) * 100L + month({0})"
DAYS = "year({0}) * 10000L + month({0}) * 100 + day({0})"


@dataclass(frozen=True)
class PeriodTable:
    """A table at ``path``, partitioned by the ``periods`` SQL template applied to ``date_column``.

    Rewriting a partition from its own rows is not idempotent: a replayed batch could double-count
    rows or read a partially overwritten partition. New partitions are therefore staged in
    ``pending`` first, and a replay only repeats the copy if staging has already completed.
    """

    path: str
    pending: str
    schema: str
    date_column: str
    periods: str
    sort_by: tuple[str, ...] = ()

    def stored_periods(self, spark: SparkSession) -> list[int]:
        """Return the existing partition values, sorted. Partition 0 holds rows with a null date."""
        name_parts = (name.partition("=") for name in list_names(spark, self.path))
        return sorted(int(value) for key, _, value in name_parts if key == PERIOD)

    def read(self, spark: SparkSession, periods: Collection[int]) -> DataFrame:
        """Read the given periods without listing files in other partitions."""
        existing_periods = set(periods).intersection(self.stored_periods(spark))
        if not existing_periods:
            return create_empty_df(spark, self.schema)
        partition_paths = (
            f"{self.path}/{PERIOD}={period}" for period in existing_periods
        )
        return spark.read.schema(self.schema).parquet(*partition_paths)

    def merge(
        self,
        spark: SparkSession,
        batch_id: int,
        changes: Callable[[], DataFrame],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the affected partitions with ``combine(existing_df, changes())``.

        The changes are computed and applied once per batch. Returns those partitions' merged rows.
        """

        def build_merged_df() -> DataFrame:
            changes_df = materialize(changes())
            affected_periods = (
                self.with_period(changes_df).select(PERIOD).distinct().collect()
            )
            return combine(
                self.read(spark, [period for (period,) in affected_periods]), changes_df
            )

        staged_df = read_folder(
            spark,
            stage_batch(spark, self.pending, batch_id, build_merged_df),
            self.schema,
        )
        with_period_df = self.with_period(staged_df)
        # The rows are aggregates, so directory count dominates write cost. Spread it over all cores.
        repartitioned_df = with_period_df.repartition(
            spark.sparkContext.defaultParallelism, PERIOD
        )
        replace_partitions(
            repartitioned_df.sortWithinPartitions(PERIOD, *self.sort_by),
            self.path,
            [PERIOD],
        )
        return staged_df

    def with_period(self, df: DataFrame) -> DataFrame:
        return derive(
            df, **{PERIOD: f"coalesce({self.periods.format(self.date_column)}, 0)"}
        )


def read_periods(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows of a period-partitioned table, dropping the partition column."""
    return read_folder(spark, path, schema).drop(PERIOD)
