"""Storage for data quality results, partitioned by context, dataset and year.

A run has too few rows to justify its own partition, so publishing it rewrites its year partition,
a single small file. Writes to the same dataset and context must therefore not run concurrently.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwatch.session import run_in_parallel, materialize
from tripwatch.sources.files import path_exists, read_folder, replace_partitions
from tripwatch.sources.staging import finish_rewrites, rewrite_partitions
from tripwatch.sources.warehouse import validate_label

DEFAULT_CONTEXT = "default_context"
RUN_KEYS = ("context", "dataset", "run_date")
LABEL_COLUMNS = ("entry_no", "name", "description")
RESULT_COLUMNS = (
    "kind",
    *LABEL_COLUMNS,
    "metric",
    "column_name",
    "value",
    "outcome",
    "reason",
)

_YEAR = "run_year"
_YEAR_SCHEMA = f"""run_date DATE, kind STRING, entry_no INT, name STRING, description STRING,
    metric STRING, column_name STRING, value DOUBLE, outcome STRING, reason STRING, {_YEAR} INT"""


@dataclass(frozen=True)
class Run:
    """The key of the results that a publish overwrites. ``day`` is None for a whole-feed run."""

    dataset: str
    day: date | None
    context: str = DEFAULT_CONTEXT

    def __post_init__(self) -> None:
        validate_label(self.dataset)
        validate_label(self.context)


def publish_run(results: DataFrame, path: str, run: Run) -> None:
    """Write one run's results, replacing all previous results for the same run."""
    dated_df = results.withColumn("run_date", F.lit(run.day).cast("date"))
    _replace_runs(dated_df, _partition_path(path, run.context, run.dataset), [run.day])


def publish_results(
    results: DataFrame, path: str, context: str = DEFAULT_CONTEXT
) -> None:
    """Write multiple runs, replacing each (``dataset``, ``run_date``) pair in ``results``."""
    validate_label(context)
    results = materialize(results)
    runs = results.select("dataset", "run_date").distinct().collect()

    def publish_dataset(dataset: str) -> None:
        days = [run.run_date for run in runs if run.dataset == dataset]
        dataset_df = results.filter(F.col("dataset") == dataset)
        _replace_runs(dataset_df, _partition_path(path, context, dataset), days)

    run_in_parallel(
        results.sparkSession, publish_dataset, {run.dataset for run in runs}
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read all results. As with the other readers, the next publish invalidates the DataFrame."""
    return _read_partition(spark, path, path)


def read_runs(
    spark: SparkSession, path: str, dataset: str, context: str = DEFAULT_CONTEXT
) -> DataFrame:
    """Read the results for one dataset and context, without listing other partitions."""
    return _read_partition(spark, path, _partition_path(path, context, dataset))


def read_run(spark: SparkSession, path: str, run: Run) -> DataFrame:
    """Read the results of one run."""
    runs_df = read_runs(spark, path, run.dataset, run.context)
    return runs_df.filter(
        f"{_year_filter_sql([run.day])} AND {_date_filter_sql([run.day])}"
    )


def _replace_runs(
    results: DataFrame, partition_path: str, days: Collection[date | None]
) -> None:
    spark = results.sparkSession
    year_expr = f"coalesce(year(run_date), 0) AS {_YEAR}"
    new_df = results.selectExpr("run_date", *RESULT_COLUMNS, year_expr)
    if not path_exists(spark, partition_path):
        output_df = new_df.hint("rebalance", _YEAR) if len(days) > 1 else new_df
        replace_partitions(output_df, partition_path, [_YEAR])
        return
    finish_rewrites(spark, partition_path, [_YEAR])
    existing_df = read_folder(spark, partition_path, _YEAR_SCHEMA)
    other_runs_df = existing_df.filter(
        f"{_year_filter_sql(days)} AND NOT {_date_filter_sql(days)}"
    )
    rewrite_partitions(new_df.unionByName(other_runs_df), partition_path, [_YEAR])


def _year_filter_sql(days: Collection[date | None]) -> str:
    return f"{_YEAR} IN ({', '.join({str(day.year if day else 0) for day in days})})"


def _date_filter_sql(days: Collection[date | None]) -> str:
    days_sql = ", ".join(f"'{day or ''}'" for day in days)
    return f"(coalesce(string(run_date), '') IN ({days_sql}))"


def _partition_path(path: str, context: str, dataset: str) -> str:
    validate_label(dataset)
    return f"{path}/context={context}/dataset={dataset}"


def _read_partition(spark: SparkSession, base_path: str, path: str) -> DataFrame:
    schema = f"{_YEAR_SCHEMA}, context STRING, dataset STRING"
    return read_folder(spark, path, schema, basePath=base_path).select(
        *RUN_KEYS, *RESULT_COLUMNS
    )
