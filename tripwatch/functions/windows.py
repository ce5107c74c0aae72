"""Window helpers for daily time series.

A series has at most one row per ``run_date``, so window partition size is bounded by the number of
days, regardless of how many trips or log entries were aggregated into each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_keys).orderBy("run_date")


def preceding_rows_window(series_keys: Sequence[str], num_rows: int) -> WindowSpec:
    """Return a window over up to ``num_rows`` preceding rows, regardless of date gaps."""
    return date_ordered_window(series_keys).rowsBetween(-num_rows, -1)


def same_weekday_window(series_keys: Sequence[str], weeks: int) -> WindowSpec:
    """Return a window over the same weekday in each of the previous ``weeks`` weeks."""
    weekday_window = Window.partitionBy(*series_keys, F.weekday("run_date"))
    return weekday_window.orderBy(F.unix_date("run_date")).rangeBetween(-7 * weeks, -7)


def collect_sorted_values(value: str, window: WindowSpec) -> Column:
    """Collect a window's non-null values into a sorted array. Intended for small windows."""
    return F.sort_array(F.expr(f"collect_list({value})").over(window))


def date_island_id(series_keys: Sequence[str]) -> Column:
    """Return an id for each run of consecutive dates within a series (gaps and islands)."""
    return F.unix_date("run_date") - F.dense_rank().over(
        date_ordered_window(series_keys)
    )
