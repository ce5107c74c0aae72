"""Tests for batch job outputs and idempotency."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparison import assert_dataframes_equal, collect_sorted_rows, run_sql
from tests.samples import MAY_1, create_df, make_trip_on_day, make_trip, write
from tripwatch.operators.audits import reconcile
from tripwatch.operators.checks import VOLUME_RULE
from tripwatch.operators.cleaning import clean_trips
from tripwatch.plans.alerts import refresh_run_alerts
from tripwatch.plans.backfill import backfill
from tripwatch.plans.compaction import compact_table
from tripwatch.plans.daily import run_daily_job
from tripwatch.plans.monitor import FLAGGED_TABLE, monitor
from tripwatch.queries.tables import compact_table_partitions
from tripwatch.sources.catalog import WrongTableError, append_trips, register_table
from tripwatch.sources.feeds import FHV, GREEN, YELLOW, UnknownFeedError
from tripwatch.sources.files import path_exists
from tripwatch.sources.results import read_results


def read_yellow_table(spark, warehouse):
    return spark.table(warehouse.table(YELLOW.table_name))


def get_published_counts(spark, warehouse):
    results = read_results(spark, warehouse.results_path)
    counts = results.filter("kind = 'rule' AND metric = 'row_count'")
    return collect_sorted_rows(counts, "day(run_date)", "int(value)")


def test_aborted_run_preserves_earlier_days_and_can_be_retried(
    spark, warehouse, tmp_path
):
    def raise_on_failed_checks(results):
        if not results.filter("outcome = 'Failed'").isEmpty():
            raise RuntimeError("too few trips")

    path = write(
        tmp_path / "trips.parquet",
        [make_trip_on_day(1), make_trip_on_day(2), make_trip_on_day(2)],
    )
    run_daily_job(spark, path, warehouse, MAY_1)
    with pytest.raises(RuntimeError, match="too few trips"):
        run_daily_job(
            spark, path, warehouse, date(2024, 5, 2), before_load=raise_on_failed_checks
        )
    assert collect_sorted_rows(read_yellow_table(spark, warehouse), "day") == [(1,)]
    assert get_published_counts(spark, warehouse) == [(1, 1), (2, 2)]

    run_daily_job(spark, path, warehouse, date(2024, 5, 2))
    assert collect_sorted_rows(read_yellow_table(spark, warehouse), "day") == [
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.snapshot_path(YELLOW)), "day"
    ) == [(2,), (2,)]
    assert get_published_counts(spark, warehouse) == [(1, 1), (2, 2)]


def test_empty_day_writes_readable_snapshot_and_preserves_other_days(
    spark, warehouse, tmp_path
):
    path = write(tmp_path / "trips.parquet", [make_trip()])
    run_daily_job(spark, path, warehouse)
    run_daily_job(spark, path, warehouse, date(2024, 5, 2))
    snapshot = spark.read.parquet(warehouse.snapshot_path(YELLOW))
    assert (snapshot.count(), len(snapshot.columns)) == (0, 23)
    assert collect_sorted_rows(read_yellow_table(spark, warehouse), "day") == [(1,)]
    assert get_published_counts(spark, warehouse) == [(2, 0), (None, 1)]


def test_invalid_run_writes_nothing(spark, warehouse, tmp_path):
    yellow_path = write(tmp_path / "yellow.parquet", [make_trip()])
    with pytest.raises(WrongTableError):
        run_daily_job(spark, yellow_path, warehouse, table_name="green_tripdata")
    with pytest.raises(ValueError, match="at least one check"):
        run_daily_job(spark, yellow_path, warehouse, checks=[])
    with pytest.raises(UnknownFeedError):
        run_daily_job(spark, write(tmp_path / "other.parquet", [], "x INT"), warehouse)
    assert not path_exists(spark, warehouse.root)
    assert not spark.catalog.databaseExists(warehouse.database)


def test_backfill_publishes_empty_days_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        backfill(
            [
                create_df(
                    spark,
                    [make_trip_on_day(1), make_trip_on_day(3), make_trip_on_day(3)],
                )
            ],
            warehouse,
        )
        assert get_published_counts(spark, warehouse) == [(1, 1), (2, 0), (3, 2)]
        assert read_yellow_table(spark, warehouse).count() == 3


def test_backfill_does_not_overwrite_partitions_outside_date_range(spark, warehouse):
    backfill([create_df(spark, [make_trip_on_day(1)] * 3)], warehouse)
    date_range = date(2024, 5, 4), date(2024, 5, 5)
    backfill(
        [
            create_df(
                spark, [make_trip_on_day(1), make_trip_on_day(4), make_trip_on_day(5)]
            )
        ],
        warehouse,
        date_range,
    )
    assert get_published_counts(spark, warehouse) == [(1, 3), (4, 1), (5, 1)]
    assert read_yellow_table(spark, warehouse).count() == 5


def test_monitor_flags_outage_until_late_data_arrives(spark, warehouse):
    def get_flagged_days():
        flagged_df = spark.table(warehouse.table(FLAGGED_TABLE)).filter(
            "metric = 'row_count'"
        )
        return collect_sorted_rows(
            flagged_df, "day(run_date)", "zscore_anomaly", "change_anomaly"
        )

    monitor(
        [create_df(spark, [make_trip_on_day(day) for day in range(1, 12) if day != 9])],
        warehouse,
    )
    assert get_flagged_days() == [(9, True, True), (10, False, True)]
    assert (
        monitor([create_df(spark, [make_trip_on_day(9)])], warehouse).count() == 2 * 11
    )
    assert get_flagged_days() == []


def test_reconciliation_detects_missing_rows(spark):
    report = reconcile(
        create_df(spark, [make_trip()] * 3),
        clean_trips(create_df(spark, [make_trip()])),
    )
    assert collect_sorted_rows(report) == [("yellow", MAY_1, 3, 0, 0, 0, 1)]


LOADERS = {
    "run": lambda spark, path, warehouse: run_daily_job(spark, path, warehouse),
    "backfill": lambda spark, path, warehouse: backfill(
        [spark.read.parquet(path)], warehouse
    ),
    "monitor": lambda spark, path, warehouse: monitor(
        [spark.read.parquet(path)], warehouse
    ),
}


@pytest.mark.parametrize("job", LOADERS)
def test_late_arriving_trip_is_added_to_existing_partition(
    spark, warehouse, tmp_path, job
):
    april_path = write(
        tmp_path / "april.parquet",
        [make_trip_on_day(-1), make_trip_on_day(0), make_trip_on_day(0)],
    )
    may_path = write(
        tmp_path / "may.parquet",
        [make_trip_on_day(0, VendorID=None), make_trip_on_day(1), make_trip_on_day(1)],
    )
    for path in (april_path, may_path, may_path):
        LOADERS[job](spark, path, warehouse)
    assert_dataframes_equal(
        read_yellow_table(spark, warehouse),
        clean_trips(spark.read.parquet(april_path, may_path)),
    )


def test_backfill_publishes_every_date_in_range_even_without_trips(spark, warehouse):
    raw_df = create_df(spark, [make_trip_on_day(2), make_trip_on_day(4)])
    backfill([raw_df], warehouse, (MAY_1, date(2024, 5, 3)))
    backfill([raw_df], warehouse, (date(2024, 5, 7), date(2024, 5, 7)))
    assert get_published_counts(spark, warehouse) == [(1, 0), (2, 1), (3, 0), (7, 0)]


def test_multi_year_backfill_writes_one_results_file_per_year(spark, warehouse):
    backfill(
        [create_df(spark, [make_trip(), make_trip(at=datetime(2011, 5, 1))])], warehouse
    )
    results = read_results(spark, warehouse.results_path)
    assert results.count() == 6 * ((MAY_1 - date(2011, 5, 1)).days + 1)
    assert len(results.inputFiles()) == 14


def test_small_snapshot_from_many_splits_is_written_as_one_file(
    spark, warehouse, tmp_path
):
    create_df(spark, [make_trip()] * 64).repartition(64).write.parquet(
        str(tmp_path / "splits")
    )
    run_daily_job(spark, str(tmp_path / "splits"), warehouse, MAY_1)
    assert len(spark.read.parquet(warehouse.snapshot_path(YELLOW)).inputFiles()) == 1


def test_daily_results_trigger_outage_alert_until_day_is_reprocessed(
    spark, warehouse, tmp_path
):
    def refresh_row_count_alerts(*feeds):
        alerts = refresh_run_alerts(spark, warehouse, feeds).filter(
            "metric = 'row_count'"
        )
        return collect_sorted_rows(
            alerts, "dataset", "day(run_date)", "detector", "failed_rules"
        )

    path = write(tmp_path / "trips.parquet", [make_trip_on_day(1)] * 101)
    for day in (1, 2):
        run_daily_job(spark, path, warehouse, date(2024, 5, day))
    backfill(
        [create_df(spark, [make_trip_on_day(1, GREEN)], GREEN.schema)],
        warehouse,
        (MAY_1, date(2024, 5, 2)),
    )
    outages = [(dataset, 2, "relative_change", 1) for dataset in ("green", "yellow")]
    assert refresh_row_count_alerts(YELLOW, GREEN) == outages

    late_path = write(tmp_path / "late.parquet", [make_trip_on_day(2)] * 99)
    run_daily_job(spark, late_path, warehouse, date(2024, 5, 2))
    assert refresh_row_count_alerts(YELLOW) == outages[:1]


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    table = register_table(spark, warehouse, FHV)
    for rows in (
        [make_trip_on_day(1, FHV), make_trip_on_day(2, FHV), {}],
        *[[make_trip_on_day(2, FHV), {}]] * 2,
    ):
        append_trips(clean_trips(create_df(spark, rows, FHV.schema)), table)
    rows_before = collect_sorted_rows(spark.table(table))
    assert compact_table(spark, table, target_bytes=100) == []
    assert compact_table(spark, table) == [0, 20240502]
    assert (
        collect_sorted_rows(spark.table(table)) == rows_before
        and len(spark.table(table).inputFiles()) == 3
    )
    assert compact_table(spark, table) == []


def test_compaction_report_counts_rows_and_files(spark, data_dir):
    sql = """SELECT year(t), month(t), day(t), count(DISTINCT coalesce(hour(t) // 6, 3)), count(*)
        FROM (SELECT pickup_datetime AS t FROM fhvh_trips) GROUP BY ALL"""
    expected = zip(*run_sql(sql, data_dir).to_pydict().values())
    report = compact_table_partitions(spark, data_dir).collect()
    assert sorted((row[:5] for row in report), key=str) == sorted(expected, key=str)
    assert all(
        row.files_before >= row.appends >= row.files_after == 1 for row in report
    )
