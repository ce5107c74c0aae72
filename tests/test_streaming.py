"""Tests for the streaming jobs across restarts, batch replays and late-arriving data."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.samples import (
    DRIFTED_SCHEMA,
    MORNING,
    make_drifted_trip,
    make_log_entry,
    create_df,
    make_trip_on_day,
    make_log_series,
    make_trip,
    write,
)
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.history import METRIC_LOG_SCHEMA
from tripwatch.sources import catalog
from tripwatch.sources.feeds import FHV, FHVH, GREEN, YELLOW
from tripwatch.sources.results import read_results
from tripwatch.streaming import ingest, metrics, periods, quality
from tripwatch.streaming.landing import Landing


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def landing(inbox, warehouse) -> Landing:
    return Landing(str(inbox), warehouse.path("checkpoint"))


@pytest.fixture
def output(warehouse) -> str:
    return warehouse.path("output")


def run_with_injected_failure(
    module, func_name: str, job, *, after_writing: bool
) -> None:
    """Run a job and make it fail at the given write function, before its batch is committed."""
    original_write = getattr(module, func_name)

    def failing_write(*args):
        if after_writing:
            original_write(*args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, func_name, failing_write)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job()


def test_incremental_ingest_matches_batch_run(spark, inbox, landing, output):
    first = [make_trip_on_day(1), make_trip_on_day(1, seconds=0)]
    second = [make_trip_on_day(1), make_trip_on_day(2, fare_amount=None)]
    write(inbox / "first.parquet", first)
    ingest.ingest_incremental(spark, landing, YELLOW, output)
    os.utime(write(inbox / "from-an-old-backup.parquet", second), (1e9, 1e9))
    for _ in range(2):
        ingest.ingest_incremental(spark, landing, YELLOW, output)
        ingested_df = ingest.read_ingested(spark, output, YELLOW)
        assert_dataframes_equal(
            ingested_df, clean_trips(create_df(spark, first + second))
        )


def test_polling_job_ingests_new_files_until_stopped(spark, inbox, landing, output):
    write(inbox / "first.parquet", [make_trip_on_day(1)])
    polling_landing = replace(landing, poll_interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.ingest_incremental, spark, polling_landing, YELLOW, output
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            Path(write(inbox / ".incomplete", [make_trip_on_day(2)])).rename(
                inbox / "second.parquet"
            )
            # The first call may return after a poll that started just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert collect_sorted_rows(ingest.read_ingested(spark, output, YELLOW), "day") == [
        (1,),
        (2,),
    ]


def test_deduplicates_across_files_restarts_and_replays(
    spark, inbox, landing, warehouse
):
    def run():
        ingest.ingest_distinct(spark, landing, FHV, warehouse)

    rows = [make_trip(FHV, dispatching_base_num="B1"), {}]
    write(inbox / "first.parquet", rows * 2, FHV.schema)
    run()
    write(
        inbox / "again.parquet",
        [*rows, make_trip(FHV, dispatching_base_num="b1")],
        FHV.schema,
    )
    run_with_injected_failure(catalog, "add_partitions", run, after_writing=True)
    run()
    ingested_df = spark.table(warehouse.table(FHV.table_name))
    assert collect_sorted_rows(ingested_df, "dispatching_base_num", "day") == [
        ("B1", 1),
        ("b1", 1),
        (None, None),
    ]
    assert (
        spark.read.parquet(warehouse.table_path(FHV.table_name)).columns
        == ingested_df.columns
    )


def test_mixed_files_are_routed_by_schema_only(spark, inbox, landing, warehouse):
    def run():
        ingest.ingest_mixed(spark, landing, warehouse)

    def collect_days(feed):
        return collect_sorted_rows(
            spark.table(catalog.register_table(spark, warehouse, feed)), "day"
        )

    write(inbox / "green.parquet", [make_trip_on_day(1)])
    write(
        inbox / "[1] of {a,b}* 100%",
        [make_drifted_trip(make_trip_on_day(2), booking_fee=2.0)],
        DRIFTED_SCHEMA,
    )
    write(inbox / "nested" / "all-null.parquet", [{}], FHVH.schema)
    write(inbox / "stranger.parquet", [{"x": 1}], "x INT")
    run_with_injected_failure(catalog, "add_partitions", run, after_writing=True)
    write(inbox / "later.parquet", [make_trip_on_day(1)])
    write(inbox / "yellow.parquet", [make_trip_on_day(3, FHV)], FHV.schema)
    run()
    run()
    assert collect_days(YELLOW) == [(1,), (1,), (2,)]
    assert (collect_days(GREEN), collect_days(FHVH), collect_days(FHV)) == (
        [],
        [(None,)],
        [(3,)],
    )
    yellow_df = spark.table(warehouse.table(YELLOW.table_name))
    assert collect_sorted_rows(yellow_df, "booking_fee") == [(2.0,), (None,), (None,)]
    [(unrecognised_path,)] = collect_sorted_rows(
        ingest.read_unrecognised(spark, warehouse)
    )
    assert unrecognised_path.endswith("stranger.parquet")


def test_inspects_one_file_per_schema(spark, inbox, landing, warehouse, monkeypatch):
    def spy_scan(session, path):
        scanned_paths.append(path)
        return session.read.parquet(path)

    for i in range(20):
        write(inbox / f"{i} [100%].parquet", [make_trip(VendorID=i)])
    scanned_paths = []
    monkeypatch.setattr(ingest, "scan_parquet", spy_scan)
    ingest.ingest_mixed(spark, landing, warehouse)
    assert (
        len(scanned_paths) == 1
        and spark.table(warehouse.table(YELLOW.table_name)).count() == 20
    )


def test_incremental_job_checks_full_days_after_failure(
    spark, inbox, landing, warehouse
):
    def run():
        ingest.run_incremental_job(spark, landing, warehouse)

    write(inbox / "first.parquet", [make_trip_on_day(1), make_trip_on_day(2)])
    run()
    write(inbox / "second.parquet", [make_trip_on_day(2), make_trip_on_day(3)])
    run_with_injected_failure(ingest, "publish_results", run, after_writing=False)
    run()
    counts_df = read_results(spark, warehouse.results_path).filter(
        "kind = 'rule' AND entry_no = 2"
    )
    assert collect_sorted_rows(counts_df, "day(run_date)", "value") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


@pytest.mark.parametrize("after_writing", [False, True])
def test_replayed_batch_is_counted_once(spark, inbox, landing, output, after_writing):
    def run():
        quality.track_daily_quality(spark, landing, YELLOW, output)

    def collect_results():
        quality_df = quality.read_daily_quality(spark, output)
        return collect_sorted_rows(
            quality_df, "day(run_date)", "row_count", "pickup_zones", "passed"
        )

    write(
        inbox / "first.parquet",
        [make_trip_on_day(0), *[make_trip_on_day(1)] * 101, make_trip_on_day(2)],
    )
    run()
    assert collect_results() == [(1, 101, 1, True), (2, 1, 1, False), (30, 1, 1, False)]
    write(
        inbox / "late.parquet",
        [make_trip_on_day(1), make_trip_on_day(1, VendorID=None, PULocationID=None)],
    )
    run_with_injected_failure(
        periods, "replace_partitions", run, after_writing=after_writing
    )
    run()
    assert collect_results() == [
        (1, 103, 2, False),
        (2, 1, 1, False),
        (30, 1, 1, False),
    ]


def test_hourly_waits_do_not_depend_on_batch_boundaries(
    spark, inbox, warehouse, output
):
    request_times = [
        MORNING.replace(hour=7, minute=59),
        MORNING,
        MORNING.replace(minute=5),
        None,
    ]
    for i, request_time in enumerate(request_times):
        row = make_trip(FHVH, request_datetime=request_time, PULocationID=None)
        write(inbox / f"{i}.parquet", [row], FHVH.schema)
    write(inbox / "undated.parquet", [{}], FHVH.schema)
    small_batch_landing = Landing(
        str(inbox), warehouse.path("checkpoint"), files_per_batch=2
    )
    quality.track_hourly_waits(spark, small_batch_landing, output)
    assert collect_sorted_rows(quality.read_hourly_waits(spark, output)) == [
        (MORNING, None, 4, 2, 30.0)
    ]


def test_history_keeps_latest_entry_regardless_of_arrival_order(
    spark, inbox, landing, output
):
    first = [
        make_log_entry(1, 0, 1.0, hour=5),
        make_log_entry(2, 1, 1.0),
        make_log_entry(3, None, 1.0),
        make_log_entry(4, -40, 1.0),
    ]
    write(inbox / "first.parquet", first, METRIC_LOG_SCHEMA)
    metrics.track_history(spark, landing, output)
    files_before = metrics.read_history(spark, output).inputFiles()
    second = [
        make_log_entry(5, 0, 2.0, hour=4),
        make_log_entry(6, 1, None),
        make_log_entry(7, None, 2.0),
    ]
    write(inbox / "second.parquet", second, METRIC_LOG_SCHEMA)
    metrics.track_history(spark, landing, output)

    history_df = metrics.read_history(spark, output)
    assert collect_sorted_rows(history_df, "entry_id", "value") == [
        (1, 1.0),
        (4, 1.0),
        (6, None),
        (7, 2.0),
    ]
    assert set(files_before) & set(history_df.inputFiles()) == {
        path for path in files_before if "=202403" in path
    }


def test_late_entries_retract_alerts_and_raise_later_ones(
    spark, inbox, landing, output
):
    def process_file(name, entries):
        write(inbox / name, entries, METRIC_LOG_SCHEMA)
        metrics.track_alerts(spark, landing, output)
        return collect_sorted_rows(
            metrics.read_alerts(spark, output), "context", "value"
        )

    spike_series = make_log_series([10.0] * 7 + [500.0, 20.0], first_day=-8)
    other_series = make_log_series([1.0] * 7 + [2.0], context="other")
    assert process_file("first", spike_series + other_series) == [
        ("fleet", 500.0),
        ("other", 2.0),
    ]
    assert process_file("correction", [make_log_entry(99, -1, 10.0, hour=1)]) == [
        ("fleet", 20.0),
        ("other", 2.0),
    ]
    assert process_file("undated", [make_log_entry(100, None, 1.0)]) == [
        ("fleet", 20.0),
        ("other", 2.0),
    ]
    assert collect_sorted_rows(
        metrics.read_alerts(spark, output, standing=False), "value"
    ) == [(500.0,)]


def test_new_entry_reads_only_recent_days_but_finds_baseline_of_any_age(
    spark, inbox, landing, output, monkeypatch
):
    def process_file(name, entries):
        days_read.clear()
        write(inbox / name, entries, METRIC_LOG_SCHEMA)
        metrics.track_alerts(spark, landing, output)
        return collect_sorted_rows(
            metrics.read_alerts(spark, output), "context", "value", "expected"
        )

    def spy_read(table, session, requested_days):
        days_read.update(requested_days)
        return original_read(table, session, requested_days)

    days_read = set()
    original_read = periods.PeriodTable.read
    monkeypatch.setattr(periods.PeriodTable, "read", spy_read)
    inactive_series = make_log_series(
        [9.0] * 2 + [5.0] * 14, first_day=-100, context="resting"
    )
    assert (
        process_file(
            "past", make_log_series([1.0] * 100, first_day=-100) + inactive_series
        )
        == []
    )
    files_before = set(metrics.read_history(spark, output).inputFiles())

    assert process_file("today", [make_log_entry(200, 0, 2.0)]) == [("fleet", 2.0, 1.0)]
    assert len(days_read) < 30 and files_before < set(
        metrics.read_history(spark, output).inputFiles()
    )
    alerts_after_resume = process_file(
        "resumed", [make_log_entry(201, 0, 6.0, context="resting")]
    )
    assert alerts_after_resume == [("fleet", 2.0, 1.0), ("resting", 6.0, 5.0)]
