"""Tests for the command-line interface."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.samples import make_trip_on_day, make_log_series, make_trip, write
from tripwatch.cli import main, parse_day, start_job
from tripwatch.operators.checks import rule_is_complete
from tripwatch.operators.history import METRIC_LOG_SCHEMA
from tripwatch.queries.index import QUERIES
from tripwatch.sources.feeds import FEEDS, GREEN, YELLOW
from tripwatch.sources.results import read_results


@pytest.fixture
def output(warehouse) -> list[str]:
    return ["--root", warehouse.root, "--database", warehouse.database]


def test_parse_day_returns_none_if_any_part_is_empty():
    assert parse_day("2024", "05", "02") == date(2024, 5, 2)
    for parts in (("", "5", "2"), ("2024", "", "2"), ("2024", "5", "")):
        assert parse_day(*parts) is None
    with pytest.raises(ValueError):
        parse_day("2024", "2", "30")


def test_omitted_arguments_use_default_date_and_feed_table(
    spark, warehouse, output, tmp_path
):
    path = write(
        tmp_path / "yellow.parquet",
        [make_trip_on_day(1, GREEN), make_trip_on_day(2, GREEN)],
        GREEN.schema,
    )
    report = start_job(spark, ["--input", path, *output])
    assert (report.feed, report.table_name) == (GREEN, "green_tripdata")
    assert collect_sorted_rows(
        spark.table(warehouse.table("green_tripdata")), "day"
    ) == [(1,)]


def test_run_prints_custom_ruleset_results(output, tmp_path, capsys):
    ruleset_path = tmp_path / "rules.json"
    ruleset_path.write_text(
        json.dumps({"Rules": [{"RowCount": "= 2", "Name": "a_pair"}]})
    )
    path = write(tmp_path / "trips.parquet", [make_trip_on_day(1), make_trip_on_day(2)])
    main(["run", "--input", path, "--day", "", "--ruleset", str(ruleset_path), *output])
    stdout = capsys.readouterr().out
    assert "a_pair" in stdout and "Passed" in stdout


def test_unknown_feed_exits_with_status_two(output, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            ["run", "--input", write(tmp_path / "other.parquet", [], "x INT"), *output]
        )
    assert exc_info.value.code == 2
    assert "not a known trip feed" in capsys.readouterr().err


def test_table_commands_run_against_same_warehouse(
    spark, warehouse, output, tmp_path, capsys
):
    initial_path = write(
        tmp_path / "first.parquet",
        [make_trip_on_day(1), make_trip_on_day(3), make_trip_on_day(9)],
    )
    main(["register", *output])
    assert all(
        spark.catalog.tableExists(warehouse.table(feed.table_name)) for feed in FEEDS
    )
    main(
        [
            "backfill",
            "--input",
            initial_path,
            "--span",
            "2024-05-01",
            "2024-05-03",
            *output,
        ]
    )
    assert read_results(spark, warehouse.results_path).count() == 3 * 6
    main(
        [
            "merge",
            "--input",
            write(tmp_path / "late.parquet", [make_trip_on_day(2)]),
            *output,
        ]
    )
    main(
        [
            "backfill",
            "--input",
            initial_path,
            "--span",
            "2024-05-05",
            "2024-05-05",
            *output,
        ]
    )
    main(["judge", "--feed", "yellow", *output])
    assert "2024-05-05" in capsys.readouterr().out
    main(["compact", *output])
    main(["monitor", "--input", initial_path, *output])
    assert "2024-05-04" in capsys.readouterr().out
    trips_df = spark.table(warehouse.table(YELLOW.table_name))
    assert collect_sorted_rows(trips_df, "day") == [(1,), (2,), (3,), (9,)]


def test_ingest_reports_unrecognised_files(spark, warehouse, output, tmp_path, capsys):
    write(tmp_path / "trips.parquet", [make_trip()])
    write(tmp_path / "stranger.parquet", [{"x": 1}], "x INT")
    main(["ingest", "--landing", str(tmp_path), *output])
    assert "stranger.parquet" in capsys.readouterr().out
    assert spark.table(warehouse.table(YELLOW.table_name)).count() == 1
    assert read_results(spark, warehouse.results_path).count() == 6


def test_alerts_are_listed_after_ingesting_new_metrics(output, tmp_path, capsys):
    write(
        tmp_path / "metrics.parquet",
        make_log_series([1.0] * 7 + [4321.0]),
        METRIC_LOG_SCHEMA,
    )
    main(["alerts", "--landing", str(tmp_path), *output])
    assert "4321.0" in capsys.readouterr().out


def test_query_writes_full_result_and_fails_if_output_exists(spark, odd_dir, tmp_path):
    args = [
        "query",
        "clean_fhv",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_dataframes_equal(
        spark.read.parquet(args[-1]), QUERIES["clean_fhv"](spark, odd_dir)
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__[:20]}" in stdout for name, query in QUERIES.items()
    )
