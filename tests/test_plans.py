"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace

import pytest

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.samples import MAY_1
from tripwatch.operators.checks import VOLUME_RULE, analyze_distinct_count
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.evaluation import evaluate_ruleset
from tripwatch.queries import (
    anomalies,
    cleaning,
    inputs,
    metrics,
    profiles,
    quality,
    tables,
)
from tripwatch.session import broadcast_if_small, scratch_path
from tripwatch.sources.feeds import YELLOW
from tripwatch.sources.files import cluster_by_day, filter_by_days, replace_partitions


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (cleaning.clean_yellow, 1, 0),
        (cleaning.repair_counts_by_column, 2, 2),
        (quality.default_ruleset_overall, 1, 2),
        (quality.quality_by_zone_and_day, 1, 1),
        (quality.rule_failing_trips, 2, 0),
        (profiles.column_completeness_by_day, 4, 4),
        (profiles.numeric_column_profile, 3, 6),
        (metrics.anomaly_zscore, 1, 2),
        (metrics.anomaly_episodes, 1, 4),
        (anomalies.feed_silent_gaps, 4, 2),
        (anomalies.base_reporting_gaps, 1, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_each_input_is_scanned_once_without_python_udfs_or_joins(
    spark, sample_dir, query, scans, shuffles
):
    plan = get_query_plan(query(spark, sample_dir))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (
        scans,
        shuffles,
    )
    assert "Python" not in plan and "Join" not in plan


def test_ruleset_evaluation_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(quality.default_ruleset_overall(spark, sample_dir))
    [schema] = re.findall(r"ReadSchema: (.*)", plan)
    required_columns = {
        "VendorID",
        YELLOW.pickup,
        YELLOW.dropoff,
        "PULocationID",
        "fare_amount",
    }
    assert set(re.findall(r"(\w+):", schema)) == required_columns


def test_day_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(cleaning.trips_of_one_day(spark, sample_dir))
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({YELLOW.pickup}.*LessThan", plan
    )


def test_day_filter_prunes_input_partitions(spark, odd_dir):
    single_day_df = clean_trips(tables.partitioned_table(spark, odd_dir), MAY_1)
    assert re.search(
        r"PartitionFilters: .*\(day#\d+ = 1\)", get_query_plan(single_day_df)
    )


def test_multiple_distinct_counts_avoid_expand_node(spark):
    df = spark.range(12).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "nullif(id < 2, true) AS key"
    )
    checks = [analyze_distinct_count("a"), VOLUME_RULE, analyze_distinct_count("b")]
    results = evaluate_ruleset(df, checks, by=["key"])
    assert "Expand" not in get_query_plan(results)
    assert [
        row[2] for row in collect_sorted_rows(results, "key", "check_no", "tally")
    ] == [2, 10, 3, 2, 2, 2]


def test_each_timestamp_string_is_parsed_once(spark, sample_dir):
    assert (
        get_query_plan(
            inputs.read_clean(spark, sample_dir, inputs.LATE_DELIVERY)
        ).count("RLIKE")
        == 2
    )


def test_querying_table_by_day_prunes_partitions(spark, odd_dir):
    single_day_df = tables.query_table_day(spark, odd_dir)
    assert re.search(
        r"PartitionFilters: .*\(day#\d+ = 1\)", get_query_plan(single_day_df)
    )
    multi_day_df = filter_by_days(
        tables.partitioned_table(spark, odd_dir), [20240501, 20240502]
    )
    assert re.search(
        r"PartitionFilters: .*20240501,20240502", get_query_plan(multi_day_df)
    )


def test_only_skewed_partition_is_split_across_write_tasks(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    columns = (
        "rand(0) AS fare",
        "2024 AS year",
        "5 AS month",
        "IF(id % 1000 = 0, 2, 1) AS day",
    )
    trips = session.range(200_000, numPartitions=8).selectExpr(*columns)
    replace_partitions(cluster_by_day(trips), warehouse.path("trips"))
    files = session.read.parquet(warehouse.path("trips")).inputFiles()
    assert sum("day=1" in path for path in files) >= 4
    assert sum("day=2" in path for path in files) == 1


def test_lookup_is_broadcast_only_within_row_limit(spark):
    facts, lookup = spark.range(100), spark.range(10)
    broadcast_join_df, shuffle_join_df = (
        facts.join(broadcast_if_small(lookup, limit), "id") for limit in (10, 9)
    )
    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(shuffle_join_df)
    assert_dataframes_equal(broadcast_join_df, shuffle_join_df)


def test_scratch_path_uses_session_checkpoint_dir():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "work").startswith("hdfs:///shared/work-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
