"""Tests for catalog tables and the results store."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from tests.comparison import collect_sorted_rows
from tests.samples import MAY_1, create_df, make_trip
from tripwatch.operators.checks import VOLUME_RULE, COLUMN_COUNT_RULE
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.evaluation import evaluate_ruleset
from tripwatch.sources import catalog
from tripwatch.sources.feeds import GREEN, YELLOW
from tripwatch.sources.files import replace_partitions
from tripwatch.sources.results import Run, publish_run, read_results, read_run
from tripwatch.sources.warehouse import Warehouse


def test_partitions_written_by_path_are_visible_after_sync(spark, warehouse):
    table = catalog.register_table(spark, warehouse, YELLOW)
    replace_partitions(
        clean_trips(create_df(spark, [make_trip()])),
        catalog.get_table_location(spark, table),
    )
    assert catalog.scan_table(spark, table).count() == 0
    catalog.sync_partitions(spark, table)
    assert catalog.scan_table(spark, table).count() == 1


def test_table_of_another_feed_is_rejected_regardless_of_name(spark, warehouse):
    catalog.register_table(spark, warehouse, GREEN, "street_hails")
    catalog.validate_target_table(spark, warehouse, GREEN, "street_hails")
    for name in ("street_hails", "FHV_tripdata"):
        with pytest.raises(catalog.WrongTableError):
            catalog.validate_target_table(spark, warehouse, YELLOW, name)


def test_unregistered_location_containing_another_feed_is_rejected(spark, warehouse):
    table = catalog.register_table(spark, warehouse, YELLOW, "cabs")
    catalog.write_partitioned(clean_trips(create_df(spark, [make_trip()])), table)
    catalog.register_table(spark, warehouse, YELLOW, "never_loaded")
    new_db_warehouse = replace(warehouse, database=f"{warehouse.database}_again")
    catalog.validate_target_table(spark, new_db_warehouse, GREEN, "never_loaded")
    with pytest.raises(catalog.WrongTableError):
        catalog.validate_target_table(spark, new_db_warehouse, GREEN, "cabs")


@pytest.mark.parametrize("name", ["", "..", "a/b", "a b", "x`y"])
def test_name_validation_prevents_path_traversal(name):
    with pytest.raises(ValueError):
        Warehouse("root").table_path(name)
    with pytest.raises(ValueError):
        Run("yellow", MAY_1, context=name)


def test_publish_run_fully_overwrites_only_the_matching_run(spark, warehouse):
    results_path = warehouse.results_path
    assert read_results(spark, results_path).count() == 0
    runs = [
        Run("yellow", MAY_1),
        Run("yellow", None),
        Run("yellow", MAY_1, context="007"),
    ]
    for run in runs:
        publish_run(
            evaluate_ruleset(spark.range(1), [VOLUME_RULE, COLUMN_COUNT_RULE]),
            results_path,
            run,
        )
    publish_run(evaluate_ruleset(spark.range(5), [VOLUME_RULE]), results_path, runs[0])
    assert [
        collect_sorted_rows(read_run(spark, results_path, run), "context", "value")
        for run in runs
    ] == [
        [("default_context", 5.0)],
        [("default_context", 1.0)] * 2,
        [("007", 1.0)] * 2,
    ]
    assert read_results(spark, results_path).count() == 5
