"""Tests for ruleset documents. The malformed documents are synthetic test data."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tripwatch.operators.checks import DEFAULT_CHECKS, rule_column_values
from tripwatch.queries.jobs import job_with_feed_rulesets
from tripwatch.queries.quality import evaluate_stored_rulesets
from tripwatch.queries.shared_sql import TRIPS_CTE


def make_ruleset_json(*entries) -> str:
    return json.dumps({"Rules": list(entries)})


def test_stored_ruleset_results_match_per_entry_sql(spark, data_dir):
    with connect_duckdb(data_dir) as duck:
        expected = [
            (name, *result)
            for name, dataset, ruleset_json in duck.sql(
                "FROM quality_rulesets"
            ).fetchall()
            for result in evaluate_checks_individually(
                duck, dataset, ruleset_json, evaluate_entry
            )
        ]
    assert_rows_equal(
        collect_sorted_rows(evaluate_stored_rulesets(spark, data_dir).drop("reason")),
        expected,
    )


def test_job_runs_default_checks_then_intake_rules_for_each_feed(spark, data_dir):
    fare_columns = {
        "yellow": "fare_amount",
        "green": "fare_amount",
        "fhvh": "base_passenger_fare",
    }
    expected = []
    with connect_duckdb(data_dir) as duck:
        stored_rulesets = {
            row[:2]: row[2] for row in duck.sql("FROM quality_rulesets").fetchall()
        }
        for feed in (*fare_columns, "fhv"):
            intake_ruleset = json.loads(
                stored_rulesets.get((f"{feed}_intake", feed), "{}")
            )
            fare_rule = {
                "ColumnValues": {
                    "Column": fare_columns.get(feed),
                    "Between": [0, 400000],
                }
            }
            provider_column = (
                "dispatching_base_num" if feed.startswith("fhv") else "VendorID"
            )
            count_rules = [{"RowCount": "> 100"}, {"ColumnCount": "> 5"}]
            range_rules = [fare_rule] if feed in fare_columns else []
            default_ruleset = {
                "Rules": [
                    *range_rules,
                    *count_rules,
                    {"IsComplete": {"Column": provider_column}},
                ],
                "Analyzers": [
                    {"DistinctValuesCount": {"Column": "PULocationID"}},
                    count_rules[0],
                ],
            }
            merged_ruleset = {
                key: entries + intake_ruleset.get(key, [])
                for key, entries in default_ruleset.items()
            }
            results = evaluate_checks_individually(
                duck, feed, json.dumps(merged_ruleset), evaluate_job_entry
            )
            for result, entry in zip(
                results,
                merged_ruleset["Rules"] + merged_ruleset["Analyzers"],
                strict=True,
            ):
                expected.append(
                    (feed, *result[:3], entry.get("Description"), *result[3:])
                )
    assert_rows_equal(
        collect_sorted_rows(job_with_feed_rulesets(spark, data_dir).drop("reason")),
        expected,
    )


def evaluate_job_entry(duck, table, entry):
    if "ColumnCount" in entry:
        return float(len(duck.table(table).columns)), "Passed"
    if "IsComplete" not in entry:
        return evaluate_entry(duck, table, entry)
    completeness_expr = f"avg(({entry['IsComplete']['Column']} NOT NULL)::INT)"
    [(completeness,)] = duck.sql(f"SELECT {completeness_expr} FROM {table}").fetchall()
    return completeness, "Passed" if completeness in (1, None) else "Failed"


def evaluate_checks_individually(duck, dataset, ruleset_json, evaluate):
    try:
        document = json.loads(ruleset_json)
    except (TypeError, ValueError):
        document = None
    if document is None or dataset not in ("yellow", "green", "fhvh", "fhv"):
        yield "ruleset", 0, None, None, "Error"
        return
    duck.sql(
        f"CREATE TABLE IF NOT EXISTS clean_{dataset} AS {TRIPS_CTE} FROM {dataset}"
    )
    for kind, key in (("rule", "Rules"), ("analyzer", "Analyzers")):
        for position, entry in enumerate(document.get(key, []), start=1):
            value, outcome = evaluate(duck, f"clean_{dataset}", entry)
            reported_outcome = outcome if kind == "rule" or outcome == "Error" else None
            yield kind, position, entry.get("Name"), value, reported_outcome


def evaluate_entry(duck, table, entry):
    column_types = {
        row[0].lower(): row[1] for row in duck.sql(f"DESCRIBE {table}").fetchall()
    }
    params = entry.get("ColumnValues") or entry.get("DistinctValuesCount") or {}
    column = params.get("Column", "").lower()
    bounds = params.get("Between", ())
    if entry.get("RowCount", "").strip("<>=! ").isdigit():
        value_expr = "count(*)"
        passed_expr = f"count(*) {entry['RowCount']}"
    elif "DistinctValuesCount" in entry and column in column_types:
        value_expr = f"count(DISTINCT {column})"
        passed_expr = "NULL"
    elif len(bounds) == 2 and column_types.get(column) in ("INTEGER", "DOUBLE"):
        in_range_count_expr = (
            f"count(*) FILTER ({column} BETWEEN {bounds[0]} AND {bounds[1]})"
        )
        value_expr = f"{in_range_count_expr} / nullif(count(*), 0)"
        passed_expr = f"{in_range_count_expr} = count(*)"
    else:
        return None, "Error"
    [(value, passed)] = duck.sql(
        f"SELECT ({value_expr})::DOUBLE, {passed_expr} FROM {table}"
    ).fetchall()
    return value, {True: "Passed", False: "Failed"}.get(passed)
