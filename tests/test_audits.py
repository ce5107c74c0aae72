"""Tests for schema drift, unknown code and refund audits, using synthetic rows with known errors."""

from __future__ import annotations

from tests.comparison import collect_sorted_rows, run_sql
from tests.samples import (
    DRIFTED_SCHEMA,
    MAY_1,
    make_drifted_trip,
    create_df,
    make_trip_on_day,
    make_trip,
)
from tripwatch.operators.audits import match_refunds
from tripwatch.operators.consistency import unknown_codes
from tripwatch.operators.profiles import compare_layout
from tripwatch.queries.profiles import layout_drift
from tripwatch.queries.shared_sql import TRIPS_CTE
from tripwatch.sources.feeds import YELLOW


def test_classifies_schema_drift_and_counts_incompatible_values(spark):
    rows = [
        make_drifted_trip(
            make_trip(), VendorID=2**40, RatecodeID=1.5, tpep_pickup_datetime="2024"
        ),
        make_drifted_trip(
            make_trip(), VendorID=None, RatecodeID=2.5, tpep_pickup_datetime=None
        ),
        make_drifted_trip(make_trip()),
    ]
    schema_diff_df = compare_layout(
        create_df(spark, rows, DRIFTED_SCHEMA).drop("extra")
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(schema_diff_df.drop("dataset", "row_count"))
    }
    assert len(actual) == 20
    assert actual["fare_amount"] == ("same", "double", "double", 0)
    assert actual["airport_fee"] == ("respelled", "double", "double", 0)
    assert actual["extra"] == ("missing", "double", None, 0)
    assert actual["booking_fee"] == ("added", None, "double", 0)
    assert actual["VendorID"] == ("retyped", "int", "bigint", 1)
    assert actual["RatecodeID"] == ("retyped", "int", "double", 2)
    assert actual[YELLOW.pickup] == ("retyped", "timestamp_ntz", "string", 1)


def test_reports_schema_drift_only_for_late_trips(spark, data_dir):
    drift_df = layout_drift(spark, data_dir).filter("status != 'same'")
    assert set(collect_sorted_rows(drift_df, "source_table")) == {
        ("yellow_late_trips",)
    }
    sql = f"""{TRIPS_CTE} SELECT (SELECT count({YELLOW.pickup}) FROM yellow_late_trips)
        - (SELECT count({YELLOW.pickup}) FROM raw_late)"""
    unparseable_count = run_sql(sql, data_dir)[0][0].as_py()
    assert (
        dict(collect_sorted_rows(drift_df, "column_name", "unfit_rows"))[YELLOW.pickup]
        == unparseable_count
    )


def test_unknown_codes_uses_exact_match_and_ignores_nulls(spark):
    flags_by_day = {1: "y", 2: "Y", 3: "y", 4: None}
    rows = [
        make_trip_on_day(day, store_and_fwd_flag=flag)
        for day, flag in flags_by_day.items()
    ]
    unknown_df = unknown_codes(create_df(spark, [*rows, make_trip(payment_type=0)]))
    assert collect_sorted_rows(
        unknown_df, "column_name", "value", "row_count", "day(last_date)"
    ) == [
        ("payment_type", "0", 1, 1),
        ("store_and_fwd_flag", "y", 2, 3),
    ]


def test_refund_matches_at_most_one_charge_with_same_trip_and_fare(spark):
    fares = {None: [10.0, 10.0, -10.0], 1: [7.0, -7.0, -7.0], 2: [5.0, -6.0], 3: [6.0]}
    rows = [
        make_trip(VendorID=vendor, fare_amount=fare)
        for vendor in fares
        for fare in fares[vendor]
    ]
    assert collect_sorted_rows(match_refunds(create_df(spark, rows))) == [
        ("yellow", MAY_1, 4, 2, 17.0)
    ]
