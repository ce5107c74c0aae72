"""Small test datasets. All data is synthetic, including the corrupt values."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators.history import METRIC_LOG_SCHEMA
from tripwatch.sources.feeds import FEEDS, YELLOW, Feed

MAY_1 = date(2024, 5, 1)
MORNING = datetime(2024, 5, 1, 8)
RULESET_SCHEMA = "ruleset_name STRING, dataset STRING, ruleset_json STRING"
DRIFTED_SCHEMA = """VendorID BIGINT, tpep_pickup_datetime STRING, tpep_dropoff_datetime STRING,
    passenger_count BIGINT, trip_distance DOUBLE, RatecodeID DOUBLE, store_and_fwd_flag STRING,
    PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE,
    mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE,
    total_amount DOUBLE, congestion_surcharge DOUBLE, airport_fee DOUBLE, booking_fee DOUBLE"""

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_DEFAULT_VALUES = {pa.int32(): 1, pa.float64(): 1.0, pa.string(): "N"}
_EDGE_CASE_VALUES = {
    pa.int32(): [None, None, 0, -1, 99, 2**31 - 1, -(2**31)],
    pa.float64(): [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        -7.5,
        100.0,
        4e5,
        400000.01,
        5e5,
        500000.01,
    ],
    pa.string(): [None, "", " ", " b1 ", "b1", "B1", "\tb1", "straße", "x" * 3000],
    pa.timestamp("us"): [None],
}
_INVALID_TIMESTAMPS = [
    "junk",
    "",
    "2024",
    "2024-02-30 08:00:00",
    "2024-05-01 08:00:00+02:00",
]


def parse_arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, ddl.split(","))
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = YELLOW.schema
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), parse_arrow_schema(schema)), schema
    )


def write(path: Path, rows: Iterable[dict], schema: str = YELLOW.schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), parse_arrow_schema(schema)), path)
    return str(path)


def make_trip(
    feed: Feed = YELLOW, at: datetime = MORNING, seconds: float = 600, **overrides
) -> dict:
    """Build a valid trip row for ``feed``, then apply the column ``overrides``."""
    row = {
        field.name: _DEFAULT_VALUES.get(field.type, at)
        for field in parse_arrow_schema(feed.schema)
    }
    return row | {feed.dropoff: at + timedelta(seconds=seconds)} | overrides


def make_trip_on_day(day: int, feed: Feed = YELLOW, **overrides) -> dict:
    """Build a valid trip row for the given day of May 2024 (day 0 is 30 April)."""
    return make_trip(feed, MORNING + timedelta(days=day - 1), **overrides)


def make_drifted_trip(row: dict, **overrides) -> dict:
    """Convert a yellow trip row to match ``DRIFTED_SCHEMA``."""
    timestamps = {
        name: row[name] and str(row[name]) for name in (YELLOW.pickup, YELLOW.dropoff)
    }
    return (
        row
        | timestamps
        | {"passenger_count": 1, "airport_fee": row["Airport_fee"]}
        | overrides
    )


def make_log_entry(
    entry_id: int, day: int | None, value: float | None, hour: int = 0, **overrides
) -> dict:
    """Build a metric log row with a run date ``day`` days after 1 May 2024."""
    return {
        "entry_id": entry_id,
        "context": "fleet",
        "dataset": "yellow",
        "run_date": None if day is None else MAY_1 + timedelta(days=day),
        "metric": "row_count",
        "column_name": None,
        "value": value,
        "published_at": MORNING + timedelta(hours=hour),
    } | overrides


def make_log_series(
    values: Iterable[float], first_day: int = 0, **labels
) -> list[dict]:
    """Build metric log rows for consecutive dates."""
    return [
        make_log_entry(day, day, value, **labels)
        for day, value in enumerate(values, first_day)
    ]


def write_empty_tables(output_dir: Path) -> str:
    for feed in FEEDS:
        write(output_dir / f"{feed.name}_trips.parquet", [], feed.schema)
    write(output_dir / "yellow_late_trips.parquet", [], DRIFTED_SCHEMA)
    write(output_dir / "published_metrics.parquet", [], METRIC_LOG_SCHEMA)
    write(output_dir / "quality_rulesets.parquet", [], RULESET_SCHEMA)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write tables with nulls, extreme values, duplicates and skew towards one route."""
    rng = random.Random(seed)
    rows_by_feed = {feed: _generate_edge_case_trips(rng, feed) for feed in FEEDS}
    for feed, rows in rows_by_feed.items():
        write(output_dir / f"{feed.name}_trips.parquet", rows, feed.schema)
    late_rows = _generate_edge_case_delivery(rng, rows_by_feed[YELLOW])
    write(output_dir / "yellow_late_trips.parquet", late_rows, DRIFTED_SCHEMA)
    write(
        output_dir / "published_metrics.parquet",
        _generate_edge_case_log(rng),
        METRIC_LOG_SCHEMA,
    )
    ruleset_json = json.dumps({"Rules": [{"RowCount": "> 5"}]})
    rulesets = [
        {"ruleset_name": "small", "dataset": "fhv", "ruleset_json": ruleset_json}
    ]
    write(output_dir / "quality_rulesets.parquet", rulesets, RULESET_SCHEMA)
    return str(output_dir)


def _generate_edge_case_trips(rng: random.Random, feed: Feed) -> list[dict]:
    rows = []
    for _ in range(500):
        day = rng.choice([-21, -14, -7, -2, -1, 0, 0, 0, 1, 2, 7, 10])
        time_offsets = [0, 86399.999999, 3600 * rng.randrange(24), rng.uniform(0, 8e4)]
        pickup = datetime(2024, 5, 1) + timedelta(
            days=day, seconds=rng.choice(time_offsets)
        )
        duration_seconds = rng.choice(
            [-60, 0, 0.4, 1, *(rng.uniform(60, 4000) for _ in range(20))]
        )
        row = make_trip(feed, pickup, duration_seconds)
        for field in parse_arrow_schema(feed.schema):
            if rng.random() < 0.12:
                row[field.name] = rng.choice(_EDGE_CASE_VALUES[field.type])
            elif field.type == pa.float64():
                row[field.name] = round(rng.lognormvariate(2, 1), 1)
            elif field.type == pa.int32():
                row[field.name] = rng.choice([1, 1, 1, 1, 1, 2, 3, 4])
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_edge_case_delivery(
    rng: random.Random, original_rows: list[dict]
) -> list[dict]:
    redelivered = rng.sample(original_rows, 80)
    corrected = [
        row | {"fare_amount": fare} for row in redelivered[:30] for fare in (11.0, 12.0)
    ]
    rows = [
        make_drifted_trip(row, booking_fee=rng.choice([None, nan, 2.0]))
        for row in redelivered + corrected
    ]
    rows += [
        make_drifted_trip(make_trip_on_day(day, VendorID=None)) for day in (1, 1, 2, 20)
    ]
    timestamps = [" 2024-05-01T07:00:00.25 ", *_INVALID_TIMESTAMPS]
    return rows + [
        make_drifted_trip(make_trip(), tpep_pickup_datetime=timestamp)
        for timestamp in timestamps
    ]


def _generate_edge_case_log(rng: random.Random) -> list[dict]:
    value_generators = {
        "flat": lambda day: 0.1,
        "zero": lambda day: 0.0,
        "negative": lambda day: rng.gauss(-50, 3),
        "weekly": lambda day: rng.gauss(100 + 30 * (day % 7), 2),
        "Weekly": lambda day: rng.gauss(100 if day < -10 else 300, 2),
        "short": lambda day: 5.0 if day > 15 else None,
    }
    rows = []
    for context, generate_value in value_generators.items():
        for column in (None, "", "fare_amount"):
            for day in [None, *range(-50, 20)]:
                if day in (3, 4) or (context == "zero" and day and day > 10):
                    continue
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                    edge_case_value = rng.choice([None, nan, inf, 0.0, 9000.0])
                    value = (
                        edge_case_value
                        if rng.random() < 0.08
                        else generate_value(day or 0)
                    )
                    labels = {"context": context, "column_name": column}
                    rows.append(
                        make_log_entry(
                            len(rows), day, value, rng.randrange(2), **labels
                        )
                    )
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    return rows
