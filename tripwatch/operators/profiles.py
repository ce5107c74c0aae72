"""Profile raw feeds as delivered, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tripwatch.functions.casts import can_cast_losslessly
from tripwatch.functions.frames import (
    get_double_columns,
    find_field,
    named_exprs,
    find_new_fields,
)
from tripwatch.functions.literals import quoted, text_literal
from tripwatch.functions.numbers import is_finite
from tripwatch.operators.checks import rule_is_complete
from tripwatch.operators.cleaning import with_trip_times
from tripwatch.operators.evaluation import evaluate_by_day
from tripwatch.operators.trips import with_feed_and_date
from tripwatch.sources.feeds import detect_dataset


def describe_feed(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of the feed's name, size and pickup time range."""
    feed = detect_dataset(raw)
    return with_trip_times(raw).agg(
        *named_exprs(
            dataset=text_literal(feed.name),
            pickup_column=text_literal(find_field(raw.schema, feed.pickup).name),
            dropoff_column=text_literal(find_field(raw.schema, feed.dropoff).name),
            column_count=str(len(raw.columns)),
            row_count="count(*)",
            undated_rows=f"count_if({feed.pickup} IS NULL)",
            first_pickup=f"min({feed.pickup})",
            last_pickup=f"max({feed.pickup})",
        )
    )


def compare_layout(raw: DataFrame) -> DataFrame:
    """Report per-column schema drift between raw data and its feed's declared schema.

    ``status`` is ``same``, ``respelled``, ``retyped``, ``missing`` or ``added``. ``unfit_rows``
    counts values that cannot be cast losslessly to the declared type. On load, an unparseable
    pickup or drop-off time becomes null; any other such value fails the load.
    """
    feed = detect_dataset(raw)
    expected_schema = StructType.fromDDL(feed.schema)
    field_pairs = [
        (field, find_field(raw.schema, field.name)) for field in expected_schema
    ]
    field_pairs += [
        (None, field) for field in find_new_fields(raw.schema, expected_schema)
    ]
    structs_sql = ", ".join(_compare_column(*pair) for pair in field_pairs)
    return raw.agg(
        *named_exprs(row_count="count(*)", compared=f"array({structs_sql})")
    ).selectExpr(f"'{feed.name}' AS dataset", "inline(compared)", "row_count")


def column_completeness(raw: DataFrame) -> DataFrame:
    """Evaluate the completeness rule for every column, per pickup date."""
    return evaluate_by_day(
        [raw], [rule_is_complete(name) for name in raw.columns]
    ).selectExpr(
        "dataset",
        "run_date",
        "column_name",
        "row_count",
        "row_count - tally AS null_rows",
        "value AS completeness",
        "outcome",
    )


def profile_numbers(raw: DataFrame) -> DataFrame:
    """Return null and non-finite counts and exact finite-value statistics per double column.

    All columns are profiled in a single scan. The exact distinct count shuffles each column by
    value, and the other statistics are carried through that shuffle as partial aggregates.
    """
    columns = get_double_columns(raw)
    values = raw.selectExpr(f"array({', '.join(map(quoted, columns))}) AS amounts")
    # Add an all-null row so that empty input still yields a profile; null_rows subtracts it.
    null_row = raw.sparkSession.sql(
        f"SELECT array_repeat(double(NULL), {len(columns)})"
    )
    statistics = {
        "null_rows": "count(*) - count(value) - 1",
        "nonfinite_rows": "count(value) - count(finite)",
        "finite_rows": "count(finite)",
        "negative_rows": "count_if(finite < 0)",
        "distinct_values": "count(DISTINCT finite)",
        "min_value": "min(finite)",
        "max_value": "max(finite)",
        "mean_value": "avg(finite)",
        "stddev_value": "stddev_samp(finite)",
    }
    return (
        values.union(null_row)
        .selectExpr("posexplode(amounts) AS (position, value)")
        .selectExpr("*", f"IF({is_finite('value')}, value, NULL) AS finite")
        .groupBy("position")
        .agg(*named_exprs(**statistics))
        .selectExpr(
            f"'{detect_dataset(raw).name}' AS dataset",
            f"array({', '.join(map(text_literal, columns))})[position] AS column_name",
            *statistics,
        )
    )


def count_repeated_rows(raw: DataFrame) -> DataFrame:
    """Count exact duplicate rows per pickup date, to distinguish redelivered data from growth.

    Rows are compared on all columns, not by hash. Map-side aggregation combines duplicates within
    each input split before the shuffle, so heavily duplicated rows do not create a hot key.
    """
    row_counts = raw.groupBy(*map(quoted, raw.columns)).agg(
        *named_exprs(_copies="count(*)")
    )
    agg_exprs = named_exprs(
        row_count="sum(_copies)",
        distinct_rows="count(*)",
        max_copies="max(_copies)",
        surplus_share="(sum(_copies) - count(*)) / sum(_copies)",
    )
    return (
        with_feed_and_date(row_counts, "pickup_date")
        .groupBy("dataset", "pickup_date")
        .agg(*agg_exprs)
    )


def _compare_column(expected: StructField | None, actual: StructField | None) -> str:
    invalid_count_sql = "0L"
    if expected is None or actual is None:
        status = "missing" if actual is None else "added"
    elif expected.dataType == actual.dataType:
        status = "same" if expected.name == actual.name else "respelled"
    else:
        status = "retyped"
        invalid_count_sql = (
            f"count_if(NOT {can_cast_losslessly(actual, expected.dataType)})"
        )
    expected_type, actual_type = (
        text_literal(field.dataType.simpleString()) if field else "string(NULL)"
        for field in (expected, actual)
    )
    return f"""({text_literal((actual or expected).name)} AS column_name, '{status}' AS status,
        {expected_type} AS declared_type, {actual_type} AS delivered_type,
        {invalid_count_sql} AS unfit_rows)"""
