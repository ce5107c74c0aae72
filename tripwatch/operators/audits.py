"""Audit the cleaning of a raw metered feed: dropped rows, repairs and the issues they mask."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwatch.functions.frames import derive, find_field, join_null_safe, named_exprs
from tripwatch.operators.checks import (
    COMPLETENESS,
    DISTINCT_COUNT,
    FARE_RULE,
    RANGE_COMPLIANCE,
    ROW_COUNT,
    VENDOR_RULE,
)
from tripwatch.operators.cleaning import (
    CLAMPED_COLUMNS,
    fill_and_clamp_values,
    repairable_columns,
    with_drop_reason,
)
from tripwatch.operators.trips import get_trip_key_columns, with_feed_and_date
from tripwatch.session import broadcast_if_small, materialize_table
from tripwatch.sources.feeds import detect_dataset


def get_dropped_trips(raw: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops, unrepaired, each with its drop ``reason``."""
    return with_drop_reason(raw).filter("reason IS NOT NULL")


def reconcile(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count raw rows, dropped rows by reason, and ``loaded`` rows per pickup date.

    Source and target are counted independently, so lost or duplicated rows show up as a mismatch.
    """
    keys = ("dataset", "pickup_date")
    source_df = with_feed_and_date(with_drop_reason(raw), "pickup_date").selectExpr(
        *keys, "reason", "false AS is_loaded"
    )
    target_df = loaded.selectExpr(
        f"'{detect_dataset(loaded).name}' AS dataset",
        "make_date(year, month, day) AS pickup_date",
        "NULL AS reason",
        "true AS is_loaded",
    )
    counts = named_exprs(
        raw_rows="count_if(NOT is_loaded)",
        fare_too_high="count_if(reason = 'fare_too_high')",
        missing_time="count_if(reason = 'missing_time')",
        bad_duration="count_if(reason = 'bad_duration')",
        loaded_rows="count_if(is_loaded)",
    )
    return source_df.unionByName(target_df).groupBy(*keys).agg(*counts)


def count_repairs(raw: DataFrame) -> DataFrame:
    """Count filled and zero-clamped values in retained trips per pickup date and repairable column."""
    repair_exprs = []
    for name in repairable_columns(detect_dataset(raw)):
        field = find_field(raw.schema, name)
        if field is None:
            raise ValueError(f"the column {name} is missing")
        may_be_nan = field.dataType.typeName() in ("double", "float")
        is_missing = (
            f"{name} IS NULL OR isnan({name})" if may_be_nan else f"{name} IS NULL"
        )
        clamped_count = f"count_if({name} < 0)" if name in CLAMPED_COLUMNS else "0L"
        repair_exprs.append(
            f"('{field.name}' AS column_name, count_if({is_missing}) AS filled, {clamped_count} AS clamped)"
        )
    return (
        with_feed_and_date(
            with_drop_reason(raw).filter("reason IS NULL"), "pickup_date"
        )
        .groupBy("dataset", "pickup_date")
        .agg(
            *named_exprs(trips="count(*)", repairs=f"array({', '.join(repair_exprs)})")
        )
        .selectExpr("dataset", "pickup_date", "trips", "inline(repairs)")
        .select("dataset", "pickup_date", "column_name", "trips", "filled", "clamped")
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match refunds in retained trips to the charges they cancel, aggregated by pickup date.

    A refund repeats a trip with its fare negated. Cleaning turns it into a second, zero-fare trip
    and keeps the original charge, so the day's fares are overstated by ``cancelled_fares``. Refunds
    and charges are counted per trip key and fare, then matched one-to-one.
    """
    join_keys = [*get_trip_key_columns(detect_dataset(raw)), "fare"]
    valid_df = derive(
        with_drop_reason(raw).filter("reason IS NULL"), fare="abs(fare_amount)"
    )
    refunds = materialize_table(
        valid_df.filter("fare_amount < 0")
        .groupBy(*join_keys)
        .agg(*named_exprs(refunds="count(*)"))
    )
    refunded = join_null_safe(
        valid_df, broadcast_if_small(refunds), join_keys, "left_semi"
    )
    charges = (
        refunded.filter("fare_amount > 0")
        .groupBy(*join_keys)
        .agg(*named_exprs(charges="count(*)"))
    )
    matched_count = "least(refunds, coalesce(charges, 0))"
    summary_exprs = named_exprs(
        refunds="sum(refunds)",
        matched_refunds=f"sum({matched_count})",
        cancelled_fares=f"sum(IF(charges > 0, {matched_count} * fare, 0))",
    )
    trips = with_feed_and_date(
        join_null_safe(refunds, charges, join_keys, "left"), "pickup_date"
    )
    return trips.groupBy("dataset", "pickup_date").agg(*summary_exprs)


def compare_raw_and_clean(raw: DataFrame) -> DataFrame:
    """Compute each default metric's ``raw_value`` and ``clean_value`` per pickup date."""
    annotated_df = with_drop_reason(raw).selectExpr(
        "*",
        "reason IS NULL AS kept",
        f"{FARE_RULE.row_condition()} AS raw_fare_complies",
        "PULocationID AS raw_zone",
    )
    # Pre-aggregate by zone so that the two distinct counts process only a few rows.
    zone_counts = (
        with_feed_and_date(fill_and_clamp_values(annotated_df, detect_dataset(raw)))
        .filter("run_date IS NOT NULL")
        .groupBy(
            "dataset",
            "run_date",
            "kept",
            "raw_zone",
            *named_exprs(clean_zone="PULocationID"),
        )
        .agg(
            *named_exprs(
                trips="count(*)",
                raw_fares="count_if(raw_fare_complies)",
                clean_fares=f"count_if({FARE_RULE.row_condition()})",
                vendors=f"count_if({VENDOR_RULE.row_condition()})",
            )
        )
    )
    clean_count = "sum(trips) FILTER (WHERE kept)"
    metrics = {
        ROW_COUNT: ("sum(trips)", f"coalesce({clean_count}, 0)"),
        RANGE_COMPLIANCE: (
            "sum(raw_fares) / sum(trips)",
            f"sum(clean_fares) FILTER (WHERE kept) / {clean_count}",
        ),
        COMPLETENESS: (
            "sum(vendors) / sum(trips)",
            f"sum(vendors) FILTER (WHERE kept) / {clean_count}",
        ),
        DISTINCT_COUNT: (
            "count(DISTINCT raw_zone)",
            "count(DISTINCT clean_zone) FILTER (WHERE kept)",
        ),
    }
    metric_structs = ", ".join(
        f"('{metric}' AS metric, double({raw_expr}) AS raw_value, double({clean_expr}) AS clean_value)"
        for metric, (raw_expr, clean_expr) in metrics.items()
    )
    daily_df = zone_counts.groupBy("dataset", "run_date").agg(
        *named_exprs(metrics=f"array({metric_structs})")
    )
    return daily_df.selectExpr("dataset", "run_date", "inline(metrics)")
