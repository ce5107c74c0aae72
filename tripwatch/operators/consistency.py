"""Cross-column and allowed-value checks that range and completeness rules cannot express."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, find_field, named_exprs
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import is_finite
from tripwatch.functions.times import seconds_between
from tripwatch.operators.cleaning import cast_timestamps
from tripwatch.operators.trips import with_feed_and_date
from tripwatch.sources.feeds import detect_dataset

# Components of a metered trip's total. The last two are each specific to one feed.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "ehail_fee",
)
TIMELINE_COLUMNS = (
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
)

# Allowed values for each code column.
_YES_OR_NO = ("Y", "N")
KNOWN_CODES = {
    "RatecodeID": (1, 2, 3, 4, 5, 99),
    "payment_type": (1, 2, 3, 4),
    "trip_type": (1, 2),
    "store_and_fwd_flag": _YES_OR_NO,
    "shared_request_flag": _YES_OR_NO,
    "shared_match_flag": _YES_OR_NO,
    "access_a_ride_flag": _YES_OR_NO,
    "wav_request_flag": _YES_OR_NO,
    "wav_match_flag": _YES_OR_NO,
}


def check_totals(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Reconcile clean metered trip totals against their summed charges, per pickup date and vendor."""
    columns = detect_dataset(trips).columns
    charges_sql = " + ".join(
        f"coalesce(nanvl({name}, 0), 0)" for name in CHARGE_COLUMNS if name in columns
    )
    # Spark orders NaN above every number, so a non-finite difference also counts as a mismatch.
    is_mismatch = f"gap > {double_literal(tolerance)}"
    return (
        with_feed_and_date(trips, "pickup_date")
        .transform(
            derive, vendor_id="VendorID", gap=f"abs(total_amount - ({charges_sql}))"
        )
        .groupBy("dataset", "pickup_date", "vendor_id")
        .agg(
            *named_exprs(
                trips="count(*)",
                mismatched_trips=f"count_if({is_mismatch})",
                gap_total=f"sum(IF({is_mismatch} AND {is_finite('gap')}, gap, 0))",
            )
        )
    )


def check_timelines(trips: DataFrame, tolerance_seconds: int = 1) -> DataFrame:
    """Count high-volume trips with inconsistent or missing timestamps, per licensee and pickup date."""
    elapsed_seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    agg_exprs = named_exprs(
        trips="count(*)",
        request_after_pickup="count_if(request_datetime > pickup_datetime)",
        scene_after_pickup="count_if(on_scene_datetime > pickup_datetime)",
        dropoff_not_after_pickup="count_if(dropoff_datetime <= pickup_datetime)",
        trip_time_mismatch=f"count_if(abs(trip_time - {elapsed_seconds}) > {tolerance_seconds})",
        missing_times=f"count_if({' OR '.join(f'{name} IS NULL' for name in TIMELINE_COLUMNS)})",
    )
    dated_trips = with_feed_and_date(
        cast_timestamps(trips, TIMELINE_COLUMNS), "pickup_date"
    )
    return dated_trips.groupBy("hvfhs_license_num", "pickup_date").agg(*agg_exprs)


def unknown_codes(
    raw: DataFrame, known: Mapping[str, Sequence] = KNOWN_CODES
) -> DataFrame:
    """Return each unknown value in the code columns, with its ``row_count`` and date range.

    Cleaning only fills missing codes, so misspelled or new codes reach the tables undetected.
    Entries in ``known`` are ignored for columns that are not in the feed.
    """
    feed = detect_dataset(raw)
    unknown_code_exprs = [
        F.when(~F.col(name).isin(*codes), F.col(name).cast("string")).alias(name)
        for name, codes in known.items()
        if find_field(raw.schema, name)
    ]
    if not unknown_code_exprs:
        raise ValueError(f"no codes are known for any column of {feed.name} trips")
    agg_exprs = named_exprs(
        row_count="count(*)", first_date="min(run_date)", last_date="max(run_date)"
    )
    return (
        with_feed_and_date(raw)
        .select("dataset", "run_date", *unknown_code_exprs)
        .unpivot(["dataset", "run_date"], None, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("dataset", "column_name", "value")
        .agg(*agg_exprs)
    )
