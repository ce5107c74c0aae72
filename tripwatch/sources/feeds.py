"""Definitions of the four trip feeds, and feed detection by marker column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

DATE_KEYS = ("year", "month", "day")
DATE_KEYS_SCHEMA = "year INT, month INT, day INT"


class UnknownFeedError(ValueError):
    """Raised when the input has none of the columns that identify a feed."""


@dataclass(frozen=True)
class Feed:
    """Schema and metadata for one type of trip record.

    ``marker`` is the column that identifies the feed, and ``schema`` is its declared DDL schema.
    Only ``metered`` feeds include taximeter charges, and only they are repaired and filtered.
    """

    name: str
    marker: str
    pickup: str
    dropoff: str
    metered: bool
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def table_name(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def clean_schema(self) -> str:
        """The declared schema followed by the columns added during cleaning."""
        duration_ddl = "trip_duration DOUBLE, " if self.metered else ""
        return f"{self.schema}, {duration_ddl}{DATE_KEYS_SCHEMA}"


# The published feed schemas, preserving each source's column order and casing.
YELLOW = Feed(
    name="yellow",
    marker="tpep_pickup_datetime",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    metered=True,
    schema="""
        VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ,
        passenger_count DOUBLE, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING,
        PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE,
        mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE,
        total_amount DOUBLE, congestion_surcharge DOUBLE, Airport_fee DOUBLE""",
)
GREEN = Feed(
    name="green",
    marker="lpep_pickup_datetime",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    metered=True,
    schema="""
        VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ,
        store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT,
        passenger_count DOUBLE, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE,
        mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE,
        improvement_surcharge DOUBLE, total_amount DOUBLE, payment_type INT, trip_type INT,
        congestion_surcharge DOUBLE""",
)
FHVH = Feed(
    name="fhvh",
    marker="hvfhs_license_num",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    metered=False,
    schema="""
        hvfhs_license_num STRING, dispatching_base_num STRING, originating_base_num STRING,
        request_datetime TIMESTAMP_NTZ, on_scene_datetime TIMESTAMP_NTZ,
        pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, PULocationID INT,
        DOLocationID INT, trip_miles DOUBLE, trip_time INT, base_passenger_fare DOUBLE,
        tolls DOUBLE, bcf DOUBLE, sales_tax DOUBLE, congestion_surcharge DOUBLE,
        airport_fee DOUBLE, tips DOUBLE, driver_pay DOUBLE, shared_request_flag STRING,
        shared_match_flag STRING, access_a_ride_flag STRING, wav_request_flag STRING,
        wav_match_flag STRING""",
)
FHV = Feed(
    name="fhv",
    marker="pickup_datetime",
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    metered=False,
    schema="""
        dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ,
        PUlocationID INT, DOlocationID INT, SR_Flag STRING, Affiliated_base_number STRING""",
)

# In detection order: FHVH must precede FHV because it also has FHV's marker column.
FEEDS = (YELLOW, GREEN, FHVH, FHV)
METERED_FEEDS = (YELLOW, GREEN)
FOR_HIRE_FEEDS = (FHVH, FHV)
PRICED_FEEDS = (YELLOW, GREEN, FHVH)


def detect_dataset(df: DataFrame) -> Feed:
    """Detect a raw or cleaned feed by its marker column (case-sensitive). Reads no rows."""
    columns = df.columns
    for feed in FEEDS:
        if feed.marker in columns:
            return feed
    markers = ", ".join(feed.marker for feed in FEEDS)
    raise UnknownFeedError(
        f"not a known trip feed: it has none of the columns {markers}"
    )
