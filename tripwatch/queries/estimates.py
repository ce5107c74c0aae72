"""Queries based on sketches, samples and trained models. Results are approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import union_all
from tripwatch.models import fares, forecast, rarity, zones
from tripwatch.operators import sampling, sketches
from tripwatch.operators.checks import STRICT_FARE_RULE
from tripwatch.operators.trips import common_columns
from tripwatch.plans.stored_rulesets import recommend_ruleset
from tripwatch.queries import inputs
from tripwatch.sources.catalog import save_table
from tripwatch.sources.feeds import FEEDS, METERED_FEEDS, PRICED_FEEDS, YELLOW
from tripwatch.sources.warehouse import Warehouse


def approx_distinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per feed and day, then estimate daily, weekly and all-time distinct routes."""
    sketch_df = sketches.build_route_sketches(inputs.read_common_trips(spark, data_dir))
    return sketches.estimate_distinct_routes(
        save_table(sketch_df, Warehouse.scratch(spark), "route_summaries")
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of metered fares, distances and durations for monitoring."""
    clean_dfs = inputs.read_clean_feeds(spark, data_dir, METERED_FEEDS)
    return union_all(map(sketches.daily_quantiles, clean_dfs))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in each raw amount or measure to detect defaults and stuck meters."""
    return inputs.apply_to_feeds(
        spark, data_dir, PRICED_FEEDS, sketches.frequent_values
    )


def sampled_rule_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily audit sample of yellow trips and estimate strict fare rule compliance."""
    sample = sampling.sample_days(inputs.read_clean(spark, data_dir, YELLOW))
    stored_sample = save_table(sample, Warehouse.scratch(spark), "audit_sample")
    return sampling.estimate_compliance(stored_sample, STRICT_FARE_RULE)


def forecast_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit level and weekly seasonality per published series; flag later out-of-bounds values."""
    return forecast.forecast_bounds(
        inputs.read_published_points(spark, data_dir), inputs.TRAINING_END
    )


def recommend_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and store a range rule for every amount and measure, and test it on later trips."""
    warehouse = Warehouse.scratch(spark)

    def recommend_for_feed(raw_df: DataFrame) -> DataFrame:
        return recommend_ruleset(raw_df, inputs.TRAINING_END, warehouse)

    return inputs.apply_to_feeds(spark, data_dir, PRICED_FEEDS, recommend_for_feed)


def fare_model_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yellow fare model on the training period and flag outliers among later trips."""
    trips = inputs.read_clean(spark, data_dir, YELLOW)
    is_training = f"{YELLOW.pickup} < TIMESTAMP_NTZ '{inputs.TRAINING_END}'"
    model = fares.fit_fares(trips.filter(is_training))
    return fares.flag_fares(trips.filter(f"NOT {is_training}"), model).selectExpr(
        f"{YELLOW.pickup} AS pickup_at",
        f"{YELLOW.dropoff} AS dropoff_at",
        "PULocationID AS pickup_zone",
        "DOLocationID AS dropoff_zone",
        "fare_amount",
        "expected_fare",
        "is_outlier",
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by hourly profile and report each zone's distance from its cluster."""
    trips = inputs.apply_to_feeds(spark, data_dir, FEEDS, common_columns)
    return zones.cluster_profiles(zones.build_hourly_profiles(trips)).drop("profile")


def learned_trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-feed anomaly score and explanation for every raw row of the priced feeds."""
    raw_dfs = inputs.read_raw_feeds(spark, data_dir, PRICED_FEEDS)
    features = union_all(map(rarity.trip_features, raw_dfs)).drop("vendor_id", "base")
    return rarity.score_trips(features, rarity.fit_rarity_model(features))
