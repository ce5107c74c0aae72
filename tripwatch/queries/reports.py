"""Reporting queries over the processed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators import reports
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import TRIPS_CTE
from tripwatch.sources.feeds import METERED_FEEDS


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metered trip count, revenue and mean duration by feed, day and payment type."""
    return reports.roll_up_revenue(
        inputs.read_clean_feeds(spark, data_dir, METERED_FEEDS)
    )


REVENUE_ROLLUP_SQL = f"""{TRIPS_CTE}
SELECT (3 - grouping(dataset) - grouping(pickup_date) - grouping(payment_type))::INT AS level,
    dataset, pickup_date, payment_type, count(*) AS trips, sum(fare_amount) AS fare_total,
    sum(total_amount) AS revenue, avg(trip_duration) AS mean_minutes
FROM metered GROUP BY ROLLUP (dataset, pickup_date, payment_type) HAVING count(*) > 0"""


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each feed and month."""
    return reports.rank_top_routes(inputs.read_common_trips(spark, data_dir))


TOP_ROUTES_BY_MONTH_SQL = f"""{TRIPS_CTE},
    routes AS (
        SELECT dataset, year(pickup_at)::INT AS year, month(pickup_at)::INT AS month, pickup_zone,
            dropoff_zone, count(*) AS trips
        FROM trips WHERE pickup_at IS NOT NULL AND pickup_zone != 0 AND dropoff_zone != 0
        GROUP BY ALL)
SELECT dataset, year, month,
    (row_number() OVER (monthly ORDER BY trips DESC, pickup_zone, dropoff_zone))::INT AS route_rank,
    pickup_zone, dropoff_zone, trips, trips / sum(trips) OVER monthly AS share
FROM routes WINDOW monthly AS (PARTITION BY dataset, year, month) QUALIFY route_rank <= 10"""
