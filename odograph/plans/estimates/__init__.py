"""Approximate aggregations over the archive, using bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from odograph.analytics import sketches
from odograph.plans.inputs import read_raw_events, read_timed_events
from odograph.storage import materialize


def approx_rolling_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and deliveries per day and trailing week from daily sketches."""
    daily_sketches = materialize(
        sketches.daily_sketches(read_timed_events(spark, data_dir)), "daily-sketches"
    )
    return sketches.rolling_distinct_counts(daily_sketches)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and ETA quantiles per status and hour of day."""
    return sketches.speed_quantiles(read_timed_events(spark, data_dir))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or placeholder ids that account for more than 1% of the archive."""
    id_columns = ("vehicle_id", "delivery_id", "driver_name")
    return sketches.frequent_values(read_raw_events(spark, data_dir), id_columns)
