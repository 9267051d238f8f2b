"""Delivery lifecycle queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from odograph.analytics import deliveries, tracks
from odograph.plans.inputs import read_timed_events, timed_points


def delivery_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per delivery, covering its first event through its confirmation."""
    return deliveries.delivery_lifecycles(read_timed_events(spark, data_dir))


def delivery_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each delivery spent in each status."""
    return deliveries.status_periods(read_timed_events(spark, data_dir))


def delivery_status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status sequences that deliveries follow."""
    return deliveries.status_paths(read_timed_events(spark, data_dir))


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ETA error against actual delivery times."""
    return deliveries.eta_accuracy(read_timed_events(spark, data_dir))


def concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent deliveries per hour."""
    return deliveries.hourly_concurrency(read_timed_events(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed deliveries and their durations by origin and destination zone."""
    return deliveries.origin_destination_flows(timed_points(spark, data_dir))


def delivery_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare driven and straight-line distance for each confirmed delivery."""
    return tracks.detours(timed_points(spark, data_dir))
