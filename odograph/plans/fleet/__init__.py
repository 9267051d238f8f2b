"""Enriched events and fleet-wide metrics over the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from odograph.analytics import fleet
from odograph.operators.prepare import with_time_parts
from odograph.plans.inputs import (
    read_cleaned_events,
    read_enriched_events,
    read_raw_events,
    read_timed_events,
)
from odograph.schema import EVENT_FIELDS


def event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned events enriched with a delay flag, ETA and type tag."""
    return read_enriched_events(spark, data_dir)


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time, hour, weekday, date and minute in UTC."""
    return with_time_parts(read_raw_events(spark, data_dir)).drop(*EVENT_FIELDS)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide speed, position and ETA statistics, and distinct counts."""
    return fleet.summary(read_enriched_events(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and averages per status, most frequent first."""
    statuses = fleet.status_breakdown(read_enriched_events(spark, data_dir))
    return statuses.orderBy(desc("count"), "status")


def delay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means and medians of delayed and on-time events."""
    return fleet.delay_comparison(read_enriched_events(spark, data_dir))


def vehicle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate updates, speeds and delays per vehicle and driver, by descending update count."""
    vehicles = fleet.vehicle_performance(read_enriched_events(spark, data_dir))
    return vehicles.orderBy(desc("total_updates"), "vehicle_id", "driver_name")


def status_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the previous and next status of its delivery."""
    return fleet.add_adjacent_statuses(read_cleaned_events(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between statuses, most frequent first."""
    transitions = fleet.status_transitions(read_cleaned_events(spark, data_dir))
    return transitions.orderBy(desc("transition_count"), "prev_status", "status")


def spatial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre, extent and spread of all positions."""
    return fleet.spatial_spread(read_cleaned_events(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, mean speed and delays per hour of day."""
    return fleet.hourly(read_enriched_events(spark, data_dir)).orderBy("hour_of_day")


def safety_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speeding and low-speed events, and the vehicles that exceeded 100 km/h."""
    return fleet.safety(read_cleaned_events(spark, data_dir))


def deliveries_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery updates per five-minute event-time window."""
    return fleet.window_counts(read_timed_events(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by date and hour, by date, by weekday and hour, and in total."""
    return fleet.calendar_rollup(read_timed_events(spark, data_dir))
