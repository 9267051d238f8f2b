"""Dashboard panel queries over a snapshot of the enriched feed."""

from pyspark.sql import DataFrame, SparkSession

from odograph.analytics import dashboard
from odograph.operators.messages import decode_feed
from odograph.sources.tables import DASHBOARD_TOPIC, read_table


def _read_full_feed(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read all events, decoding ``fields`` plus ``speed``, which every panel needs."""
    return decode_feed(read_table(spark, data_dir, DASHBOARD_TOPIC), ["speed", *fields])


def _read_event_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.build_event_buffer(read_table(spark, data_dir, DASHBOARD_TOPIC))


def dashboard_message_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed into typed rows, coercing invalid values to null."""
    return decode_feed(read_table(spark, data_dir, DASHBOARD_TOPIC)).drop("kafka_time")


def dashboard_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key metrics for the full feed."""
    feed = _read_full_feed(spark, data_dir, "vehicle_id", "status", "delay_flag")
    return dashboard.key_metrics(feed).drop("buffered")


def dashboard_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution of the full feed."""
    return dashboard.status_shares(_read_full_feed(spark, data_dir, "status"))


def dashboard_delay_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of on-time and delayed events in the full feed."""
    return dashboard.delay_shares(_read_full_feed(spark, data_dir, "delay_flag"))


def dashboard_vehicle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed and delay statistics per vehicle over the full feed."""
    return dashboard.vehicle_stats(
        _read_full_feed(spark, data_dir, "vehicle_id", "delay_flag")
    )


def dashboard_speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin speed histogram of the full feed."""
    return dashboard.speed_histogram(_read_full_feed(spark, data_dir))


def dashboard_geo_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre and extent of the positions in the full feed."""
    return dashboard.geo_spread(
        _read_full_feed(spark, data_dir, "latitude", "longitude")
    )


def dashboard_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event rate and mean speed per minute over the full feed."""
    return dashboard.minute_trend(
        _read_full_feed(spark, data_dir, "vehicle_id", "timestamp")
    )


def dashboard_vehicle_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten vehicles in the feed's latest 1,000 events."""
    return dashboard.vehicle_panel(_read_event_buffer(spark, data_dir))


def dashboard_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map points from the feed's latest 1,000 events."""
    return dashboard.map_points(_read_event_buffer(spark, data_dir))


def dashboard_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's 20 most recently received events."""
    return dashboard.latest_events(_read_event_buffer(spark, data_dir))
