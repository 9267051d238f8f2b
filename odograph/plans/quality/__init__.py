"""Data quality plans for the archive, topics and sinks."""

from pyspark.sql import DataFrame, SparkSession

from odograph.analytics import quality
from odograph.operators.messages import decode_events
from odograph.operators.sections import union_sections
from odograph.plans.inputs import read_raw_events
from odograph.schema import EVENT_FIELDS, FEED_FIELDS, MESSAGE_ID_FIELDS
from odograph.sources.tables import (
    DASHBOARD_TOPIC,
    POSITION_TOPIC,
    TRACKING_TABLE,
    read_table,
)

_DECLARED_FIELDS = {POSITION_TOPIC: EVENT_FIELDS, DASHBOARD_TOPIC: FEED_FIELDS}


def gps_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse position messages into typed events. Malformed messages yield all-null event fields."""
    events = decode_events(read_table(spark, data_dir, POSITION_TOPIC))
    return events.select(*MESSAGE_ID_FIELDS, *EVENT_FIELDS)


def cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped during cleaning, by vehicle and reason."""
    return quality.cleaning_outcomes(read_raw_events(spark, data_dir))


def event_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived events and flag conflicting reports."""
    return quality.deduplicate(read_raw_events(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, names and statuses that are spelling variants of a more frequent value."""
    fields = ("vehicle_id", "delivery_id", "driver_name", "status")
    return quality.spelling_variants(read_raw_events(spark, data_dir), fields)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types in both topics to detect schema drift."""
    profiles = {
        topic: quality.payload_profile(
            read_table(spark, data_dir, topic), declared_fields
        )
        for topic, declared_fields in _DECLARED_FIELDS.items()
    }
    return union_sections(profiles, "feed")


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion lag for the position topic."""
    return quality.ingest_lag(read_table(spark, data_dir, POSITION_TOPIC))


def tracker_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tracker's clock offset per day."""
    return quality.clock_offsets(read_table(spark, data_dir, POSITION_TOPIC))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in the captures of both topics."""
    gaps = {
        topic: quality.offset_gaps(read_table(spark, data_dir, topic))
        for topic in (POSITION_TOPIC, DASHBOARD_TOPIC)
    }
    return union_sections(gaps, "feed")


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing or duplicated in the dashboard feed or tracking table."""
    return quality.reconcile_sinks(
        read_table(spark, data_dir, DASHBOARD_TOPIC),
        read_table(spark, data_dir, TRACKING_TABLE),
    )
