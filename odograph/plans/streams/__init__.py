"""Plans that run the streaming jobs over a captured topic in a scratch folder.

Each plan replays the whole capture and returns the job's final output.
"""

from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    json_object_keys,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from odograph.functions import times
from odograph.functions.columns import alias_columns
from odograph.operators.messages import with_payload
from odograph.operators.sections import SECTION_COLUMN, union_sections
from odograph.plans.inputs import read_cleaned_events
from odograph.schema import FEED_EVENT_SCHEMA, MESSAGE_ID_FIELDS
from odograph.session import default_settings
from odograph.settings import create_sinks
from odograph.sinks.reports import ReportSink
from odograph.sinks.tables import BATCH_ID
from odograph.sinks.topics import FeedSink, FolderTopic
from odograph.sinks.tracking import ExistingFolderSink, FolderTrackingSink
from odograph.sources.tables import TRACKING_TABLE, read_table, table_path
from odograph.storage import new_scratch_path, size_in_bytes, temporary_folder
from odograph.streaming import aggregates, deliveries, vehicles
from odograph.streaming.archive import ArchiveJob
from odograph.streaming.dashboard import LiveDashboard
from odograph.streaming.deduplication import DeduplicationJob
from odograph.streaming.fanout import Fanout
from odograph.streaming.job import StreamJob
from odograph.streaming.replay import get_batch_bytes, daily_steps, replay

Job = TypeVar("Job", bound=StreamJob)

_PARTITION_BYTES = 32 * 2**20


def _replay(job: Job, data_dir: str, step: Column | None = None) -> Job:
    spark = job.spark
    capture_path = table_path(data_dir, job.topic)
    # Spark cannot coalesce streaming state partitions, so the default of 200 is rarely appropriate.
    partitions_by_size = (
        min(size_in_bytes(spark, capture_path), get_batch_bytes(spark))
        // _PARTITION_BYTES
    )
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    shuffle_conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
    with default_settings(spark, shuffle_conf), temporary_folder(
        spark, "replay"
    ) as staging_dir:
        replay(job, capture_path, staging_dir, step)
    return job


def _run_job(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _replay(job_type(spark, new_scratch_path(spark, "job")), data_dir).result()


def gps_stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with all its sinks and return summary metrics for each sink's output."""
    folder = new_scratch_path(spark, "fanout")
    settings = {
        "REPORT_DIR": f"{folder}/reports",
        "TRACKING_DIR": f"{folder}/tracking",
        "FEED_DIR": f"{folder}/feed",
    }
    _replay(Fanout(spark, folder, create_sinks(spark, settings, folder)), data_dir)

    reports_df = ReportSink(spark, settings["REPORT_DIR"]).read(
        "total_events bigint, average_speed double, max_eta_minutes double,"
        " delay_flag boolean, count bigint"
    )
    # Only these sections contain the metrics; the others grow with fleet size in every batch.
    reports_df = reports_df.filter(col(SECTION_COLUMN).isin("summary", "delay_metrics"))
    tracking_df = FolderTrackingSink(spark, settings["TRACKING_DIR"]).read()
    payload_schema = StructType(
        [FEED_EVENT_SCHEMA[name] for name in ("speed", "delay_flag", "eta_minutes")]
    )
    feed_df = with_payload(
        FolderTopic(spark, settings["FEED_DIR"]).read(), payload_schema
    )

    event_metrics = (lit(1), col("delay_flag").cast("long"), "speed", "eta_minutes")
    metrics_by_sink = {
        ReportSink.name: reports_df.select(
            "total_events",
            when(col("delay_flag"), col("count")),
            col("total_events") * col("average_speed"),
            "max_eta_minutes",
        ),
        FolderTrackingSink.name: tracking_df.select(*event_metrics),
        FeedSink.name: feed_df.select("payload.*").select(*event_metrics),
    }
    aggregations = {
        "events": coalesce(F.sum("events"), lit(0)),
        "delayed_events": coalesce(F.sum("delayed"), lit(0)),
        "avg_speed": F.sum("speed_sum") / F.sum("events"),
        "max_eta_minutes": F.max("eta"),
    }
    summaries = {
        sink: df.toDF("events", "delayed", "speed_sum", "eta").agg(
            *alias_columns(aggregations)
        )
        for sink, df in metrics_by_sink.items()
    }
    return union_sections(summaries, "sink")


def micro_batch_metrics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a metrics report for each daily micro-batch and return one summary row per report."""
    folder = new_scratch_path(spark, "reports")
    sink = ReportSink(spark, f"{folder}/reports")
    _replay(Fanout(spark, folder, [sink]), data_dir, step=daily_steps())

    reports_df = sink.read(
        "first_arrival timestamp, total_events bigint, average_speed double,"
        " unique_vehicles bigint, delay_flag boolean, count bigint, speeding_events bigint,"
        " center_latitude double, transition_count bigint"
    )
    aggregations = {
        "batch_day": times.utc_date(F.max("first_arrival")),
        "total_events": F.max("total_events"),
        "average_speed": F.max("average_speed"),
        "unique_vehicles": F.max("unique_vehicles"),
        "status_groups": count_if(col(SECTION_COLUMN) == "status_breakdown"),
        "vehicle_groups": count_if(col(SECTION_COLUMN) == "vehicle_performance"),
        "delayed_events": F.sum(when(col("delay_flag"), col("count")).otherwise(0)),
        "speeding_events": F.max("speeding_events"),
        "center_latitude": F.max("center_latitude"),
        "hour_groups": count_if(col(SECTION_COLUMN) == "time_based_metrics"),
        "transitions": coalesce(F.sum("transition_count"), lit(0)),
    }
    return reports_df.groupBy(BATCH_ID).agg(*alias_columns(aggregations)).drop(BATCH_ID)


def tracking_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid events into an empty tracking table and return its rows."""
    folder = new_scratch_path(spark, "tracking")
    sink = FolderTrackingSink(spark, f"{folder}/table")
    _replay(Fanout(spark, folder, [sink]), data_dir)
    return sink.read()


def existing_tracking_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid events into a copy of the existing tracking table and return all its rows."""
    folder = new_scratch_path(spark, "tracking")
    sink = ExistingFolderSink(spark, f"{folder}/table", staging=f"{folder}/staging")
    read_table(spark, data_dir, TRACKING_TABLE).write.parquet(sink.folder)
    _replay(Fanout(spark, folder, [sink], required=[sink.name]), data_dir)
    return sink.read()


def dashboard_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid events to the dashboard topic and return the JSON payloads."""
    folder = new_scratch_path(spark, "feed")
    topic = FolderTopic(spark, f"{folder}/topic")
    _replay(Fanout(spark, folder, [FeedSink(topic)]), data_dir)
    payloads = topic.read().select(
        *MESSAGE_ID_FIELDS, col("value").cast("string").alias("payload")
    )
    return payloads.withColumn("field_count", size(json_object_keys("payload")))


def dashboard_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard panels from the enriched feed and return the final key metrics."""
    job = LiveDashboard(spark, new_scratch_path(spark, "dashboard"))
    return _replay(job, data_dir).panel("key_metrics")


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's raw events and return them with their assigned ids."""
    return _run_job(ArchiveJob, spark, data_dir)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per five-minute window, updating the counts when late events arrive."""
    return _run_job(aggregates.WindowCounts, spark, data_dir)


def stream_sliding_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, speed and delay rate per status over a 15-minute sliding window."""
    return _run_job(aggregates.SlidingDelayRate, spark, data_dir)


def stream_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per status."""
    return _run_job(aggregates.StatusTotals, spark, data_dir)


def stream_approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active vehicles, deliveries and drivers per hour."""
    return _run_job(aggregates.ActiveFleet, spark, data_dir)


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute trend, emitting each window once, ten minutes after it ends."""
    return _run_job(aggregates.FinalizedMinuteTrend, spark, data_dir)


def stream_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events, dropping duplicates resent within one day."""
    return _run_job(DeduplicationJob, spark, data_dir)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late messages that are more than ten minutes behind their vehicle's latest event."""
    return _run_job(vehicles.LateMessages, spark, data_dir)


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position and status for each vehicle."""
    return _run_job(vehicles.VehiclePositions, spark, data_dir)


def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for vehicles with three speeding events within five minutes."""
    return _run_job(vehicles.SpeedingAlerts, spark, data_dir)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's events into activity sessions."""
    return _run_job(vehicles.VehicleSessions, spark, data_dir)


def stream_vehicle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime performance per vehicle and driver from archived totals plus the stream."""
    job = vehicles.VehicleTotals(spark, new_scratch_path(spark, "totals"))
    job.seed(read_cleaned_events(spark, data_dir))
    return _replay(job, data_dir).result()


def stream_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track status transitions, including those that span micro-batches."""
    return _run_job(deliveries.StatusTransitions, spark, data_dir)


def stream_stalled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for unconfirmed deliveries with no events for 30 minutes."""
    return _run_job(deliveries.StalledDeliveries, spark, data_dir)


def stream_arrival_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each arrival notice to the confirmation that follows it within 15 minutes."""
    return _run_job(deliveries.ArrivalMatching, spark, data_dir)
