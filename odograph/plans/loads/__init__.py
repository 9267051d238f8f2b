"""Plans that run a batch job in a scratch directory and return a view of its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, when

from odograph.jobs import history, intake, tracking
from odograph.operators.messages import decode_events
from odograph.operators.sections import SECTION_COLUMN
from odograph.plans.inputs import read_raw_events
from odograph.schema import EVENT_FIELDS, MESSAGE_ID_FIELDS
from odograph.sinks.reports import read_report
from odograph.sinks.topics import FolderTopic
from odograph.sources.tables import API_LOG, POSITION_TOPIC, TRACKING_TABLE, read_table
from odograph.storage import new_scratch_path

_REPORT_GROUP_COLUMNS = (
    "prev_status",
    "status",
    "delay_flag",
    "vehicle_id",
    "hour_of_day",
)
_REPORT_METRIC_COLUMNS = (
    "total_events",
    "center_latitude",
    "speeding_events",
    "count",
    "total_updates",
    "transition_count",
    "events",
)


def history_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's metrics report and return each record's group keys and main metric."""
    report_dir = history.write_history_report(
        read_raw_events(spark, data_dir), new_scratch_path(spark, "report")
    )
    schema_fields = [
        f"{name} string" for name in (*_REPORT_GROUP_COLUMNS, "driver_name")
    ]
    schema_fields += [f"{name} double" for name in _REPORT_METRIC_COLUMNS]
    next_status = when(col("prev_status").isNotNull(), col("status"))
    return read_report(spark, report_dir, ", ".join(schema_fields)).select(
        SECTION_COLUMN,
        coalesce(*_REPORT_GROUP_COLUMNS).alias("group_a"),
        coalesce("driver_name", next_status).alias("group_b"),
        coalesce(*_REPORT_METRIC_COLUMNS).alias("figure"),
    )


def event_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history table, reload its largest date partition, and return its daily totals."""
    table_path = new_scratch_path(spark, "history")
    raw_events = read_raw_events(spark, data_dir)
    history.load_history(raw_events, table_path)

    daily_counts = history.read_history(spark, table_path).groupBy("event_date").count()
    sorted_counts = daily_counts.orderBy(desc("count"), asc_nulls_last("event_date"))
    dates = [
        date
        for (date,) in sorted_counts.select(col("event_date").cast("string")).take(1)
    ]
    history.load_history(raw_events, table_path, dates)
    return history.daily_totals(history.read_history(spark, table_path))


def gps_contract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the required fields of position messages and return the result for each message."""
    messages = read_table(spark, data_dir, POSITION_TOPIC)
    validation = intake.validate_messages(
        messages, new_scratch_path(spark, "screening")
    )
    accepted = validation.accepted.select(
        *MESSAGE_ID_FIELDS, lit(True).alias("accepted"), lit("").alias("bad_fields")
    )
    return accepted.union(
        validation.quarantined.select(*MESSAGE_ID_FIELDS, lit(False), "bad_fields")
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and republish misspelled events dropped by cleaning, and return them decoded."""
    output_dir = new_scratch_path(spark, "recovery")
    validation = intake.validate_messages(
        read_table(spark, data_dir, POSITION_TOPIC), output_dir
    )
    topic = FolderTopic(spark, f"{output_dir}/topic")
    intake.republish(validation.quarantined, topic, batch_id=0, output_dir=output_dir)
    return decode_events(topic.read()).select(*MESSAGE_ID_FIELDS, *EVENT_FIELDS)


def api_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events in the position service's log and return them decoded."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.publish(
        intake.extract_response_messages(read_table(spark, data_dir, API_LOG)),
        batch_id=0,
    )
    lineage_columns = (
        col(column).alias(name)
        for name, column in intake.RESPONSE_COLUMN_MAPPING.items()
    )
    return decode_events(topic.read()).select(*lineage_columns, *EVENT_FIELDS)


def tracking_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the position topic into a copy of the tracking table and return the copy."""
    tracking_df = read_table(spark, data_dir, TRACKING_TABLE)
    messages = read_table(spark, data_dir, POSITION_TOPIC)
    return tracking.merge_messages(
        tracking_df, messages, new_scratch_path(spark, "merge")
    ).table


def tracking_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired tracking table and return its rows with an audit of the corrections."""
    tracking_df = read_table(spark, data_dir, TRACKING_TABLE)
    return tracking.repair_table(tracking_df, new_scratch_path(spark, "repair")).audit
