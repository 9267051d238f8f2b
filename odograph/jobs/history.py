"""Load the cleaned, enriched archive into a date-partitioned history table and report metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from odograph import storage
from odograph.analytics.report import metrics_report
from odograph.functions import times
from odograph.operators.prepare import clean, enrich
from odograph.schema import ARCHIVED_EVENT_SCHEMA, FEED_EVENT_SCHEMA
from odograph.sinks.reports import write_report

HISTORY_SCHEMA = StructType(
    [ARCHIVED_EVENT_SCHEMA["event_id"], *FEED_EVENT_SCHEMA]
).add("event_date", "date")


def load_history(
    raw_events: DataFrame, table_dir: str, dates: Collection[str | None] | None = None
) -> None:
    """Write events partitioned by UTC date, overwriting only the partitions being loaded.

    ``dates`` restricts the load to the given YYYY-MM-DD dates. Include None to select events with
    unparseable timestamps, which are written to the null partition.
    """
    event_date = times.utc_date(times.parse_event_time("timestamp"))
    events = enrich(clean(raw_events)).withColumn("event_date", event_date)
    if dates is not None:
        is_requested_date = col("event_date").isin(
            [to_date(lit(date)) for date in dates if date]
        )
        events = events.filter(
            when(col("event_date").isNull(), None in dates).otherwise(is_requested_date)
        )

    storage.make_folder(raw_events.sparkSession, table_dir)
    # Rebalance to write a few well-sized files per date and split skewed partitions.
    writer = events.select(*HISTORY_SCHEMA.names).hint("rebalance", "event_date").write
    writer = writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
    writer.partitionBy("event_date").parquet(table_dir)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_dir)


def daily_totals(history: DataFrame) -> DataFrame:
    """Compute control totals per date partition for load reconciliation."""
    return history.groupBy("event_date").agg(
        count("*").alias("events"),
        count_distinct("vehicle_id").alias("vehicles"),
        count_if("delay_flag").alias("delayed_events"),
        avg("eta_minutes").alias("avg_eta_minutes"),
    )


def write_history_report(raw_events: DataFrame, output_dir: str) -> str:
    """Write the metrics report for all events, overwriting the previous one, and return its path.

    The events are not cached because there are only a few scans and each uses column pruning.
    """
    report_dir = f"{output_dir}/metrics_report"
    write_report(metrics_report(enrich(clean(raw_events))), report_dir)
    return report_dir
