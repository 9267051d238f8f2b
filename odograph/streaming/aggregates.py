"""Streaming aggregations backed by Spark's state store.

Each groups by time or status, so state grows with elapsed time rather than fleet size, and every
task pre-aggregates before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, hll_sketch_estimate, window

from odograph.analytics.fleet import window_counts
from odograph.analytics.sketches import distinct_sketch
from odograph.functions import speeds, times
from odograph.functions.columns import alias_columns
from odograph.operators.prepare import drop_future_events, with_valid_event_time
from odograph.sinks.tables import AppendTable, KeyedTable
from odograph.streaming.job import StreamJob, parse_valid_events


class RunningAggregate(StreamJob):
    """An aggregation that never drops late events. Each batch upserts the groups it changed."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/result", self.schema, self.keys)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class WindowCounts(RunningAggregate):
    """Counts events per tumbling event-time window, updating the counts as late events arrive."""

    schema = "window_start timestamp, window_end timestamp, delivery_count bigint"
    keys = ("window_start",)

    def __init__(
        self, spark: SparkSession, folder: str, duration: str = "5 minutes"
    ) -> None:
        super().__init__(spark, folder)
        self.duration = duration

    def transform(self, messages: DataFrame) -> DataFrame:
        return window_counts(
            with_valid_event_time(parse_valid_events(messages, "timestamp")),
            self.duration,
        )


class SlidingDelayRate(RunningAggregate):
    """Computes volume, delay rate and average speed per status over sliding event-time windows."""

    schema = """
        window_start timestamp, window_end timestamp, status string, events bigint,
        delayed_events bigint, delay_share double, avg_speed double
    """
    keys = ("window_start", "status")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        duration: str = "15 minutes",
        slide: str = "5 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self.duration = duration
        self.slide = slide

    def transform(self, messages: DataFrame) -> DataFrame:
        delayed_count = count_if(speeds.is_delayed())
        aggregations = {
            "events": count("*"),
            "delayed_events": delayed_count,
            "delay_share": delayed_count / count("*"),
            "avg_speed": avg("speed"),
        }
        return (
            with_valid_event_time(parse_valid_events(messages, "status", "timestamp"))
            .groupBy(window("event_time", self.duration, self.slide), "status")
            .agg(*alias_columns(aggregations))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )


class StatusTotals(RunningAggregate):
    """Aggregates all events since the start of the stream by status."""

    schema = """
        status string, events bigint, delayed_events bigint, avg_speed double, avg_eta double,
        avg_latitude double, avg_longitude double
    """
    keys = ("status",)

    def transform(self, messages: DataFrame) -> DataFrame:
        aggregations = {
            "events": count("*"),
            "delayed_events": count_if(speeds.is_delayed()),
            "avg_speed": avg("speed"),
            "avg_eta": avg(speeds.eta_minutes()),
            "avg_latitude": avg("latitude"),
            "avg_longitude": avg("longitude"),
        }
        return (
            parse_valid_events(messages, "status")
            .groupBy("status")
            .agg(*alias_columns(aggregations))
        )


class ActiveFleet(RunningAggregate):
    """Estimates distinct vehicles, deliveries and drivers per hour, with an HLL sketch for each."""

    schema = """
        hour_start timestamp, events bigint, approx_vehicles bigint, approx_deliveries bigint,
        approx_drivers bigint
    """
    keys = ("hour_start",)

    def transform(self, messages: DataFrame) -> DataFrame:
        id_columns = {
            "vehicles": "vehicle_id",
            "deliveries": "delivery_id",
            "drivers": "driver_name",
        }
        estimates = {
            f"approx_{name}": hll_sketch_estimate(distinct_sketch(column))
            for name, column in id_columns.items()
        }
        return (
            with_valid_event_time(
                parse_valid_events(messages, *id_columns.values(), "timestamp")
            )
            .groupBy(times.floor_time("event_time", times.HOUR).alias("hour_start"))
            .agg(count("*").alias("events"), *alias_columns(estimates))
        )


class FinalizedMinuteTrend(StreamJob):
    """Computes the per-minute trend, appending each window once and then evicting its state.

    A window is finalized once the stream has seen an event ``allowed_lateness`` past its end.
    Events for a finalized window are dropped. The watermark only advances between batches, so a
    replay always uses one batch per day.
    """

    needs_arrival_order = True
    replay_step = times.DAY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = allowed_lateness
        schema = "event_minute timestamp, events bigint, avg_speed double"
        self.minutes = AppendTable(spark, f"{folder}/minutes", schema)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            drop_future_events(
                with_valid_event_time(parse_valid_events(messages, "timestamp"))
            )
            .withWatermark("event_time", times.to_interval_string(self.lateness))
            .groupBy(window("event_time", "1 minute"))
            .agg(count("*").alias("events"), avg("speed").alias("avg_speed"))
            .withColumn("event_minute", col("window.start"))
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.minutes.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.minutes.read()
