"""Streaming jobs that track per-vehicle state across micro-batches.

State that a streaming aggregation cannot express is stored in a keyed table. Each batch looks up
the rows for its vehicles, combines them with its events using regular aggregations and window
functions, and upserts the result. Unlike a per-key state function, this never sends all events for
a hot key to a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from odograph.functions import speeds, times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators.prepare import drop_future_events, with_valid_event_time
from odograph.operators.sequences import Sequences, max_of
from odograph.schema import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_FIELDS,
)
from odograph.session import run_concurrently
from odograph.sinks.tables import AppendTable, KeyedTable, period_overlap_filter
from odograph.storage import cached
from odograph.streaming.aggregates import RunningAggregate
from odograph.streaming.job import StreamJob, continued, parse_valid_events


def _vehicle_events(messages: DataFrame, *fields: str) -> DataFrame:
    events = parse_valid_events(messages, "vehicle_id", "timestamp", *fields)
    return with_valid_event_time(events.filter(all_not_null("vehicle_id")))


class VehiclePositions(RunningAggregate):
    """Tracks each vehicle's latest report by event time. Older reports never replace newer ones."""

    has_large_state = True
    schema = """
        vehicle_id string, event_time timestamp, delivery_id string, driver_name string,
        latitude double, longitude double, speed double, status string, delay_flag boolean,
        eta_minutes double
    """
    keys = ("vehicle_id",)

    def transform(self, messages: DataFrame) -> DataFrame:
        report_fields = (
            "delivery_id",
            "driver_name",
            "latitude",
            "longitude",
            "speed",
            "status",
        )
        return (
            drop_future_events(_vehicle_events(messages, *report_fields))
            .groupBy("vehicle_id")
            .agg(
                F.max(struct("event_time", *ARRIVAL_ORDER, *report_fields)).alias(
                    "latest"
                )
            )
            .select("vehicle_id", "latest.*")
            .withColumns(
                {"delay_flag": speeds.is_delayed(), "eta_minutes": speeds.eta_minutes()}
            )
        )


class SpeedingAlerts(StreamJob):
    """Emits one alert per vehicle and tumbling window that reaches ``min_events`` speeding reports.

    The alert is emitted in the batch that reaches the threshold, regardless of lateness. Duplicate
    reports count once. Only the first ``min_events`` reports per window are kept in state.
    """

    needs_arrival_order = True
    _WINDOW = ("vehicle_id", "window_start")
    _REPORT = ("event_time", "speed", "latitude", "longitude")
    _REPORTS = """
        vehicle_id string, window_start timestamp, report_no int, event_time timestamp,
        speed double, latitude double, longitude double
    """
    _ALERTS = """
        vehicle_id string, window_start timestamp, raised_at timestamp, max_speed double,
        latitude double, longitude double
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_events: int = 3,
        window: timedelta = timedelta(minutes=5),
    ) -> None:
        super().__init__(spark, folder)
        self.min_events = min_events
        self.window = window
        keys = [*self._WINDOW, "report_no"]
        period = ("window_start", "window_start")
        self.reports = KeyedTable(
            spark, f"{folder}/reports", self._REPORTS, keys, period=period
        )
        self.alerts = AppendTable(spark, f"{folder}/alerts", self._ALERTS)

    def transform(self, messages: DataFrame) -> DataFrame:
        speeding = (
            _vehicle_events(messages).filter(speeds.is_speeding()).drop("timestamp")
        )
        return speeding.withColumn(
            "window_start", times.floor_time("event_time", self.window)
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_new = col("stored_no").isNull()
        triggers_alert = is_new & (col("report_no") == self.min_events)
        alert_aggs = {
            "raised_at": F.max(when(triggers_alert, col("arrival.kafka_time"))),
            "peak": F.max(
                struct(col("speed").alias("max_speed"), "latitude", "longitude")
            ),
        }
        with cached(batch), cached(self._first_reports(batch, batch_id)) as reports:
            alerts = (
                reports.groupBy(*self._WINDOW)
                .agg(*alias_columns(alert_aggs))
                .dropna(subset="raised_at")
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.append(alerts.select("*", "peak.*"), batch_id),
                lambda: self.reports.upsert(reports.filter(is_new), batch_id),
            )

    def result(self) -> DataFrame:
        """Return all alerts, each with the speed and location of its fastest report."""
        return self.alerts.read()

    def _first_reports(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the first N distinct reports per window in the batch. Tasks emit only their top N."""
        period_filter = period_overlap_filter(batch, "window_start")
        stored = self.reports.lookup(
            batch.select(*self._WINDOW), batch_id, period_filter
        )
        rank_window = Window.partitionBy(*self._WINDOW).orderBy(
            asc_nulls_last("stored_no"), "arrival"
        )
        dedup_aggs = {
            "stored_no": F.min("report_no"),
            "arrival": F.min(struct(*ARRIVAL_ORDER)),
        }
        return (
            batch.unionByName(stored, allowMissingColumns=True)
            .groupBy(*self._WINDOW, *self._REPORT)
            .agg(*alias_columns(dedup_aggs))
            .withColumn("report_no", row_number().over(rank_window))
            .filter(col("report_no") <= self.min_events)
        )


class VehicleTotals(StreamJob):
    """Maintains lifetime metrics per vehicle and driver as incrementally updated totals."""

    _KEYS = ("vehicle_id", "driver_name")
    _SUMS = (
        "total_updates",
        "stream_updates",
        "delayed_updates",
        "speed_sum",
        "eta_sum",
        "etas",
    )
    _SCHEMA = """
        vehicle_id string, driver_name string, total_updates bigint, stream_updates bigint,
        delayed_updates bigint, speed_sum double, eta_sum double, etas bigint, min_speed double,
        max_speed double
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = KeyedTable(spark, f"{folder}/totals", self._SCHEMA, self._KEYS)

    def seed(self, archived_events: DataFrame) -> None:
        """Initialize the totals from cleaned, archived events. Subsequent calls are no-ops."""
        self.totals.seed(self._totals_of(archived_events, is_live=False))

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_valid_events(messages, *self._KEYS).select(*self._KEYS, "speed")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(self._totals_of(batch, is_live=True), batch_id, self._add_up)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *self._KEYS,
            "total_updates",
            "stream_updates",
            "delayed_updates",
            (col("speed_sum") / col("total_updates")).alias("avg_speed"),
            "min_speed",
            "max_speed",
            try_divide("eta_sum", "etas").alias("avg_eta"),
        )

    def _totals_of(self, events: DataFrame, is_live: bool) -> DataFrame:
        event_metrics = {
            "total_updates": lit(1),
            "stream_updates": lit(int(is_live)),
            "delayed_updates": speeds.is_delayed().cast("int"),
            "speed_sum": col("speed"),
            "eta_sum": speeds.eta_minutes(),
            "etas": speeds.eta_minutes().isNotNull().cast("int"),
            "min_speed": col("speed"),
            "max_speed": col("speed"),
        }
        return self._add_up(events.select(*self._KEYS, *alias_columns(event_metrics)))

    def _add_up(self, totals: DataFrame) -> DataFrame:
        sum_aggs = {name: F.sum(name) for name in self._SUMS}
        min_max_aggs = {
            "min_speed": F.min("min_speed"),
            "max_speed": F.max("max_speed"),
        }
        return totals.groupBy(*self._KEYS).agg(*alias_columns(sum_aggs | min_max_aggs))


class VehicleSessions(StreamJob):
    """Sessionizes each vehicle's events, ending a session after inactivity longer than ``gap``.

    Late events are never dropped, and one that bridges two stored sessions merges them. Each batch
    reads only the sessions near its own event-time range.
    """

    _SCHEMA = """
        vehicle_id string, session_start timestamp, session_end timestamp, events bigint,
        delayed_events bigint, max_speed double
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=10)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        keys = ["vehicle_id", "session_start"]
        period = ("session_start", "session_end")
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", self._SCHEMA, keys, period=period
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return _vehicle_events(messages).select("vehicle_id", "event_time", "speed")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating them
        # leaves one row per vehicle and bucket, regardless of how many events the vehicle sends.
        partial_sessions = batch.groupBy(
            "vehicle_id", times.time_bucket_index("event_time", self.gap)
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            count_if(speeds.is_delayed()).alias("delayed_events"),
            F.max("speed").alias("max_speed"),
            lit(False).alias("is_stored"),
        )
        with cached(partial_sessions):
            period_filter = period_overlap_filter(
                partial_sessions, "session_start", margin=2 * self.gap
            )
            stored = self.sessions.lookup(
                partial_sessions.select("vehicle_id"), batch_id, period_filter
            )
            stored = stored.withColumn("is_stored", lit(True))
            changes = self._changes(
                partial_sessions.select(*stored.columns).union(stored)
            )
            self.sessions.upsert(changes, batch_id, delete_if=~col("is_first"))

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return new or updated sessions to upsert and superseded stored sessions to delete."""
        vehicle_window = Window.partitionBy("vehicle_id").orderBy(
            "session_start", desc("is_stored")
        )
        max_prev_end = F.max("session_end").over(
            vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = times.micros_between(max_prev_end, "session_start")
        is_first = coalesce(idle_micros > times.to_micros(self.gap), lit(True))
        session_window = Window.partitionBy("vehicle_id", "session_no")
        session_aggs = {
            "session_end": F.max("session_end").over(session_window),
            "events": F.sum("events").over(session_window),
            "delayed_events": F.sum("delayed_events").over(session_window),
            "max_speed": F.max("max_speed").over(session_window),
            "is_unchanged": bool_and("is_stored").over(session_window),
        }
        return (
            partial_sessions.withColumn("is_first", is_first)
            .withColumn("session_no", count_if("is_first").over(vehicle_window))
            .withColumns(session_aggs)
            .filter(~col("is_unchanged") & (col("is_first") | col("is_stored")))
        )


class LateMessages(StreamJob):
    """Routes events more than ``lateness`` behind their vehicle's latest event to a side table."""

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness
        event_ddl = StructType(
            [*(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_FIELDS), *EVENT_SCHEMA]
        ).toDDL()
        event_ddl += ", event_time timestamp"
        self.on_time = AppendTable(spark, f"{folder}/on_time", event_ddl)
        self.late = AppendTable(
            spark, f"{folder}/late", f"{event_ddl}, newest_time timestamp"
        )
        self.newest = KeyedTable(
            spark,
            f"{folder}/newest",
            "vehicle_id string, event_time timestamp",
            ["vehicle_id"],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return drop_future_events(_vehicle_events(messages, *EVENT_FIELDS))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        with continued(batch, self.newest, batch_id) as batch_with_state:
            ordered = Sequences.of(
                batch_with_state, ["vehicle_id"], ARRIVAL_ORDER, is_cached=True
            )
            with_running_max = ordered.before(newest_time=max_of("event_time")).rows
            lag_micros = times.micros_between("event_time", "newest_time")
            self.late.append(
                with_running_max.filter(lag_micros > times.to_micros(self.lateness)),
                batch_id,
            )

            on_time = batch.join(
                self.late.read_batch(batch_id), list(MESSAGE_ID_FIELDS), "left_anti"
            )
            max_event_times = batch_with_state.groupBy("vehicle_id").agg(
                F.max("event_time").alias("event_time")
            )
            run_concurrently(
                self.spark,
                lambda: self.on_time.append(on_time, batch_id),
                lambda: self.newest.upsert(max_event_times, batch_id),
            )

    def result(self) -> DataFrame:
        """Return the late messages with their event-time lag in seconds."""
        lag_seconds = times.seconds_between("event_time", "newest_time").alias(
            "seconds_behind"
        )
        late = self.late.read()
        return late.select(
            *MESSAGE_ID_FIELDS, "vehicle_id", "event_time", "newest_time", lag_seconds
        )
