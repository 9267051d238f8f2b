"""Stateful jobs that track each delivery across micro-batches.

Events are ordered with batch window functions so that the skewed placeholder delivery ID can be
spread across many tasks. The number of deliveries is unbounded, so a batch must not scan them all.
State that fits a streaming aggregation is therefore looked up in Spark's state store, and the rest
is partitioned by time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from odograph.analytics.deliveries import is_delivered
from odograph.analytics.fleet import count_transitions
from odograph.functions import times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators.prepare import drop_future_events, with_valid_event_time
from odograph.operators.sequences import Sequences, max_of, min_of
from odograph.schema import ARRIVAL_ORDER, ARRIVING, DELIVERED, MESSAGE_ID_FIELDS
from odograph.session import run_concurrently
from odograph.sinks.tables import AppendTable, KeyedTable, period_overlap_filter
from odograph.storage import cached
from odograph.streaming.job import StreamJob, parse_valid_events


def _delivery_events(messages: DataFrame, *fields: str) -> DataFrame:
    events = parse_valid_events(messages, "delivery_id", "status", *fields)
    return events.filter(all_not_null("delivery_id"))


class StatusTransitions(StreamJob):
    """Maintains running counts of status transitions, including those that span batches.

    Each delivery's events are processed in arrival order. An event older than the last accepted
    event is skipped, because the transition spanning it has already been counted.

    The last accepted event is partitioned by its delivery's first-seen time. The state store keeps
    that time and emits it in an extra row for each delivery in a batch.
    """

    output_mode = "update"
    needs_arrival_order = True
    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.last_accepted = KeyedTable(
            spark,
            f"{folder}/last_accepted",
            "delivery_id string, first_heard timestamp, event_time timestamp, status string",
            ["delivery_id"],
            period=("first_heard", "first_heard"),
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "prev_status string, status string, transition_count bigint",
            ["prev_status", "status"],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        events = drop_future_events(
            with_valid_event_time(_delivery_events(messages, "timestamp"))
        )
        events = events.select(*ARRIVAL_ORDER, "delivery_id", "event_time", "status")
        # Order by batch time first so that a late message cannot change the first-seen time.
        first_seen = F.min(struct("batch_time", "kafka_time"))["kafka_time"].alias(
            "first_heard"
        )
        timestamped_df = events.withColumn("batch_time", current_timestamp())
        first_seen_df = timestamped_df.groupBy("delivery_id").agg(first_seen)
        return events.unionByName(first_seen_df, allowMissingColumns=True)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The last accepted event is always the maximum by event time, then by arrival order.
        event_struct = struct("event_time", *ARRIVAL_ORDER, "status")
        aggregations = {
            "first_heard": F.max("first_heard"),
            "last": F.max(event_struct),
        }
        with cached(batch), cached(self._stored(batch, batch_id)) as stored_df:
            combined_df = batch.unionByName(stored_df, allowMissingColumns=True)
            events = combined_df.filter(all_not_null("event_time"))
            accepted_df = (
                Sequences.of(events, ["delivery_id"], ARRIVAL_ORDER, is_cached=True)
                .before(last=max_of(event_struct))
                .rows.filter(col("event_time") >= col("last.event_time"))
                .withColumn("prev_status", col("last.status"))
            )
            latest_df = combined_df.groupBy("delivery_id").agg(
                *alias_columns(aggregations)
            )
            run_concurrently(
                self.spark,
                lambda: self.counts.merge(
                    count_transitions(accepted_df), batch_id, self._add_up
                ),
                lambda: self.last_accepted.upsert(
                    latest_df.select("*", "last.*"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _stored(self, batch: DataFrame, batch_id: int) -> DataFrame:
        first_seen_df = batch.filter(all_not_null("first_heard"))
        period_filter = period_overlap_filter(first_seen_df, "first_heard")
        return self.last_accepted.lookup(
            first_seen_df.select("delivery_id"), batch_id, period_filter
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        total = F.sum("transition_count").alias("transition_count")
        return counts.groupBy(*self.counts.keys).agg(total)


class StalledDeliveries(StreamJob):
    """Emits alerts for unconfirmed deliveries that have been inactive for longer than ``timeout``.

    Stream time is the latest arrival time of any valid message, so an alert does not have to wait
    for another message from the inactive delivery. Each delivery's latest message is tracked only
    while it is within ``timeout`` of stream time. The state store keeps each delivery's first
    confirmation and re-emits it in every batch that contains the delivery.
    """

    output_mode = "update"
    needs_arrival_order = True
    has_large_state = True
    _REPORT = "vehicle_id string, status string, latitude double, longitude double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self.patience = timeout
        arrival_schema = (
            "kafka_time timestamp, kafka_partition int, kafka_offset bigint"
        )
        self.watched = AppendTable(
            spark,
            f"{folder}/watched",
            f"delivery_id string, {arrival_schema}, {self._REPORT}",
        )
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            f"delivery_id string, silent_since timestamp, {self._REPORT}",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        events = _delivery_events(messages, "vehicle_id").select(
            *self.watched.schema.names
        )
        confirmations = (
            events.groupBy("delivery_id")
            .agg(
                F.min(when(is_delivered(), struct(*ARRIVAL_ORDER, "status"))).alias(
                    "first"
                )
            )
            .filter(all_not_null("first"))
            .select("delivery_id", "first.*")
        )
        return events.unionByName(confirmations, allowMissingColumns=True)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            combined_df = batch.unionByName(self.watched.read_batch(batch_id - 1))
            stream_time = lit(
                combined_df.agg(F.max(unix_micros("kafka_time"))).first()[0]
            ).cast("long")
            gap_end = coalesce("next_kafka_time", timestamp_micros(stream_time))
            gap_micros = times.micros_between("kafka_time", gap_end)
            is_stalled = gap_micros > times.to_micros(self.patience)
            candidates = (
                Sequences.of(
                    combined_df, ["delivery_id"], ARRIVAL_ORDER, is_cached=True
                )
                .neighbours(following=["kafka_time"])
                .so_far(is_confirmed=max_of(is_delivered()))
                .rows.filter(~col("is_confirmed"))
                .filter(is_stalled | col("next_kafka_time").isNull())
                .withColumn("silent_since", col("kafka_time"))
            )
            with cached(candidates):
                self.alerts.append(candidates.filter(is_stalled), batch_id)
                self.watched.append(candidates.filter(~is_stalled), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ArrivalMatching(StreamJob):
    """Matches each arrival notice with its delivery's first confirmation within ``max_wait``.

    The two messages can arrive in either order and arbitrarily late, so both are stored by delivery
    and time bucket of width ``max_wait``. A batch looks up only its own and adjacent buckets.
    """

    _SCHEMA = """
        kafka_partition int, kafka_offset bigint, delivery_id string, slot bigint,
        event_time timestamp, is_confirmation boolean, delivered_time timestamp
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(spark, folder)
        self.patience = max_wait
        self.messages = KeyedTable(
            spark,
            f"{folder}/messages",
            self._SCHEMA,
            MESSAGE_ID_FIELDS,
            period=("event_time",) * 2,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        events = _delivery_events(messages, "timestamp")
        return with_valid_event_time(
            events.filter(col("status").isin(ARRIVING, DELIVERED))
        ).select(
            *MESSAGE_ID_FIELDS,
            "delivery_id",
            times.time_bucket_index("event_time", self.patience).alias("slot"),
            "event_time",
            is_delivered().alias("is_confirmation"),
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Sort a notice before a confirmation with the same event time so that they match.
        order_by = ["event_time", "is_confirmation", *MESSAGE_ID_FIELDS]
        confirmation_time = when(col("is_confirmation"), col("event_time"))
        within_max_wait = times.micros_between(
            "event_time", "confirmed_at"
        ) <= times.to_micros(self.patience)
        delivered_time = least(
            "delivered_time", when(within_max_wait, col("confirmed_at"))
        )
        with cached(batch), cached(self._counterparts(batch, batch_id)) as stored_df:
            combined_df = batch.unionByName(stored_df, allowMissingColumns=True)
            sequences = Sequences.of(
                combined_df, ["delivery_id"], order_by, is_cached=True
            )
            matched_df = sequences.after(confirmed_at=min_of(confirmation_time)).rows
            self.messages.upsert(
                matched_df.withColumn("delivered_time", delivered_time), batch_id
            )

    def result(self) -> DataFrame:
        notices = self.messages.read().filter(~col("is_confirmation"))
        return notices.select(
            *MESSAGE_ID_FIELDS,
            "delivery_id",
            col("event_time").alias("arriving_time"),
            "delivered_time",
            times.seconds_between("event_time", "delivered_time").alias("wait_seconds"),
        )

    def _counterparts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Look up the stored messages that could match a message in the batch."""
        adjacent_slot = col("slot") + when(col("is_confirmation"), -1).otherwise(1)
        lookup_keys = batch.select(
            "delivery_id",
            (~col("is_confirmation")).alias("is_confirmation"),
            explode(array("slot", adjacent_slot)).alias("slot"),
        )
        period_filter = period_overlap_filter(batch, "event_time", margin=self.patience)
        return self.messages.lookup(lookup_keys, batch_id, period_filter)
