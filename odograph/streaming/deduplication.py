"""Streaming deduplication of resent events."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, when
from pyspark.sql.types import StructType

from odograph.functions import times
from odograph.functions.columns import all_not_null
from odograph.schema import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_FIELDS,
)
from odograph.sinks.tables import AppendTable
from odograph.streaming.job import StreamJob, parse_valid_events


class DeduplicationJob(StreamJob):
    """Deduplicates messages by vehicle ID and raw timestamp, keeping each key for ``retention``.

    Retention is measured in arrival time, so it is unaffected by tracker clock skew. A message with
    a null vehicle ID or timestamp cannot be identified as a duplicate and is always kept.
    """

    needs_arrival_order = True
    has_large_state = True

    def __init__(
        self, spark: SparkSession, folder: str, retention: timedelta = times.DAY
    ) -> None:
        super().__init__(spark, folder)
        self.memory = retention
        schema = StructType(
            [*(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_FIELDS), *EVENT_SCHEMA]
        )
        self.events = AppendTable(spark, f"{folder}/events", schema)

    def transform(self, messages: DataFrame) -> DataFrame:
        dedup_keys = ["vehicle_id", "timestamp", "own_key"]
        fallback_key = when(
            ~all_not_null("vehicle_id", "timestamp"), concat_ws(":", *MESSAGE_ID_FIELDS)
        )
        events = parse_valid_events(messages, *EVENT_FIELDS).withColumn(
            "own_key", fallback_key
        )
        return (
            _deduplicate_within_arrow_batches(events, dedup_keys)
            .withWatermark("kafka_time", times.to_interval_string(self.memory))
            .dropDuplicatesWithinWatermark(dedup_keys)
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.events.read()


def _deduplicate_within_arrow_batches(
    events: DataFrame, dedup_keys: list[str]
) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Spark does not pre-aggregate when it deduplicates a stream, so a tracker that keeps resending
    the same event would otherwise cause skew by sending every duplicate to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("row", [np.arange(len(batch))])
            first_rows = indexed.group_by(dedup_keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return events.mapInArrow(deduplicate_batches, events.schema)
