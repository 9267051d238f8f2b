"""Streaming ingestion from the position topic into the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from odograph.operators.messages import decode_events
from odograph.schema import ARCHIVED_EVENT_SCHEMA, EVENT_FIELDS
from odograph.sinks.tables import AppendTable
from odograph.sources.tables import ARCHIVE, table_path
from odograph.streaming.job import StreamJob

# Event IDs are unique as long as the topic has fewer partitions than this.
_PARTITION_LIMIT = 100_000


class ArchiveJob(StreamJob):
    """Archives each JSON object message, uncleaned, with an ID based on its partition and offset.

    The job's output directory can be used as the data directory for analyses of the archive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = AppendTable(
            spark, table_path(folder, ARCHIVE), ARCHIVED_EVENT_SCHEMA
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        event_id = col("kafka_offset") * _PARTITION_LIMIT + col("kafka_partition")
        events = decode_events(messages, objects_only=True)
        return events.select(event_id.alias("event_id"), *EVENT_FIELDS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append_missing(batch, batch_id, ["event_id"])

    def result(self) -> DataFrame:
        return self.events.read()
