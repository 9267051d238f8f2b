"""Sinks that publish messages to a Kafka topic or a file-based topic."""

from collections.abc import Mapping
from contextlib import closing
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from odograph import storage
from odograph.operators.messages import encode_feed
from odograph.schema import ARRIVAL_ORDER, MESSAGE_SCHEMA, MESSAGE_ID_FIELDS
from odograph.sinks.base import Sink
from odograph.sinks.tables import AppendTable, batch_folder

_BYTE_ARRAY_SERIALIZER = "org.apache.kafka.common.serialization.ByteArraySerializer"
_PROBE_SETTINGS = {
    "key.serializer": _BYTE_ARRAY_SERIALIZER,
    "value.serializer": _BYTE_ARRAY_SERIALIZER,
    "max.block.ms": "15000",
}


class Topic(Protocol):
    def open(self) -> None:
        """Raise if the topic is unavailable for publishing."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish each row's ``value``, unless a previous attempt at this batch already did.

        Each row carries the timestamp, partition and offset of its source message or API response.
        """


class FolderTopic:
    """A topic backed by Parquet files, which other jobs can read as a topic capture."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        schema = StructType(
            [MESSAGE_SCHEMA[name] for name in (*ARRIVAL_ORDER, "value")]
        )
        self._messages = AppendTable(spark, folder, schema)

    def open(self) -> None:
        storage.make_folder(self.spark, self.folder)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        self._messages.append_missing(messages, batch_id, MESSAGE_ID_FIELDS)

    def read(self) -> DataFrame:
        return self._messages.read()


class KafkaTopic:
    """A Kafka topic, with a commit marker in ``receipts_folder`` for each published batch.

    The marker prevents a replay from republishing the batch. Spark's producer is not transactional,
    so retrying a partially published batch still produces duplicates. Messages are keyed by source
    partition and offset, which lets log compaction or a consumer deduplicate them and distributes
    them evenly across partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        receipts_folder: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.receipts_folder = receipts_folder
        self.options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            **(options or {}),
        }

    def open(self) -> None:
        """Check broker connectivity by fetching the topic's partition metadata."""
        storage.make_folder(self.spark, self.receipts_folder)
        producer_settings = {
            name.removeprefix("kafka."): value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        with closing(
            _producer(self.spark, _PROBE_SETTINGS | producer_settings)
        ) as producer:
            producer.partitionsFor(self.options["topic"])

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        marker_path = batch_folder(self.receipts_folder, batch_id)
        if storage.exists(self.spark, marker_path):
            return
        self._send(
            messages.select(concat_ws(":", *MESSAGE_ID_FIELDS).alias("key"), "value")
        )
        storage.make_folder(self.spark, marker_path)

    def _send(self, records: DataFrame) -> None:
        records.write.save(format="kafka", mode="append", **self.options)


def _producer(spark: SparkSession, settings: Mapping[str, str]) -> JavaObject:
    """Create a producer using the Kafka client bundled with Spark's connector."""
    return spark._jvm.org.apache.kafka.clients.producer.KafkaProducer(settings)


class FeedSink(Sink):
    """Publishes every event as a JSON message for the dashboard."""

    name = "dashboard_feed"

    def __init__(self, topic: Topic) -> None:
        self.topic = topic

    def open(self) -> None:
        self.topic.open()

    def write(self, events: DataFrame, batch_id: int) -> None:
        self.topic.publish(encode_feed(events), batch_id)
