"""Kafka streaming source. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def to_messages(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the topic capture schema.

    This also avoids a name collision with the event's own ``timestamp`` field.
    """
    return records.select(
        col("offset").alias("kafka_offset"),
        col("partition").alias("kafka_partition"),
        "topic",
        col("key").alias("kafka_key"),
        "value",
        col("timestamp").alias("kafka_time"),
        col("timestampType").alias("kafka_time_type"),
    )


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the messages in ``topic`` as a streaming DataFrame.

    A new job starts at the latest offsets. ``options`` are passed to the connector, e.g.
    ``startingOffsets``, ``maxOffsetsPerTrigger``, or ``minPartitions`` to split a skewed topic
    partition.
    """
    settings = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        **(options or {}),
    }
    return to_messages(spark.readStream.load(format="kafka", **settings))
