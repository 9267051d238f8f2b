"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from odograph.operators.messages import with_payload
from odograph.operators.prepare import clean
from odograph.schema import ARRIVAL_ORDER, EVENT_SCHEMA, MEASUREMENT_FIELDS
from odograph.session import default_settings, stop
from odograph.sinks.tables import KeyedTable
from odograph.sources.tables import POSITION_TOPIC
from odograph.storage import cached

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def parse_valid_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse position messages into cleaned events with their arrival time and topic position.

    Only the coordinates, the speed and ``fields`` are parsed.
    """
    schema = StructType(
        [
            field
            for field in EVENT_SCHEMA
            if field.name in (*MEASUREMENT_FIELDS, *fields)
        ]
    )
    return clean(with_payload(messages, schema).select(*ARRIVAL_ORDER, "payload.*"))


@contextmanager
def continued(
    batch: DataFrame, state: KeyedTable, batch_id: int
) -> Iterator[DataFrame]:
    """Yield the union of a batch and the stored state for its keys, both cached within the context.

    State rows have a null arrival time, so they sort before the events and a window ordered by
    arrival resumes where the previous batch left off.
    """
    with cached(batch), cached(
        state.lookup(batch.select(*state.keys), before=batch_id)
    ) as stored:
        yield batch.unionByName(stored, allowMissingColumns=True)


def await_termination(query: StreamingQuery) -> None:
    """Wait for ``query`` to terminate, propagating any failure and stopping it on interrupt."""
    try:
        query.awaitTermination()
    finally:
        stop(query)


class StreamJob(ABC):
    """A streaming job that consumes a topic and stores its checkpoint and tables in one folder.

    A new instance with the same folder resumes from the checkpoint.
    """

    topic = POSITION_TOPIC
    output_mode = "append"
    # Whether correctness depends on messages being in arrival order across batches.
    needs_arrival_order = False
    # Arrival-time interval per replayed batch, for jobs whose result depends on batch boundaries.
    replay_step: timedelta | None = None
    # Whether the job's state store grows with the fleet size and should be kept off-heap.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    def start(self, messages: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query on ``messages``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.process_batch)
        )
        with default_settings(
            self.spark, _ROCKSDB_STATE_SETTINGS if self.has_large_state else {}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def expired_folders(self) -> list[str]:
        """List the expired folders of the job's keyed tables. The job never deletes them itself."""
        tables = (
            value for value in vars(self).values() if isinstance(value, KeyedTable)
        )
        return [folder for table in tables for folder in table.expired_folders()]
