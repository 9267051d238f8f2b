"""The main job: parse, clean and enrich position messages, then write them to every sink."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odograph.functions.speeds import DEFAULT_DISTANCE_KM
from odograph.operators.prepare import enrich
from odograph.schema import ARRIVAL_ORDER, EVENT_FIELDS, FEED_FIELDS
from odograph.session import run_concurrently
from odograph.sinks.base import Sink
from odograph.streaming.job import StreamJob, parse_valid_events

logger = logging.getLogger(__name__)


class Fanout(StreamJob):
    """Writes to all sinks from a single query, so each message is read and parsed once.

    Sinks write concurrently. An error in any sink fails the batch and stops the job; the batch is
    replayed on restart. A sink that fails to open is logged and skipped, and misses this run's
    events. List it in ``required`` to fail at startup instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sinks: Sequence[Sink],
        required: Collection[str] = (),
        distance_km: float = DEFAULT_DISTANCE_KM,
    ) -> None:
        super().__init__(spark, folder)
        if missing := set(required).difference(sink.name for sink in sinks):
            raise ValueError(
                f"required sinks are not configured: {', '.join(sorted(missing))}"
            )
        self.sinks = sinks
        self.required = required
        self.distance_km = distance_km
        self._open_sinks: list[Sink] = []

    def start(self, messages: DataFrame, **trigger: object) -> StreamingQuery:
        self._open_sinks = [sink for sink in self.sinks if self._opens(sink)]
        if not self._open_sinks:
            raise RuntimeError("no sink could be opened")
        return super().start(messages, **trigger)

    def transform(self, messages: DataFrame) -> DataFrame:
        enriched = enrich(parse_valid_events(messages, *EVENT_FIELDS), self.distance_km)
        return enriched.select(*ARRIVAL_ORDER, *FEED_FIELDS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        writes = [partial(sink.write, batch, batch_id) for sink in self._open_sinks]
        should_cache = len(writes) > 1 or self._open_sinks[0].rereads_batch
        try:
            has_events = (
                batch.persist().count() > 0 if should_cache else not batch.isEmpty()
            )
            if has_events:
                run_concurrently(self.spark, *writes)
        finally:
            batch.unpersist()
        logger.info(
            "batch %d is %s",
            batch_id,
            "stored" if has_events else "without usable events",
        )

    def _opens(self, sink: Sink) -> bool:
        try:
            sink.open()
        except Exception:
            if sink.name in self.required:
                raise
            logger.exception("skipping the sink %s, which cannot be opened", sink.name)
            return False
        return True
