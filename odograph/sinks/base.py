"""Sink interface for the main streaming job."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class Sink(ABC):
    """A destination for micro-batches of cleaned, enriched events."""

    name: str
    # Whether writing a batch evaluates it more than once.
    rereads_batch = False

    def open(self) -> None:
        """Prepare the destination, and raise if it cannot be used."""

    @abstractmethod
    def write(self, events: DataFrame, batch_id: int) -> None:
        """Write one batch, raising on failure.

        Failed batches are retried, so writes must be idempotent.
        """
