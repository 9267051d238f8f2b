"""Parquet tables with idempotent micro-batch writes.

Each batch writes to its own partition, ``batch_id=<n>``, and becomes visible only once Spark has
committed it. A replayed batch reads the output of earlier batches and modifies only its own
partition, so repeated runs produce the same result.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, floor, lit, row_number, unix_seconds
from pyspark.sql.types import StructType

from odograph import storage
from odograph.functions.columns import null_safe_join_condition

BATCH_ID = "batch_id"
_DELETED_COLUMN = "is_deleted"

# A keyed row's period in epoch seconds, as Parquet data skipping does not work on Spark's timestamps.
_PERIOD_COLUMNS = ("first_second", "last_second")
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Limits on the time ranges in a lookup filter and on the time slots collected to build them.
_MAX_FILTER_RANGES = 32
_MAX_SLOTS = 100_000
_SLOT_SECONDS = 600


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_ID}={batch_id}"


def list_committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Return the ids of the committed batches in ``folder``, in ascending order."""
    batch_ids = storage.list_partition_values(spark, folder, BATCH_ID)
    # A stream never advances past a failed batch, so only the last one can be partially written.
    if batch_ids and not storage.is_committed(
        spark, batch_folder(folder, batch_ids[-1])
    ):
        batch_ids.pop()
    return batch_ids


class AppendTable:
    """An append-only table partitioned by batch id."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.write_options = write_options or {}
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any previous attempt."""
        self._write(df, batch_id, "overwrite")

    def append_missing(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Append the rows that no previous attempt at this batch wrote, matching on ``keys``.

        Files are never overwritten, so a streaming reader of the folder sees each row once.
        """
        if storage.exists(self.spark, batch_folder(self.folder, batch_id)):
            df = df.join(self.read_batch(batch_id), list(keys), "left_anti")
        self._write(df, batch_id, "append")

    def batch_ids(self) -> list[int]:
        return list_committed_batches(self.spark, self.folder)

    def read(self) -> DataFrame:
        committed_ids = self.batch_ids()
        if not committed_ids:
            return self.read_batch(-1)
        return (
            self._scan(self.folder)
            .filter(col(BATCH_ID) <= committed_ids[-1])
            .drop(BATCH_ID)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if ``batch_id`` is negative."""
        return self.read_batches([batch_id] if batch_id >= 0 else []).drop(BATCH_ID)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        return self._scan(
            *(batch_folder(self.folder, batch_id) for batch_id in batch_ids)
        )

    def _scan(self, *folders: str) -> DataFrame:
        schema = StructType(list(self.schema)).add(BATCH_ID, "long")
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )

    def _write(self, df: DataFrame, batch_id: int, mode: str) -> None:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = storage.folder_writer(typed_df, mode).options(**self.write_options)
        writer.parquet(batch_folder(self.folder, batch_id))


class KeyedTable:
    """A table with one row per key, upserted by every batch of a single stream.

    Each batch writes only its changed rows to ``changes``. Every ``snapshot_every`` batches, the
    accumulated changes are first compacted into a snapshot, along with earlier snapshots that cover
    no more batches than it does. As a result, a row is rewritten once each time its age doubles,
    reads scan few folders, and a batch can determine those folders without a directory listing.

    For tables that grow with history, set ``period`` to each row's start and end time columns.
    Files are then sorted by time so that lookups can skip data outside the requested periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        period: tuple[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._period = dict(zip(_PERIOD_COLUMNS, map(unix_seconds, period or ())))
        storage_schema = ", ".join(
            [
                schema,
                f"{_DELETED_COLUMN} boolean",
                *(f"{x} bigint" for x in self._period),
            ]
        )
        options = _SMALL_PAGE_OPTIONS if period else None
        self._changes = AppendTable(spark, f"{folder}/changes", storage_schema, options)
        self._snapshots = AppendTable(
            spark, f"{folder}/snapshots", storage_schema, options
        )

    def seed(self, df: DataFrame) -> None:
        """Initialise the table from ``df``, unless it is already seeded or has committed batches."""
        if not self._is_seeded() and not self._changes.batch_ids():
            self._write_snapshot(df.withColumn(_DELETED_COLUMN, lit(False)), 0)

    def upsert(
        self, df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Insert or replace rows by key. ``df`` must contain one row per key.

        Rows matching ``delete_if`` delete their key instead. A key's period must never shrink.
        """
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            start_id = self._start_of_snapshot(batch_id)
            merged_df = self._newest(self._versions(before=batch_id, since=start_id))
            # Keep tombstones for as long as an older snapshot may contain their keys.
            self._write_snapshot(
                merged_df if start_id else merged_df.filter(~col(_DELETED_COLUMN)),
                batch_id,
            )
        df = df.withColumn(
            _DELETED_COLUMN, lit(False) if delete_if is None else delete_if
        )
        if self._period:
            df = df.withColumns(self._period).sortWithinPartitions(*_PERIOD_COLUMNS)
        self._changes.append(df, batch_id)

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with the existing rows for its keys, apply ``combine`` and upsert the result."""
        with storage.cached(df):
            existing_df = self.lookup(df.select(*self.keys), before=batch_id)
            self.upsert(combine(df.unionByName(existing_df)), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state as of the start of batch ``before``."""
        return self._current(
            self._versions(self._last_batch() + 1 if before is None else before)
        )

    def lookup(
        self, probe_df: DataFrame, before: int, period_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows matching ``probe_df``, using a null-safe semi join on all its columns.

        The join columns must be immutable for each key. ``period_filter``, built by
        :func:`period_overlap_filter`, restricts the scan to matching periods.
        """
        versions_df = self._versions(before).filter(
            lit(True) if period_filter is None else period_filter
        )
        join_keys_df = probe_df.distinct().alias("probe")
        condition = null_safe_join_condition("stored", "probe", probe_df.columns)
        return self._current(
            versions_df.alias("stored").join(join_keys_df, condition, "left_semi")
        )

    def expired_folders(self) -> list[str]:
        """List the folders no longer needed for reads or replays, for a retention job to delete."""
        active_snapshot_ids = self._snapshots_before(self._last_batch())
        latest_snapshot_id = max(active_snapshot_ids, default=0)
        return [
            batch_folder(table.folder, batch_id)
            for table, retained_ids in (
                (self._snapshots, active_snapshot_ids),
                (self._changes, ()),
            )
            for batch_id in table.batch_ids()
            if batch_id < latest_snapshot_id and batch_id not in retained_ids
        ]

    def _is_seeded(self) -> bool:
        return storage.is_committed(self.spark, batch_folder(self._snapshots.folder, 0))

    def _last_batch(self) -> int:
        return max(self._changes.batch_ids(), default=-1)

    def _start_of_snapshot(self, snapshot_id: int) -> int:
        """Return the first batch a snapshot covers, found by clearing its index's lowest set bit."""
        index = snapshot_id // self.snapshot_every
        return (index & (index - 1)) * self.snapshot_every

    def _snapshots_before(self, batch_id: int) -> list[int]:
        """Return the ids of the snapshots that cover all batches compacted before ``batch_id``."""
        snapshot_ids = [
            max(batch_id - 1, 0) // self.snapshot_every * self.snapshot_every
        ]
        while start_id := self._start_of_snapshot(snapshot_ids[-1]):
            snapshot_ids.append(start_id)
        return snapshot_ids if snapshot_ids[0] or self._is_seeded() else []

    def _write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        if self._period:
            df = df.withColumns(self._period).orderBy(*_PERIOD_COLUMNS, *self.keys)
        self._snapshots.append(df, batch_id)

    def _versions(self, before: int, since: int = 0) -> DataFrame:
        snapshot_ids = self._snapshots_before(before)
        snapshots_df = self._snapshots.read_batches(
            [x for x in snapshot_ids if x > since or not since]
        )
        changes_df = self._changes.read_batches(
            range(max(snapshot_ids, default=0), before)
        )
        return changes_df.union(snapshots_df.withColumn(BATCH_ID, col(BATCH_ID) - 1))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        # A key has at most one version per folder read.
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(BATCH_ID))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .filter(col("age") == 1)
            .drop("age", BATCH_ID)
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._newest(versions_df)
            .filter(~col(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN, *_PERIOD_COLUMNS)
        )


def period_overlap_filter(
    df: DataFrame, time_column: str, margin: timedelta = timedelta()
) -> Column:
    """Build a filter for keyed rows whose period is within ``margin`` of any ``time_column`` value.

    The filter may also match other rows. It uses a limited number of range predicates, which are
    pushed down to the Parquet scan. Above that limit, ranges are merged across the smallest gaps.
    """
    slot = floor(unix_seconds(time_column) / _SLOT_SECONDS) * _SLOT_SECONDS
    slot_starts = [
        x for (x,) in df.select(slot.alias("x")).distinct().sort("x").take(_MAX_SLOTS)
    ]
    if len(slot_starts) in (0, _MAX_SLOTS):
        return lit(bool(slot_starts))
    largest_gaps = sorted(pairwise(slot_starts), key=lambda gap: gap[0] - gap[1])[
        : _MAX_FILTER_RANGES - 1
    ]
    bounds = sorted(
        [
            slot_starts[0],
            slot_starts[-1],
            *(bound for gap in largest_gaps for bound in gap),
        ]
    )
    period_start, period_end = map(col, _PERIOD_COLUMNS)
    margin_seconds = int(margin.total_seconds()) + 1
    overlap_predicates = (
        (period_end >= low - margin_seconds)
        & (period_start <= high + _SLOT_SECONDS + margin_seconds)
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return reduce(operator.or_, overlap_predicates)
