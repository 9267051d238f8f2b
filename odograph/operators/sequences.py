"""Skew-aware window functions that stay parallel when one key holds much of the data.

A plain window sends all rows of a key to one task, and fleet data has heavily skewed keys: the
factory id of unconfigured trackers, the placeholder delivery id, and null. :class:`Sequences` salts
these hot keys by *range*, which preserves row order:

1. A deterministic hash sample of the rows identifies the hot keys.
2. The sampled rows act as range *boundaries* that split each hot key into *spans*, each ending at a
   boundary. Eight spans form a *slice*, and the window is partitioned by key and slice.
3. For ``lag`` and ``lead``, the spans at a slice's edge are replicated into the adjacent slice.
   A span contains at least its boundary row, so every row's neighbours are in its partition.
4. For running aggregates, each slice's total is propagated to the other slices of its key. This
   reads the hot rows twice, so they are materialized, while all other rows use a plain window.
5. Runs are partially aggregated within each slice, and only the partial results are merged.

Results are exact and do not depend on which rows are sampled. Without a hot key, the plan is a
plain window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from odograph.functions.columns import ColumnOrName, as_column, null_safe_join_condition
from odograph.operators.partitions import get_shuffle_partitions
from odograph.storage import materialize

# Approximate minimum rows per slice. A key is not worth splitting into fewer than four slices.
SLICE_ROWS_SETTING = "spark.odograph.minSliceRows"
DEFAULT_SLICE_ROWS = 12_000
_MIN_SLICES = 4
# Share of all rows that a key must exceed to be hot. Defaults to one shuffle partition's share.
HOT_KEY_SHARE_SETTING = "spark.odograph.hotKeyShare"

_SPANS_PER_SLICE = 8
_SAMPLES_PER_PARTITION = 128
# Caps everything this module collects or broadcasts, regardless of input size.
_MAX_SAMPLES = 131_072

_SPAN_COLUMN = "_span"
_SLICE_COLUMN = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate paired with a function that merges two of its partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: Column


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        F.sum, lambda a, b: coalesce(a + b, a, b), as_column(value)
    )


def count_of(condition: ColumnOrName | None = None) -> MergeableAggregate:
    """Count all rows, or only those that satisfy ``condition``."""
    if condition is None:
        return sum_of(lit(1))
    return sum_of(when(as_column(condition), 1).otherwise(0))


def max_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.max, greatest, as_column(value))


def min_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.min, least, as_column(value))


@dataclass(frozen=True)
class _HotKeySamples:
    """Range boundaries for the hot keys: a sorted array of ``count`` sampled sort keys."""

    places: Column
    count: int
    is_hot: Column
    own_place: Column

    def with_span(self, rows: DataFrame) -> DataFrame:
        """Add the span index: the number of boundaries that sort before the row.

        Uses binary search. The index is null if the row's key is not hot.
        """
        span = col(_SPAN_COLUMN)
        rows = rows.withColumn(_SPAN_COLUMN, when(self.is_hot, 0))
        for stride in (2**power for power in reversed(range(self.count.bit_length()))):
            is_past_boundary = get(self.places, span + (stride - 1)) < self.own_place
            rows = rows.withColumn(
                _SPAN_COLUMN, when(is_past_boundary, span + stride).otherwise(span)
            )
        return rows


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    Each method adds columns and returns a new instance; :attr:`rows` returns the result. Null is
    treated as a regular key. The ``order_by`` columns must uniquely identify a row within its key.
    """

    _frame: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _marks: _HotKeySamples | None
    _is_cheap_to_reread: bool
    # Rows of non-hot keys, set once ``_frame`` holds only the materialized hot rows.
    _ordinary: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        is_cached: bool = False,
    ) -> Sequences:
        """Create sequences from ``rows``, detecting hot keys in one sampling pass.

        Set ``is_cached`` for cached input, such as a micro-batch, to skip materializing hot rows.
        """
        return cls(
            rows,
            tuple(keys),
            tuple(order_by),
            _sample_hot_keys(rows, keys, order_by),
            is_cached,
        )

    @property
    def rows(self) -> DataFrame:
        return self._with_ordinary(self._frame).drop(_SLICE_COLUMN)

    @property
    def is_sliced(self) -> bool:
        return self._marks is not None

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot; never null."""
        return self._marks.is_hot if self.is_sliced else lit(False)

    def derive(self, **columns: Column) -> Sequences:
        """Add columns computed from row-level expressions."""
        return self._extended(self._frame.withColumns(columns), columns)

    def neighbours(
        self,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        reach: int = 1,
    ) -> Sequences:
        """Add lag and lead columns, which are null past either end of a sequence.

        Column ``x`` is added as ``prev_x`` or ``next_x``. A ``reach`` above 1 also adds
        ``prev2_x``, ``next2_x`` and so on.
        """
        if not 1 <= reach <= _SPANS_PER_SLICE // 2:
            raise ValueError(
                f"reach must be from 1 to {_SPANS_PER_SLICE // 2}, not {reach}"
            )
        window = self._window().orderBy(*self._order)
        columns = {}
        for offset in range(1, reach + 1):
            suffix = "" if offset == 1 else offset
            columns |= {
                f"prev{suffix}_{x}": lag(x, offset).over(window) for x in previous
            }
            columns |= {
                f"next{suffix}_{x}": lead(x, offset).over(window) for x in following
            }
        if not self.is_sliced:
            return self.derive(**columns)
        replicated_df = self._with_edge_copies(
            reach if previous else 0, reach if following else 0
        )
        result_df = (
            replicated_df.withColumns(columns).filter(col("_copy") == 0).drop("_copy")
        )
        return self._extended(result_df, columns)

    def so_far(self, **aggregates: MergeableAggregate) -> Sequences:
        """Add running aggregates up to and including the current row."""
        return self._running(aggregates, asc, Window.currentRow)

    def before(self, **aggregates: MergeableAggregate) -> Sequences:
        """Add aggregates over all preceding rows; null for the first row."""
        return self._running(aggregates, asc, -1)

    def after(self, **aggregates: MergeableAggregate) -> Sequences:
        """Add aggregates over all following rows; null for the last row."""
        return self._running(aggregates, desc, -1)

    def overall(self, **aggregates: MergeableAggregate) -> Sequences:
        """Add aggregates over all rows with the same key."""
        key_window = Window.partitionBy(*self._keys)
        aggregates = {
            name: replace(agg, combine=coalesce) for name, agg in aggregates.items()
        }
        return self._fold(aggregates, self._window(), key_window)

    def runs(
        self,
        is_run_start: Column,
        constant_columns: Sequence[str] = (),
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Aggregate runs of consecutive rows, starting a new run wherever ``is_run_start`` is true.

        Returns the keys, ``run_no`` (the running count of run starts), the ``constant_columns``,
        which must not vary within a run, and the aggregates. Even with a hot key, the input is read
        and shuffled only once.
        """
        df = self._with_ordinary(self._in_slices())
        running_window = (
            self._window()
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partial_runs = (
            df.withColumn("run_no", count_if(is_run_start).over(running_window))
            .groupBy(*self._identity, "run_no", *constant_columns)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        if not self.is_sliced:
            return partial_runs

        partial_runs = materialize(partial_runs, "runs")
        is_hot = col(_SLICE_COLUMN) != _UNSLICED
        start_counts = (
            partial_runs.filter(is_hot)
            .groupBy(*self._identity)
            .agg(F.max("run_no").alias("n"))
        )
        run_offset = F.sum("n").over(
            Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        ) - col("n")
        run_no = (col("own.run_no") + col("rest.n")).alias("run_no")
        merged_runs = (
            self._beside_carried(
                partial_runs.filter(is_hot), start_counts.withColumn("n", run_offset)
            )
            .groupBy(*(f"own.{key}" for key in self._keys), run_no, *constant_columns)
            .agg(
                *(
                    agg.aggregate(f"own.{name}").alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        return merged_runs.unionByName(partial_runs.filter(~is_hot).drop(_SLICE_COLUMN))

    @property
    def _identity(self) -> list[str]:
        return [*self._keys, _SLICE_COLUMN] if self.is_sliced else list(self._keys)

    def _in_slices(self) -> DataFrame:
        if not self.is_sliced or _SLICE_COLUMN in self._frame.columns:
            return self._frame
        return (
            self._marks.with_span(self._frame)
            .withColumn(_SLICE_COLUMN, _get_slice_id())
            .drop(_SPAN_COLUMN)
        )

    def _with_ordinary(self, df: DataFrame) -> DataFrame:
        return df if self._ordinary is None else df.unionByName(self._ordinary)

    def _beside_carried(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Broadcast join one row per hot-key slice. The sample size bounds the number of slices."""
        condition = null_safe_join_condition("own", "rest", self._identity)
        return df.alias("own").join(
            broadcast(per_slice_df).alias("rest"), condition, "left"
        )

    def _extended(self, df: DataFrame, columns: Mapping[str, Column]) -> Sequences:
        """Return a copy backed by ``df``, adding ``columns`` to any split-off non-hot rows."""
        non_hot_df = (
            None if self._ordinary is None else self._ordinary.withColumns(columns)
        )
        return replace(self, _frame=df, _ordinary=non_hot_df)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._identity)

    def _running(
        self,
        aggregates: Mapping[str, MergeableAggregate],
        direction: Callable[[str], Column],
        frame_end: int,
    ) -> Sequences:
        row_window = self._window().orderBy(*map(direction, self._order))
        slice_window = Window.partitionBy(*self._keys).orderBy(direction(_SLICE_COLUMN))
        return self._fold(
            aggregates,
            row_window.rowsBetween(Window.unboundedPreceding, frame_end),
            slice_window.rowsBetween(Window.unboundedPreceding, -1),
        )

    def _fold(
        self,
        aggregates: Mapping[str, MergeableAggregate],
        rows: WindowSpec,
        slice_window: WindowSpec,
    ) -> Sequences:
        """Aggregate each slice over ``rows``, then merge in slice totals over ``slice_window``."""
        local_columns = {
            name: agg.aggregate(agg.value).over(rows)
            for name, agg in aggregates.items()
        }
        if not self.is_sliced:
            return self.derive(**local_columns)

        df = self._in_slices()
        if not self._is_cheap_to_reread:
            hot_df = materialize(df.filter(self._marks.is_hot), "hot-rows")
            non_hot_df = df.filter(~self._marks.is_hot)
            split = replace(
                self, _frame=hot_df, _ordinary=non_hot_df, _is_cheap_to_reread=True
            )
            return split._fold(aggregates, rows, slice_window)

        slice_totals = (
            df.filter(self._marks.is_hot)
            .groupBy(*self._identity)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_slice_totals = slice_totals.withColumns(
            {
                name: agg.aggregate(name).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        joined_df = self._beside_carried(
            df.withColumns(local_columns), cross_slice_totals
        )
        passthrough_columns = [
            f"own.{name}" for name in df.columns if name not in aggregates
        ]
        merged_columns = [
            agg.combine(col(f"rest.{name}"), col(f"own.{name}")).alias(name)
            for name, agg in aggregates.items()
        ]
        return self._extended(
            joined_df.select(*passthrough_columns, *merged_columns), local_columns
        )

    def _with_edge_copies(self, trailing_spans: int, leading_spans: int) -> DataFrame:
        """Assign rows to their slices (``_copy`` 0) and replicate edge rows to adjacent slices."""
        slice_id = _get_slice_id()
        span_offset = col(_SPAN_COLUMN) % _SPANS_PER_SLICE
        slice_ids = (
            when(
                span_offset >= _SPANS_PER_SLICE - trailing_spans,
                array(slice_id, slice_id + 1),
            )
            .when(
                (span_offset < leading_spans) & (slice_id > 0),
                array(slice_id, slice_id - 1),
            )
            .otherwise(array(slice_id))
        )
        span_df = self._marks.with_span(self.rows)
        return span_df.select(
            "*", posexplode(slice_ids).alias("_copy", _SLICE_COLUMN)
        ).drop(_SPAN_COLUMN)


def _get_slice_id() -> Column:
    return coalesce((col(_SPAN_COLUMN) / _SPANS_PER_SLICE).cast("int"), lit(_UNSLICED))


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _HotKeySamples | None:
    """Sample range boundaries for the hot keys, or return None if no key is hot.

    A key is hot if it fills several slices and, by default, a whole shuffle partition.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    hot_key_share = float(
        spark.conf.get(HOT_KEY_SHARE_SETTING, str(1 / num_partitions))
    )

    key_hash = xxhash64(*keys)
    sort_key = struct(*dict.fromkeys([*keys, *order_by]))
    # Hash only the keys and the tie-breaker, so sampling can run before event times are parsed.
    sample_hash = xxhash64(*keys, order_by[-1])
    sample_df = (
        rows.filter(sample_hash % max(1, min_slice_rows // _SPANS_PER_SLICE) == 0)
        .select(
            key_hash.alias("key_hash"),
            sample_hash.alias("draw"),
            sort_key.alias("place"),
        )
        # A limit merges each task's top rows in one task, so repartition after a large scan.
        .repartition(math.isqrt(num_partitions), "draw")
        .orderBy("draw")
        .limit(min(num_partitions * _SAMPLES_PER_PARTITION, _MAX_SAMPLES))
    )
    samples = sample_df.orderBy("place").toArrow()
    threshold = max(_MIN_SLICES * _SPANS_PER_SLICE, hot_key_share * len(samples))
    hot_hashes = [
        key
        for key, count in Counter(samples["key_hash"].to_pylist()).items()
        if count > threshold
    ]
    if not hot_hashes:
        return None

    boundaries = (
        samples["place"]
        .filter(pc.is_in(samples["key_hash"], pa.array(hot_hashes)))
        .combine_chunks()
    )
    # Use a scalar subquery instead of a literal to keep boundaries out of printed and logged plans.
    boundaries_df = spark.createDataFrame(
        pa.table(
            {"places": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}
        ),
        StructType().add("places", ArrayType(sample_df.schema["place"].dataType)),
    )
    return _HotKeySamples(
        boundaries_df.scalar(),
        len(boundaries),
        is_hot=key_hash.isin(hot_hashes),
        own_place=sort_key,
    )
