"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of
bounded size, and each shard is packed with a fixed number of open sequences. A piece goes into the
sequence where it leaves the least free space. If none fits, a new one is opened and the fullest is
closed.

Spark sorts each shard into buckets of about as many pieces as there are open sequences, longest
first within a bucket, so that short pieces arrive while the sequences they can fill are still open.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from odograph.llm.tokens import ID_BYTES, pack_ids

SEQUENCE_CAPACITY = 2048
MAX_OPEN_BINS = 4096
SHARD_PIECES = 32_768


class OpenBins:
    """Tracks at most ``max_open_bins`` open bins, indexed by free space using a bitset."""

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._spare = max_open_bins
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = {}
        self._numbers = count()

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it and return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a piece has {length} tokens; 1 to {self._capacity} fit")
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._spare < 0:
            self._take(_lowest_set_bit(self._rooms))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_by_room.setdefault(free_space, []).append(bin_id)
        self._rooms |= 1 << free_space
        self._spare -= 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._spare += 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def split_into_pieces(
    tokenized: DataFrame, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Append ``end_id`` to each row's ``token_ids`` and split them into pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``token_ids``. All but a document's last piece are full. A document with empty or null
    tokens yields one piece containing only ``end_id``. Other columns are ignored.
    """
    terminated_ids = concat(coalesce("token_ids", lit(b"")), lit(pack_ids([end_id])))
    stride = lit(capacity * ID_BYTES)
    starts = sequence(lit(1), F.length("closed"), stride)
    pieces = transform(starts, lambda start: substr("closed", start, stride))
    return (
        tokenized.select("doc_id", terminated_ids.alias("closed"))
        .select("doc_id", posexplode(pieces).alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (F.length("token_ids") / ID_BYTES).cast("long").alias("length"),
            "token_ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    expected_pieces: int,
    capacity: int = SEQUENCE_CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through,
    except existing ``sequence_id`` and ``offset`` columns, which are replaced. ``expected_pieces``
    is only used for sizing, so the document count is a good enough estimate.

    Every row is placed exactly once, including duplicates and null ids. Empty input gives empty
    output. Ties on length are broken by id, so the result does not depend on input order or
    partitioning, and task retries are deterministic.
    """
    num_shards = max(1, math.ceil(expected_pieces / shard_pieces))
    num_buckets = max(1, round(expected_pieces / num_shards / open_bins))
    bucket = pmod(xxhash64("doc_id", "piece"), lit(num_buckets))
    sorted_pieces = (
        pieces.drop("sequence_id", "offset")
        .repartition(num_shards, "doc_id", "piece", "length")
        .sortWithinPartitions(bucket, desc("length"), "doc_id", "piece")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        shard_id = TaskContext.get().partitionId()
        for batch in batches:
            placements = [bins.place(length) for length in batch["length"].to_pylist()]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            batch_with_ids = batch.append_column(
                "sequence_id", pa.array((shard_id << 32) + bin_ids)
            )
            yield batch_with_ids.append_column("offset", pa.array(offsets))

    output_schema = (
        StructType([*sorted_pieces.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_partition, output_schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``token_ids``, ``doc_ids`` and ``offsets``. The offsets mark where each
    document starts, as needed for attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
