"""Helpers for processing text with NumPy and Arrow in size-bounded blocks inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 2**20

# Per-row overhead added to the text size, so that blocks of empty strings are also bounded.
_ROW_BYTES = 64
_ODD_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Sequence]],
    schema: str,
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each block of ``df``. It must return the columns defined in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.record_batch(func(block), schema=arrow_schema)
        # Python workers are reused across tasks, so release memory that the next stage may need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each block once its ``text`` plus overhead reaches ``block_bytes``."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
        start = consumed_bytes = 0
        while (
            stop := np.searchsorted(end_offsets, consumed_bytes + remaining_bytes) + 1
        ) <= len(batch):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
            remaining_bytes = block_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
        if start < len(batch):
            buffer.append(batch[start:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def cache_per_worker[T, R](
    spark: SparkSession, factory: Callable[[T], R], data: T
) -> Callable[[], R]:
    """Broadcast ``data`` and return a getter that caches ``factory(data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> R:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, so ``split`` and ``lower`` only act on ASCII characters."""
    return texts.cast(pa.binary()).to_pylist()


def hash_items(items: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each ordered pair of 64-bit values."""
    combined = left * _ODD_MULTIPLIERS[0] + right
    for multiplier in _ODD_MULTIPLIERS[1:]:
        combined ^= combined >> 31
        combined *= multiplier
    combined ^= combined >> 31
    return combined


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``hashes``. Input shorter than ``ngram_size`` is hashed as one n-gram."""
    ngram_hashes = hashes
    for offset in range(1, min(ngram_size, len(hashes))):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[offset:])
    return ngram_hashes
