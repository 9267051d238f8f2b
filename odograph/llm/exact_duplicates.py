"""Sort-based exact deduplication using only built-in Spark functions.

The normalised texts are range partitioned on boundaries drawn from a sample. Spark's external sort
makes equal texts adjacent, and a window groups them by their full text, so equality does not
depend on a hash.

The partition key holds a text's prefix and hash, which keeps the sample small regardless of text
length. Hot keys (texts with enough duplicates to fill a partition) are salted so that they can span
partitions; the totals for those few groups come from a map-side aggregation instead.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from odograph.llm.expressions import ascii_lower, let
from odograph.operators.partitions import get_shuffle_partitions

KeepStrategy = Literal["smallest", "largest"]

# Duplicate groups smaller than this are not worth salting.
MIN_HOT_KEY_ROWS = 256

_RANGE_KEY_CHARACTERS = 16
_SAMPLE_ROWS_PER_HOT_KEY = 32


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns for each row ``doc_id``, ``keep_id`` (the group's smallest or largest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Null text is treated as empty, and texts of any length are compared in full. Exactly one row per
    group is kept, even if entire rows are duplicated; a null id is kept only if the group has no
    non-null id. Other columns are ignored, and empty input produces empty output.
    """
    marked = _mark_duplicate_groups(docs.select("doc_id", "text"), keep, min_hot_rows)
    digest = sha2("content", 256).alias("text_sha256")
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", digest)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns unchanged."""
    return (
        _mark_duplicate_groups(docs, keep, min_hot_rows).filter("kept").select("row.*")
    )


def _normalised_text() -> Column:
    return ascii_lower(coalesce("row.text", lit("")))


def _mark_duplicate_groups(
    docs: DataFrame, keep: KeepStrategy, min_hot_rows: int
) -> DataFrame:
    """Wrap each document in a ``row`` struct and add ``content`` and duplicate group columns."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keep_agg, keep_order = (
        (F.min, asc_nulls_last) if keep == "smallest" else (F.max, desc)
    )
    rows = docs.select(struct("*").alias("row"))
    hot_hashes = _find_hot_key_hashes(rows, min_hot_rows)

    partitioned = rows.withColumn(
        "place", _range_partition_key(hot_hashes)
    ).repartitionByRange("place")
    rank_window = Window.partitionBy("place", "content").orderBy(
        keep_order("row.doc_id")
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = partitioned.withColumn("content", _normalised_text()).withColumns(
        {
            "keep_id": keep_agg("row.doc_id").over(group_window),
            "group_size": count("*").over(group_window),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    if not hot_hashes:
        return marked

    # Safe to broadcast: one fixed-size row per hot key, so at most a few per shuffle partition.
    hot_totals = (
        rows.filter(xxhash64(_normalised_text()).isin(hot_hashes))
        .groupBy(_normalised_text().alias("content"))
        .agg(keep_agg("row.doc_id").alias("hot_id"), count("*").alias("hot_size"))
        .select(sha2("content", 256).alias("hot_text"), "hot_id", "hot_size")
    )
    is_hot = col("place.hash").isin(hot_hashes)
    joined = marked.withColumn("hot_text", when(is_hot, sha2("content", 256))).join(
        broadcast(hot_totals), "hot_text", "left"
    )
    keep_id = coalesce("hot_id", "keep_id")
    return joined.withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("hot_size", "group_size"),
            "kept": col("kept") & col("row.doc_id").eqNullSafe(keep_id),
        }
    )


def _range_partition_key(hot_hashes: list[int]) -> Column:
    """Build the range partition key. Equal texts share a key, except hot keys, which are salted."""

    def build_key(content: Column) -> Column:
        salt = when(xxhash64(content).isin(hot_hashes), F.hash("row.doc_id")).otherwise(
            0
        )
        return struct(
            substring(content, 1, _RANGE_KEY_CHARACTERS).alias("start"),
            xxhash64(content).alias("hash"),
            salt.alias("salt"),
        )

    return let(_normalised_text(), build_key)


def _find_hot_key_hashes(rows: DataFrame, min_hot_rows: int) -> list[int]:
    """Sample the rows to find hashes of texts with enough duplicates to fill half a partition."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_threshold = max(min_hot_rows, rows.count() // (2 * num_partitions), 1)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_threshold)
    counts = (
        rows.sample(fraction, seed=0)
        .groupBy(xxhash64(_normalised_text()).alias("hash"))
        .count()
    )
    hot_keys = counts.filter(col("count") >= hot_threshold * fraction).orderBy(
        desc("count")
    )
    return [row["hash"] for row in hot_keys.take(4 * num_partitions)]
