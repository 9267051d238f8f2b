"""Helpers for reading, projecting and sampling document tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from odograph.sources.tables import table_path

# Row limit for broadcasting a table of a few numeric columns: under 100 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``.

    Null text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = coalesce(make_valid_utf8("text"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def bounded_sample(docs: DataFrame, size: int, partitions: int) -> DataFrame:
    """Return a deterministic, shuffled sample of about ``size`` documents, at most ``2 * size``."""
    row_hash = xxhash64("doc_id", "text")
    sample = docs.filter(pmod(row_hash, lit(max(docs.count(), 1))) < size).limit(
        2 * size
    )
    return sample.repartition(partitions, "doc_id", "text").sortWithinPartitions(
        row_hash
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table of up to :data:`MAX_BROADCAST_ROWS` rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
