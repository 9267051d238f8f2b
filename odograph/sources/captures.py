"""Readers for topic captures: messages stored as a Parquet file or a directory tree of them."""

from pyspark.sql import DataFrame, SparkSession

from odograph import schema, storage


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.MESSAGE_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )


def stream_capture(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a capture's files, oldest first, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema.MESSAGE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(to_exact_glob(path) if storage.is_file(spark, path) else path)


def to_exact_glob(path: str) -> str:
    """Return a glob pattern that matches only ``path``.

    Spark's file stream source requires a plain path to be a directory containing every file read
    so far. Neither restriction applies to a glob pattern.
    """
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{{{name}}}"
