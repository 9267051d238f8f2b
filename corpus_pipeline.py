"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Edge cases are handled by each stage's operator, and
every stage accepts an empty DataFrame.

Run with ``python`` or ``spark-submit`` to write the sequences as Parquet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from odograph.llm import (
    exact_duplicates,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
)
from odograph.llm.documents import read
from odograph.llm.queries import tokenize_into_pieces
from odograph.session import create_session, stop
from odograph.storage import exists, materialize, workspace

# Pieces include their token ids in this pipeline, so a shard of this size is a few dozen megabytes.
SHARD_PIECES = 8192


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    return quality_rules.drop_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id. Null counts as empty."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group and all rows without words or id."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII are unchanged."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return personal_data.redact_pii(docs, length_column=length_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, one row per piece. Null text counts as empty."""
    pieces = tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    return packing.pack_pieces(pieces, docs.count(), shard_pieces=SHARD_PIECES).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    (first_name, first_stage), *middle_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as tables:
        docs = tables.store(first_stage(spark, read(spark, sf_dir), sf_dir), first_name)
        for name, stage in middle_stages:
            docs = tables.replace(docs, stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> None:
    """Run all stages and write one row per sequence. Fail fast if ``output`` already exists."""
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    packing.assemble_sequences(run(spark, data_dir)).write.parquet(output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = create_session("corpus-pipeline")
    try:
        write_sequences(spark, args.data_dir, args.output)
    except FileExistsError as error:
        parser.error(str(error))
    finally:
        stop(spark)


if __name__ == "__main__":
    main()
