"""Bucket join for proximity searches, with salting to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from odograph.storage import materialize

# Approximate number of ``residents`` rows per task in a skewed bucket.
ROWS_PER_SALT = 512
_SAMPLES_PER_SALT = 16


def join_across_owners(
    residents: DataFrame,
    visitors: DataFrame,
    bucket: Sequence[str],
    owner: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``visitors`` to ``residents`` on ``bucket``, keeping pairs whose ``owner`` differs.

    The caller sizes buckets to roughly the search range, assigns each ``residents`` row to one
    bucket, and replicates each ``visitors`` row to every bucket that may contain a match. Result
    columns are referenced as ``visitor.x`` and ``resident.x``.

    Skewed buckets are salted: each ``residents`` row gets one salt (``lane``), and ``visitors``
    rows are replicated across the salts. The bucket's dominant owner has dedicated salts that its
    own ``visitors`` rows skip, so a tracker flooding one location is not compared with itself. Skew
    is estimated from a sample, which affects only how the work is distributed.
    """
    join_keys = list(bucket)
    skewed_buckets = _find_skewed_buckets(residents, join_keys, owner, rows_per_salt)
    if not skewed_buckets.isEmpty():
        is_main_owner = col(owner).eqNullSafe(col("main_owner"))
        shared_salts = coalesce("shared_lanes", lit(1))
        dedicated_salts = coalesce("private_lanes", lit(0))
        row_hash = F.hash(*residents.columns)
        salt = when(
            is_main_owner, shared_salts + pmod(row_hash, dedicated_salts)
        ).otherwise(pmod(row_hash, shared_salts))
        probe_salts = sequence(
            lit(0),
            when(is_main_owner, shared_salts).otherwise(shared_salts + dedicated_salts)
            - 1,
        )
        residents = residents.join(skewed_buckets, join_keys, "left").withColumn(
            "lane", salt
        )
        visitors = visitors.join(skewed_buckets, join_keys, "left").withColumn(
            "lane", explode(probe_salts)
        )
        join_keys.append("lane")

    pairs = visitors.alias("visitor").join(
        residents.hint("merge").alias("resident"), join_keys
    )
    return pairs.filter(col(f"visitor.{owner}") != col(f"resident.{owner}"))


def _find_skewed_buckets(
    df: DataFrame, bucket: list[str], owner: str, rows_per_salt: int
) -> DataFrame:
    sample_interval = max(1, rows_per_salt // _SAMPLES_PER_SALT)
    salts_per_owner = (
        df.filter(xxhash64(*df.columns) % sample_interval == 0)
        .groupBy(*bucket, owner)
        .agg((count("*") * sample_interval / rows_per_salt).alias("lanes"))
    )
    bucket_stats = salts_per_owner.groupBy(*bucket).agg(
        F.sum("lanes").alias("lanes"),
        max_by(owner, "lanes").alias("main_owner"),
        ceil(F.max("lanes")).alias("private_lanes"),
        (floor(F.sum("lanes") - F.max("lanes")) + 1).alias("shared_lanes"),
    )
    return materialize(
        bucket_stats.filter(col("lanes") > 1).drop("lanes"), "crowded-buckets"
    )
