"""Partitioning helpers that control task parallelism."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id

MERGE_SALT_COLUMN = "merge_lane"
# With up to a million scan tasks, no group merges more sketches than this in either stage.
TASKS_PER_SALT = 1000

_FILES_PER_SKETCH = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_merge_salt(df: DataFrame, tasks_per_salt: int = TASKS_PER_SALT) -> DataFrame:
    """Add :data:`MERGE_SALT_COLUMN` to merge sketches in two stages: with the salt, then without.

    Scan parallelism is preserved, even if few executors are available at planning time.
    """
    return df.withColumn(
        MERGE_SALT_COLUMN, floor(spark_partition_id() / tasks_per_salt)
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to just enough partitions to keep the cluster busy, without a shuffle.

    Intended for ``percentile_approx``, whose sketches cannot be merged in two stages using
    :func:`with_merge_salt`. Every task sends one sketch per group to a single merge task, so avoid
    running one task per file. A large input still gets many partitions, even if the cluster has
    not scaled up yet.
    """
    spark = df.sparkSession
    cluster_partitions = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return df.coalesce(
        max(cluster_partitions, len(df.inputFiles()) // _FILES_PER_SKETCH)
    )
