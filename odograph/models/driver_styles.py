"""Cluster drivers into driving styles by average speed, speeding rate and delay rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from odograph.functions import speeds
from odograph.functions.columns import all_not_null
from odograph.storage import materialize

PROFILE_METRICS = ("avg_speed", "speeding_share", "delay_share")


def build_driver_profiles(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Aggregate profile metrics for each driver with at least ``min_events`` cleaned events."""
    profiles = (
        events.filter(all_not_null("driver_name"))
        .groupBy("driver_name")
        .agg(
            count("*").alias("events"),
            avg("speed").alias("avg_speed"),
            avg(speeds.is_speeding().cast("int")).alias("speeding_share"),
            avg(speeds.is_delayed().cast("int")).alias("delay_share"),
        )
    )
    return profiles.filter(col("events") >= min_events)


def segment_drivers(events: DataFrame, num_segments: int = 3) -> DataFrame:
    """Return driver profiles with a k-means ``segment``, numbered from 1 by ascending speed."""
    profiles = materialize(build_driver_profiles(events), "driver-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(1))

    vectors = _standardise_features(profiles)
    clustered = KMeans(k=num_segments, seed=0, tol=0.01).fit(vectors).transform(vectors)
    cluster_speeds = clustered.groupBy("prediction").agg(
        avg("avg_speed").alias("speed")
    )
    clusters_by_speed = [
        row.prediction for row in cluster_speeds.orderBy("speed").take(num_segments)
    ]
    segment = array_position(lit(clusters_by_speed), col("prediction")).cast("int")
    return clustered.select(*profiles.columns, segment.alias("segment"))


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a ``features`` vector of z-scores, using 0 for metrics with zero variance."""
    metric_stats = profiles.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in PROFILE_METRICS)
    ).first()
    z_scores = (
        (col(name) - mean) / stddev if has_variance and stddev else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(PROFILE_METRICS, metric_stats)
    )
    return profiles.withColumn("features", array_to_vector(array(*z_scores)))
