"""Lloyd's k-means with custom initial centroids, which Spark ML's estimator does not support."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, expr, lit

from odograph.functions.columns import prevent_inlining

Centroids = list[tuple[float, ...]]


def with_nearest_centroid(
    points: DataFrame, dimensions: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add ``centre_no``, the one-based index of the nearest centroid. Ties go to the lowest index.

    The centroids are passed as a column. Inlining them as literals would force Spark to compile and
    warm up new generated code on every iteration.
    """
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - centres[{index * len(dimensions) + axis}], 2)"
            for axis, name in enumerate(dimensions)
        )
        for index in range(len(centroids))
    )
    nearest_index = array_position("distances", array_min("distances")).cast("int")
    return (
        points.withColumn("centres", prevent_inlining(lit(np.ravel(centroids))))
        .withColumn("distances", array(*map(expr, distance_exprs)))
        .select(*points.columns, nearest_index.alias("centre_no"))
    )


def refine_centroids(
    points: DataFrame,
    dimensions: Sequence[str],
    centroids: Centroids,
    max_iterations: int,
) -> Centroids:
    """Update each centroid to the mean of its assigned points, up to ``max_iterations`` times.

    Centroids of empty clusters are left unchanged. Each iteration is a single aggregation that
    collects one row per centroid.
    """
    for _ in range(max_iterations):
        clusters = with_nearest_centroid(points, dimensions, centroids).groupBy(
            "centre_no"
        )
        means = {row[0]: tuple(row[1:]) for row in clusters.avg(*dimensions).collect()}
        updated = [
            means.get(index, centroid)
            for index, centroid in enumerate(centroids, start=1)
        ]
        if updated == centroids:
            break
        centroids = updated
    return centroids
