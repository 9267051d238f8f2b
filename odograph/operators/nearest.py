"""Nearest-neighbour join of positions to any number of sites, with no distance limit.

Sites are indexed in a tree of nested cubes in Earth-centred coordinates. Each position descends the
tree through equi-joins, pruning cubes that can contain neither a site closer than the best so far
nor a geofence that covers the position. Only a few cubes remain at each level, so the number of
comparisons per position grows logarithmically with the number of sites.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from odograph.functions import geo
from odograph.functions.columns import alias_columns
from odograph.operators.cubes import CUBE_KEYS, to_earth_centred
from odograph.storage import materialize

# Minimum ratio of a level's cube count to that of its parent level.
BRANCHING_FACTOR = 8

# Candidate cube sizes, from the scale of the Earth down to one metre.
_CUBE_SIZES_M = [2.0**power for power in range(23, -1, -1)]
_ROUNDING_TOLERANCE_M = 0.001
_POSITION_COLUMNS = ("latitude", "longitude")


def with_nearest_site(
    points: DataFrame,
    key: str,
    sites: DataFrame,
    branching_factor: int = BRANCHING_FACTOR,
) -> DataFrame:
    """Add the nearest ``site_id``, its ``distance_m`` and an ``is_fenced`` flag to ``points``.

    ``key`` uniquely identifies a point. ``sites`` must have ``site_id``, a position and
    ``radius_m``. Ties are broken by the smallest id. If there are no sites, ``site_id`` and
    ``distance_m`` are null. ``is_fenced`` is true within the radius of any site, nearest or not.
    """
    leaves = sites.groupBy(*_POSITION_COLUMNS).agg(
        F.min("site_id").alias("site_id"), F.max("radius_m").alias("radius_m")
    )
    leaves = materialize(leaves.withColumns(to_earth_centred()), "sites")
    levels = [
        lit(0),
        *map(_cube, _choose_cube_sizes(leaves, branching_factor)),
        col("site_id"),
    ]

    point_window = Window.partitionBy(key)
    distance_m = 1000 * geo.great_circle_km(
        *_POSITION_COLUMNS, "site.latitude", "site.longitude"
    )
    is_fenced = col("is_fenced") | bool_or(distance_m <= col("site.radius_m")).over(
        point_window
    )
    lower_bound_m = _distance_to_box_m("low", "high") - _ROUNDING_TOLERANCE_M
    may_be_in_geofence = ~col("is_fenced") & (lower_bound_m <= col("site.radius_m"))
    is_candidate = (
        (lower_bound_m <= col("best")) | may_be_in_geofence | col("site").isNull()
    )

    frontier = points.withColumns(
        {**to_earth_centred(), "node": levels[0], "is_fenced": lit(False)}
    )
    for parent, node in zip(levels, levels[1:]):
        frontier = (
            frontier.select(
                *points.columns, *CUBE_KEYS, "is_fenced", col("node").alias("parent")
            )
            .join(_build_tree_level(leaves, parent, node), "parent", "left")
            .withColumn(
                "best", F.min(_distance_to_box_m("site", "site")).over(point_window)
            )
            .withColumn("is_fenced", coalesce(is_fenced, lit(False)))
            .filter(is_candidate)
        )
    nearest = F.min(struct(distance_m.alias("distance_m"), "site.site_id")).alias(
        "nearest"
    )
    matches = frontier.groupBy(*points.columns, "is_fenced").agg(nearest)
    return matches.select(
        *points.columns, "nearest.site_id", "nearest.distance_m", "is_fenced"
    )


def _cube(side_m: float) -> Column:
    return struct(*(floor(col(axis) / side_m).alias(axis) for axis in CUBE_KEYS))


def _choose_cube_sizes(leaves: DataFrame, branching_factor: int) -> list[float]:
    """Return the cube sizes that subdivide the sites enough to justify another tree level."""
    estimates = (
        approx_count_distinct(xxhash64(_cube(size)), 0.2) for size in _CUBE_SIZES_M
    )
    total, *counts = leaves.agg(F.count("*"), *estimates).first()
    sizes, parent_count = [], 1
    for size, count in zip(_CUBE_SIZES_M, counts):
        if branching_factor * parent_count <= count <= total / 2:
            sizes.append(size)
            parent_count = count
    return sizes


def _build_tree_level(leaves: DataFrame, parent: Column, node: Column) -> DataFrame:
    """Return each node of a level with its bounding box and its largest-radius ``site``."""
    aggregates = {
        "low": struct(*(F.min(axis).alias(axis) for axis in CUBE_KEYS)),
        "high": struct(*(F.max(axis).alias(axis) for axis in CUBE_KEYS)),
        "site": F.max(struct("radius_m", "site_id", *_POSITION_COLUMNS, *CUBE_KEYS)),
    }
    nodes = leaves.groupBy(parent.alias("parent"), node.alias("node")).agg(
        *alias_columns(aggregates)
    )
    return materialize(nodes, "site-cubes")


def _distance_to_box_m(min_corner: str, max_corner: str) -> Column:
    """Return the Euclidean distance from a point to the bounding box with the given corners."""
    gaps = (
        greatest(
            col(min_corner)[axis] - col(axis),
            col(axis) - col(max_corner)[axis],
            lit(0.0),
        )
        for axis in CUBE_KEYS
    )
    return sqrt(sum(gap * gap for gap in gaps))
