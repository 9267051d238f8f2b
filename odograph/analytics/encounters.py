"""Detect vehicle encounters with a spatiotemporal self-join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    radians,
    sequence,
    xxhash64,
)

from odograph.functions import geo, times
from odograph.functions.columns import all_not_null
from odograph.operators.buckets import join_across_owners
from odograph.operators.cubes import CUBE_KEYS, CubeGrid
from odograph.storage import materialize

# Time bucket width as a multiple of the tolerance. Wider buckets replicate each point fewer times
# but produce more candidate pairs.
_TOLERANCES_PER_TIME_BUCKET = 3


def vehicle_encounters(
    points: DataFrame,
    radius_m: float = 50.0,
    tolerance: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Return the encounter count, first and last time, and minimum distance per vehicle pair.

    An encounter is two timed points within ``radius_m`` and ``tolerance`` of each other. Points are
    bucketed by location and time. Each probes only the buckets within its radius, and only forwards
    in time, so every encounter is found once.
    """
    positions = points.filter(all_not_null("vehicle_id"))
    positions = positions.select(
        "vehicle_id", "event_time", "latitude", "longitude"
    ).distinct()
    positions = materialize(positions, "fixes")

    grid = CubeGrid(radius_m)
    bucket_width = max(tolerance * _TOLERANCES_PER_TIME_BUCKET, timedelta(seconds=1))
    event_bucket = times.time_bucket_index("event_time", bucket_width)
    last_bucket = times.time_bucket_index(
        times.shift_timestamp("event_time", tolerance), bucket_width
    )
    probes = positions.withColumn("slot", explode(sequence(event_bucket, last_bucket)))
    candidates = join_across_owners(
        residents=grid.in_own_cube(positions).withColumn(
            "bucket", xxhash64(*CUBE_KEYS, event_bucket)
        ),
        visitors=grid.in_reached_cubes(probes).withColumn(
            "bucket", xxhash64(*CUBE_KEYS, "slot")
        ),
        bucket=["bucket"],
        owner="vehicle_id",
    )
    return _summarise_encounters(_filter_encounters(candidates, grid, tolerance))


def _filter_encounters(
    pairs: DataFrame, grid: CubeGrid, tolerance: timedelta
) -> DataFrame:
    """Filter candidate pairs to encounters, applying cheap predicates before the trigonometry."""
    gap_micros = times.micros_between("visitor.event_time", "resident.event_time")
    is_ordered = (gap_micros > 0) | (
        col("visitor.vehicle_id") < col("resident.vehicle_id")
    )
    lat_delta_rad = radians(col("visitor.latitude") - col("resident.latitude"))
    distance_m = 1000 * geo.great_circle_km(
        "visitor.latitude",
        "visitor.longitude",
        "resident.latitude",
        "resident.longitude",
    )
    return pairs.filter(
        gap_micros.between(0, times.to_micros(tolerance))
        & is_ordered
        & (F.abs(lat_delta_rad) <= grid.reach_m / (geo.EARTH_RADIUS_KM * 1000))
        & (distance_m <= grid.radius_m)
    ).withColumn("distance_m", distance_m)


def _summarise_encounters(encounters: DataFrame) -> DataFrame:
    vehicle_columns = ("visitor.vehicle_id", "resident.vehicle_id")
    return encounters.groupBy(
        least(*vehicle_columns).alias("vehicle_a"),
        greatest(*vehicle_columns).alias("vehicle_b"),
    ).agg(
        count("*").alias("meetings"),
        F.min("visitor.event_time").alias("first_time"),
        F.max("resident.event_time").alias("last_time"),
        F.min("distance_m").alias("min_distance_m"),
    )
