"""Spatial grid bucketing for proximity searches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, explode, floor, radians, sequence, sin

from odograph.functions.geo import EARTH_RADIUS_KM

CUBE_KEYS = ("cube_x", "cube_y", "cube_z")


@dataclass(frozen=True)
class CubeGrid:
    """Spatial grid for finding positions within ``radius_m`` of each other.

    Cells are cubes in Earth-centred coordinates, so the poles and date line need no special case.
    """

    radius_m: float | Column
    # Larger cubes mean fewer cubes to search, but more candidates outside the radius.
    side_in_radii: int = 4

    @property
    def reach_m(self) -> float | Column:
        """Padded search radius. A chord never exceeds its arc; the margin only covers rounding."""
        return self.radius_m + 0.001

    def in_own_cube(self, points: DataFrame) -> DataFrame:
        """Add the :data:`CUBE_KEYS` columns of the cube that contains each position."""
        return points.withColumns(
            {name: self._cube(x) for name, x in to_earth_centred().items()}
        )

    def in_reached_cubes(self, points: DataFrame) -> DataFrame:
        """Explode each position into one row per cube that its search radius may overlap."""
        points = points.withColumns(to_earth_centred())
        for name in CUBE_KEYS:
            bounds = (self._cube(col(name) + sign * self.reach_m) for sign in (-1, 1))
            points = points.withColumn(name, explode(sequence(*bounds)))
        return points

    def _cube(self, metres: Column) -> Column:
        return floor(metres / (self.reach_m * self.side_in_radii))


def to_earth_centred() -> dict[str, Column]:
    """Convert an event's position to Earth-centred coordinates in metres, keyed by cube axis."""
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return {
        name: 1000 * EARTH_RADIUS_KM * component
        for name, component in zip(CUBE_KEYS, unit_vector)
    }
