"""Geospatial expressions for coordinate validation, distances and grid indexing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, nanvl, pi, radians, sin, sqrt

from odograph.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Grid resolutions, in cells per degree.
ZONES_PER_DEGREE = 20  # about 5.5 km
CELLS_PER_DEGREE = 100  # about 1.1 km
SPOTS_PER_DEGREE = 1000  # about 110 m


def is_on_globe(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true for in-range coordinates except (0, 0), which trackers send without a GPS fix."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid row index for a latitude, or the grid column index for a longitude."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def grid_cell_columns(prefix: str, cells_per_degree: int) -> dict[str, Column]:
    """Return the ``<prefix>_row`` and ``<prefix>_col`` columns for an event's grid cell."""
    return {
        f"{prefix}_row": grid_index("latitude", cells_per_degree),
        f"{prefix}_col": grid_index("longitude", cells_per_degree),
    }


def great_circle_km(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(as_column(to_latitude) - as_column(from_latitude)) / 2)
    sin_half_dlon = sin(
        radians(as_column(to_longitude) - as_column(from_longitude)) / 2
    )
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    half_angle = asin(
        sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    # Floating-point error can push the asin argument just above 1 for antipodal points, giving NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(half_angle, pi() / 2)
