"""Geospatial column expressions. Coordinates are in degrees, always in (longitude, latitude) order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from fareground.functions import ColumnOrName, as_column
from fareground.functions.numeric import all_of, is_finite

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0
MAX_LONGITUDE = 180.0
MAX_LATITUDE = 90.0


def is_usable(coordinate: ColumnOrName) -> Column:
    """Check that a coordinate is finite and non-zero. Taxi meters record 0 when the position is missing."""
    return (as_column(coordinate) != 0.0) & is_finite(coordinate)


def is_valid_coordinate(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check that longitude and latitude are within their valid ranges (inclusive)."""
    return (F.abs(lon) <= MAX_LONGITUDE) & (F.abs(lat) <= MAX_LATITUDE)


def haversine(
    from_lon: ColumnOrName,
    from_lat: ColumnOrName,
    to_lon: ColumnOrName,
    to_lat: ColumnOrName,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance in the unit of ``radius``, or null if a coordinate is null or not finite.

    Rounding can push the haversine just outside [0, 1] for antipodal points or latitudes beyond the
    poles. It is clamped because the resulting NaN would be returned by any ``max`` aggregation.
    """

    def haversine_of_delta(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin((radians(end) - radians(start)) / 2), 2)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = haversine_of_delta(
        from_lat, to_lat
    ) + cos_lat_product * haversine_of_delta(from_lon, to_lon)
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    all_finite = all_of(map(is_finite, (from_lon, from_lat, to_lon, to_lat)))
    return when(all_finite, 2 * radius * asin(sqrt(clamped)))


def grid_cell(coordinate: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid cell index along a coordinate's axis, or null if it does not fit in a 32-bit integer."""
    return floor(as_column(coordinate) * float(cells_per_degree)).try_cast("int")


def unit_vector(lon: ColumnOrName, lat: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian (x, y, z) coordinates on the unit sphere."""
    lon, lat = radians(lon), radians(lat)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
