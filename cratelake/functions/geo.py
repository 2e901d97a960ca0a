"""Geospatial column expressions. Coordinates are latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_in_coordinate_range(lat: Column, lon: Column) -> Column:
    """Return true if both coordinates are in range. Null and NaN count as out of range."""
    return ((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).eqNullSafe(True)


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return true for in-range coordinates other than (0, 0), the geocoder no-match sentinel."""
    return is_in_coordinate_range(lat, lon) & ((lat != 0) | (lon != 0))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine great-circle distance in metres, which is precise for nearby points."""
    lat_a, lon_a, lat_b, lon_b = (
        coord.cast("double") for coord in (lat_a, lon_a, lat_b, lon_b)
    )
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # For antipodal points, floating-point error can push the sum just above 1.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def cartesian_m(lat: Column, lon: Column) -> list[Column]:
    """Convert to geocentric x, y, z in metres, which are continuous at the poles and date line."""
    lat = F.radians(lat.cast("double"))
    lon = F.radians(lon.cast("double"))
    unit_vector = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [EARTH_RADIUS_M * component for component in unit_vector]


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a latitude or longitude."""
    return F.floor(degrees.cast("double") * cells_per_degree).cast("int")
