"""Spherical geodesy expressions. Coordinates are in degrees and distances are in metres."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_367_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
CELLS_PER_DEGREE = 32


class Point(NamedTuple):
    """A position defined by latitude and longitude column expressions."""

    latitude: Column
    longitude: Column

    @classmethod
    def of(cls, struct_col: str | None = None) -> "Point":
        """Build a point from the top-level `latitude` and `longitude` columns, or from those fields of a struct."""
        prefix = f"{struct_col}." if struct_col else ""
        return cls(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite. NaN returns false because Spark orders it above infinity; null returns null."""
    return F.abs(value) < math.inf


def is_valid_position(point: Point) -> Column:
    return point.latitude.between(-90.0, 90.0) & point.longitude.between(-180.0, 180.0)


def is_same_position(a: Point, b: Point) -> Column:
    return (a.latitude == b.latitude) & (a.longitude == b.longitude)


def distance_m(a: Point, b: Point) -> Column:
    """Return the haversine great-circle distance. The result is finite for all finite coordinates."""
    lat_a = F.radians(a.latitude)
    lat_b = F.radians(b.latitude)
    lat_term = F.pow(F.sin((lat_b - lat_a) * 0.5), 2.0)
    lon_term = F.pow(
        F.sin((F.radians(b.longitude) - F.radians(a.longitude)) * 0.5), 2.0
    )
    haversine = F.abs(lat_term + F.cos(lat_b) * F.cos(lat_a) * lon_term)
    # For antipodal points, rounding error can push the haversine just above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def bearing_deg(a: Point, b: Point) -> Column:
    """Return the initial great-circle bearing from `a` to `b`, clockwise from north, or 0 for identical points."""
    lat_a = F.radians(a.latitude)
    lat_b = F.radians(b.latitude)
    delta_lon = F.radians(b.longitude) - F.radians(a.longitude)
    east = F.sin(delta_lon) * F.cos(lat_b)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(delta_lon)
    return compass_deg(east, north)


def compass_deg(east: Column, north: Column) -> Column:
    """Return the direction of a vector from 0 to 360 degrees, clockwise from north."""
    angle = F.degrees(F.atan2(east, north))
    return angle + F.when(angle < 0, 360.0).otherwise(0.0)


def wrap_deg(angle: Column) -> Column:
    """Normalize an angle or longitude to [-180, 180]. Values already in that range are unchanged."""
    return angle - F.rint(angle / 360.0) * 360.0


def interpolate(a: Point, b: Point, fraction: Column) -> Point:
    """Interpolate linearly in degrees from `a` to `b` by `fraction`, crossing the antimeridian if that is shorter."""
    return Point(
        a.latitude + (b.latitude - a.latitude) * fraction,
        wrap_deg(a.longitude + wrap_deg(b.longitude - a.longitude) * fraction),
    )


def offset_m(origin: Point, point: Point) -> tuple[Column, Column]:
    """Return metres east and north of `origin` in a local equirectangular projection, valid for a few kilometres."""
    east = wrap_deg(point.longitude - origin.longitude) * F.cos(
        F.radians(origin.latitude)
    )
    return (
        east * METRES_PER_DEGREE,
        (point.latitude - origin.latitude) * METRES_PER_DEGREE,
    )


def apply_offset_m(origin: Point, east_m: Column, north_m: Column) -> Point:
    """Compute the inverse of `offset_m`, clamping latitude and wrapping longitude to their valid ranges."""
    latitude = origin.latitude + north_m / METRES_PER_DEGREE
    metres_per_lon_degree = F.greatest(
        F.cos(F.radians(origin.latitude)) * METRES_PER_DEGREE, F.lit(1.0)
    )
    return Point(
        F.least(F.greatest(latitude, F.lit(-90.0)), F.lit(90.0)),
        wrap_deg(origin.longitude + east_m / metres_per_lon_degree),
    )


def grid_cell_index(
    degrees: Column, cells_per_degree: float = CELLS_PER_DEGREE
) -> Column:
    """Return the grid row index for a latitude, or the grid column index for a longitude."""
    return F.floor(degrees * cells_per_degree).cast("int")
