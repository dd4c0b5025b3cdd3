"""Geometry on a spherical Earth.

Operands are column names, SQL expressions or numbers. Each formula is passed to Spark as a single
SQL expression, which is much faster to build than a tree of Column objects.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0
KM_PER_NM = 1.852
KM_PER_DEGREE = 111.195
MERCATOR_RADIUS_M = 6378137.0

Operand = str | float


def distance_km(lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand) -> Column:
    """Return the great-circle distance in km, or null if any operand is null."""
    haversine = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def within_km(
    lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand, max_km: float
) -> Column:
    """Check whether two points are at most ``max_km`` apart.

    A latitude prefilter skips the trigonometry for most rows.
    """
    in_lat_band = expr(f"abs(({lat1}) - ({lat2})) <= {1.01 * max_km / KM_PER_DEGREE}D")
    return in_lat_band & (distance_km(lat1, lon1, lat2, lon2) <= max_km)


def speed_knots(km: Operand, seconds: Operand) -> Column:
    """Return the speed in knots, or 0 if the elapsed time is null or not positive."""
    return expr(f"if({seconds} > 0, ({km}) / (({seconds}) / 3600D) / {KM_PER_NM}D, 0D)")


def bearing_deg(lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand) -> Column:
    """Return the initial great-circle bearing, clockwise from north, in [0, 360)."""
    # Snap tiny deltas to 0, or floating-point error in two means would turn due north into 359.99...
    delta_lon = f"radians(if(abs({lon2} - {lon1}) < 1e-12, 0, {lon2} - {lon1}))"
    east = f"sin({delta_lon}) * cos(radians({lat2}))"
    north = (
        f"cos(radians({lat1})) * sin(radians({lat2}))"
        f" - sin(radians({lat1})) * cos(radians({lat2})) * cos({delta_lon})"
    )
    return expr(f"(degrees(atan2({east}, {north})) + 360) % 360")


def angle_between(course1: Operand, course2: Operand) -> Column:
    """Return the smaller angle (0 to 180 degrees) between two courses in [0, 360)."""
    return expr(f"least(abs({course1} - {course2}), 360 - abs({course1} - {course2}))")


def midpoint_lon(lon1: Operand, lon2: Operand) -> Column:
    """Return the midpoint of two longitudes, handling wraparound at the antimeridian."""
    mean = f"({lon1} + {lon2}) / 2"
    return expr(
        f"if(abs({lon1} - {lon2}) <= 180, {mean}, {mean} + if({mean} > 0, -180, 180))"
    )


def grid_index(degrees: Operand, cell_size: float, offset: float = 0.0) -> Column:
    """Return a coordinate's grid index along one axis; ``offset`` is a fraction of a cell."""
    return expr(f"int(floor(({degrees}) / {cell_size}D + {offset}D))")


def grid_cell(lat: Operand, lon: Operand, cell_size: float) -> dict[str, Column]:
    """Return a point's ``grid_x`` and ``grid_y`` columns for cells of ``cell_size`` degrees."""
    return {"grid_x": grid_index(lon, cell_size), "grid_y": grid_index(lat, cell_size)}


def to_ecef(lat: Operand, lon: Operand) -> dict[str, Column]:
    """Return Earth-centred, Earth-fixed (ECEF) columns ``x``, ``y`` and ``z`` in km.

    The difference between two points on any axis never exceeds their great-circle distance, so a
    grid on these axes finds neighbours everywhere, including the poles and the antimeridian.
    """
    parallel_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return {
        "x": expr(f"{parallel_radius} * cos(radians({lon}))"),
        "y": expr(f"{parallel_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def to_equirectangular(
    lat: Operand, lon: Operand, standard_parallel: float
) -> dict[str, Column]:
    """Return equirectangular ``x`` and ``y`` in km, true to scale at ``standard_parallel``."""
    lon_scale = math.cos(math.radians(standard_parallel))
    return {
        "x": expr(f"{lon} * {KM_PER_DEGREE}D * {lon_scale}D"),
        "y": expr(f"{lat} * {KM_PER_DEGREE}D"),
    }


def mercator_x(lon: Operand) -> Column:
    """Return the Web Mercator (EPSG:3857) easting in metres."""
    return expr(f"{MERCATOR_RADIUS_M}D * radians({lon})")


def mercator_y(lat: Operand) -> Column:
    """Return the Web Mercator (EPSG:3857) northing in metres."""
    return expr(f"{MERCATOR_RADIUS_M}D * ln(tan(pi() / 4 + radians({lat}) / 2))")
