"""Geofencing: match positions to circular watched areas with an equi-join on map tiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from searoom.functions.geo import EARTH_RADIUS_KM, KM_PER_NM, distance_km
from searoom.functions.planning import broadcast_if_small
from searoom.operators.sequences import AggregationSpec, to_spans, sessionize
from searoom.operators.tracks import PAUSE_SEC

BERTH_KINDS = ("harbour", "anchorage")

_TILES_PER_DEGREE = 4
_TILES_AROUND = 360 * _TILES_PER_DEGREE
_IN_PERIOD_SQL = (
    "(valid_from IS NULL OR valid_from <= timestamp_seconds(t))"
    " AND (valid_to IS NULL OR timestamp_seconds(t) < valid_to)"
)


def _tile_index_sql(degrees: str) -> str:
    return f"floor(({degrees}) * {_TILES_PER_DEGREE})"


def _with_tile_indices(positions: DataFrame) -> DataFrame:
    return positions.selectExpr(
        "*",
        f"pmod({_tile_index_sql('lon')}, {_TILES_AROUND}) AS tile_x",
        f"{_tile_index_sql('lat')} AS tile_y",
    )


def _explode_area_tiles(areas: DataFrame) -> DataFrame:
    """Explode each area into one row per tile of its bounding box, dropping invalid circles."""
    radius_deg = (
        f"least(degrees(radius_nm * {KM_PER_NM}D / {EARTH_RADIUS_KM}D), 180) + 1e-9"
    )
    # A circle that contains a pole spans all longitudes.
    half_width = (
        "if(abs(center_lat) + reach < 90,"
        " degrees(asin(sin(radians(reach)) / cos(radians(center_lat)))), 180)"
    )
    west = _tile_index_sql("mid_lon - half_width")
    east = f"least({_tile_index_sql('mid_lon + half_width')}, {west} + {_TILES_AROUND - 1})"
    south = _tile_index_sql("greatest(mid_lat - reach, -90)")
    north = _tile_index_sql("least(mid_lat + reach, 90)")
    return (
        areas.filter("radius_nm >= 0 AND NOT isnan(radius_nm)")
        .filter("abs(center_lat) + abs(center_lon) < double('infinity')")
        .selectExpr(
            "*",
            f"{radius_deg} AS reach",
            "degrees(asin(sin(radians(center_lat)))) AS mid_lat",
            "pmod(center_lon, 360) AS mid_lon",
        )
        .selectExpr("*", f"{half_width} AS half_width")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS tile_y")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS x")
        .selectExpr(
            f"pmod(x, {_TILES_AROUND}) AS tile_x",
            "tile_y",
            "area_id",
            "center_lat",
            "center_lon",
            f"radius_nm * {KM_PER_NM}D AS radius_km",
            "valid_from",
            "valid_to",
        )
    )


def join_containing_circles(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each row to every circle containing its ``lat`` and ``lon``, adding ``to_center_km``."""
    return (
        _with_tile_indices(positions)
        .join(broadcast_if_small(_explode_area_tiles(areas)), ["tile_x", "tile_y"])
        .withColumn(
            "to_center_km", distance_km("lat", "lon", "center_lat", "center_lon")
        )
        .filter("to_center_km <= radius_km")
        .select(*positions.columns, "area_id", "to_center_km", "valid_from", "valid_to")
    )


def join_watched_areas(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each ping to every ``area_id`` whose circle and validity period contain it."""
    return (
        join_containing_circles(pings, areas)
        .filter(_IN_PERIOD_SQL)
        .select("area_id", *pings.columns)
    )


def filter_to_watched_areas(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep pings within any area's circle and validity period, preserving input duplicates."""
    tiles = _explode_area_tiles(areas).withColumnsRenamed(
        {"tile_x": "x", "tile_y": "y"}
    )
    in_circle = distance_km("lat", "lon", "center_lat", "center_lon") <= col(
        "radius_km"
    )
    join_condition = expr(f"tile_x = x AND tile_y = y AND {_IN_PERIOD_SQL}") & in_circle
    return (
        _with_tile_indices(pings)
        .join(broadcast_if_small(tiles), join_condition, "semi")
        .select(*pings.columns)
    )


def find_area_visits(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """Sessionize pings by vessel and area. Only a long gap between in-area pings ends a visit."""
    area_pings = join_watched_areas(tracks, areas).withColumn(
        "sum_sog", expr("sog * copies")
    )
    agg_spec = AggregationSpec(["copies", "sum_sog"])
    return sessionize(
        to_spans(area_pings), ["mmsi", "area_id"], PAUSE_SEC, agg_spec
    ).selectExpr(
        "area_id",
        "mmsi",
        "start_t",
        "end_t",
        "copies AS n_pings",
        "sum_sog / copies AS mean_sog",
    )


def with_berth(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``area_id`` of the nearest harbour or anchorage that contains each stop, if any.

    ``stops`` is read twice.
    """
    join_keys = ["mmsi", "start_t"]
    nearest_berths = (
        join_containing_circles(stops, areas.filter(col("kind").isin(*BERTH_KINDS)))
        .groupBy(*join_keys)
        .agg(expr("min(struct(to_center_km, area_id)).area_id AS area_id"))
    )
    return stops.join(nearest_berths, join_keys, "left")
