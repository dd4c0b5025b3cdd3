"""Relative motion of vessels between their position reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, cos, expr, greatest, least, radians

from searoom.functions.clock import MINUTE
from searoom.functions.geo import (
    KM_PER_NM,
    bearing_deg,
    distance_km,
    speed_knots,
    to_equirectangular,
)
from searoom.operators.blocking import (
    Extent,
    generate_candidate_pairs,
    find_nearby_ping_pairs,
)
from searoom.operators.joins import join_time_range
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.sequences import with_local_windows
from searoom.operators.tracks import (
    GAP_SEC,
    coordinate_at,
    link_track_points,
    build_position_spans,
)
from searoom.operators.windows import SIDES, explode_sides
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

# Below this relative speed, vessels are treated as holding their distance rather than approaching.
MIN_CLOSING_KM_PER_MINUTE = 0.01
# Smaller distances are floating-point noise and are reported as 0.
_CONTACT_TOLERANCE_KM = 0.00001
_HEADING_FOR_KM = 0.001
# A crossing must lie at least this fraction of a leg away from the leg's endpoints.
_END_MARGIN = 0.000001
_NOISE_DEG = 1e-13
_CROSSING_BLOCK_DEG = 0.03


def with_closest_approach(
    encounters: DataFrame, tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the minimum same-second distance between the two vessels in each encounter's window.

    Both sides' position spans are merged in time order, at most one per side and second, so each
    span is compared only with the other side's current span. ``encounters`` is read twice.
    """
    window_sec = settings.window_sec
    spans = build_position_spans(tracks, settings).selectExpr(
        "mmsi", "t", "struct(t, lat, lon, next_t, next_lat, next_lon, until_t) AS span"
    )
    sides = explode_sides(encounters.selectExpr(*VESSEL_PAIR, "collision_t"))
    pair_window = Window.partitionBy(*VESSEL_PAIR).orderBy("t", "side")
    current_spans = {
        side: expr(f"last(if(side = '{side}', span, NULL), true)").over(pair_window)
        for side in SIDES
    }
    candidate_seconds = (
        join_time_range(
            sides, spans, ["mmsi"], "collision_t", window_sec + GAP_SEC, window_sec
        )
        .withColumns(current_spans)
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .selectExpr(
            *VESSEL_PAIR,
            *SIDES,
            f"greatest(t, collision_t - {window_sec}) AS from_t",
            f"least(a.until_t, b.until_t, collision_t + {window_sec}) AS to_t",
        )
        .filter("from_t <= to_t")
        .transform(_explode_candidate_seconds)
    )
    positions = {
        f"{name}_{side}": coordinate_at(name, "second", f"{side}.")
        for side in SIDES
        for name in ("lat", "lon")
    }
    closest_df = (
        candidate_seconds.withColumns(positions)
        .withColumn("apart_km", distance_km(*positions))
        .groupBy(*VESSEL_PAIR)
        .agg(
            expr("sum(if(second = from_t, to_t - from_t + 1, 0)) AS n_seconds"),
            expr(
                f"if(min(apart_km) < {_CONTACT_TOLERANCE_KM}D, 0, min(apart_km)) AS closest_km"
            ),
            expr("min_by(second, apart_km) AS closest_t"),
        )
    )
    return encounters.join(closest_df, list(VESSEL_PAIR), "left").fillna(
        {"n_seconds": 0}
    )


def _explode_candidate_seconds(stretches: DataFrame) -> DataFrame:
    """Explode each interval to one row per ``second`` when spans ``a`` and ``b`` could be closest.

    Relative motion is linear in a local planar projection, so the candidates are the interval's
    endpoints and the seconds around the closest point of approach (CPA).
    """
    offsets = {}
    for end in ("from", "to"):
        lat_a, lon_a, lat_b, lon_b = (
            coordinate_at(name, f"{end}_t", f"{side}.")
            for side in SIDES
            for name in ("lat", "lon")
        )
        offsets[f"{end}_x"] = (lon_b - lon_a) * cos(radians((lat_a + lat_b) / 2))
        offsets[f"{end}_y"] = lat_b - lat_a
    cpa_fraction = (
        "try_divide(from_x * (from_x - to_x) + from_y * (from_y - to_y),"
        " pow(from_x - to_x, 2) + pow(from_y - to_y, 2))"
    )
    cpa_t = f"from_t + floor(least(greatest({cpa_fraction}, 0), 1) * (to_t - from_t))"
    nearby_seconds = "sequence(greatest(foot - 1, from_t), least(foot + 2, to_t))"
    return (
        stretches.withColumns(offsets)
        .selectExpr(*stretches.columns, f"{cpa_t} AS foot")
        .selectExpr(
            "*",
            f"explode(array_union(array(from_t, to_t), {nearby_seconds})) AS second",
        )
    )


def find_crossings(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find intersections of two vessels' legs that they pass at most ``window_sec`` apart."""
    max_lag = settings.window_sec
    legs = materialize(
        link_track_points(tracks, settings)
        .filter("is_usable")
        .select("mmsi", "t", "lat", "lon", "next_t", "next_lat", "next_lon"),
        "legs",
    )
    extents = [
        Extent(
            least(axis, f"next_{axis}"),
            greatest(axis, f"next_{axis}"),
            _CROSSING_BLOCK_DEG,
        )
        for axis in ("lat", "lon")
    ]
    extents.append(Extent(col("t"), col("next_t") + max_lag, 3 * max_lag))
    deltas = {
        f"{name}_{side}": expr(f"next_{axis}_{side} - {axis}_{side}")
        for name, axis in (("sec", "t"), ("north", "lat"), ("east", "lon"))
        for side in SIDES
    }
    cross_product = "east_a * north_b - north_a * east_b"
    fractions = {
        f"fraction_{side}": expr(
            f"try_divide((lon_b - lon_a) * north_{other} - (lat_b - lat_a) * east_{other}, {cross_product})"
        )
        for side, other in ("ab", "ba")
    }
    # For collinear legs the cross product is floating-point noise and the fractions are unreliable.
    tolerance = (
        f"{_NOISE_DEG}D * (abs(east_a) + abs(north_a) + abs(east_b) + abs(north_b))"
    )
    in_bounds = f"BETWEEN {_END_MARGIN}D AND {1 - _END_MARGIN}D"
    return (
        generate_candidate_pairs(legs, extents)
        .withColumns(deltas)
        .withColumns(fractions)
        .withColumn("lag", expr("t_b - t_a + fraction_b * sec_b - fraction_a * sec_a"))
        .filter(
            f"fraction_a {in_bounds} AND fraction_b {in_bounds} AND abs(lag) <= {max_lag}"
        )
        .filter(f"abs({cross_product}) > {tolerance}")
        .selectExpr(
            *VESSEL_PAIR,
            "t_a AS leg_t_a",
            "t_b AS leg_t_b",
            "lat_a + fraction_a * north_a AS lat",
            "lon_a + fraction_a * east_a AS lon",
            *fractions,
            "bigint(round(lag)) AS lag_sec",
        )
    )


def predict_close_approaches(
    resampled_df: DataFrame,
    settings: Settings = DEFAULTS,
    range_km: float = 2 * KM_PER_NM,
) -> DataFrame:
    """Find the minutes at which two vessels would soon be close, assuming constant velocity.

    Takes tracks resampled to one row per minute. Returns the time to (``tcpa_sec``) and distance at
    (``dcpa_km``) the closest point of approach, using an equirectangular projection.
    """
    projected_df = resampled_df.withColumns(
        to_equirectangular("lat", "lon", settings.center_lat)
    )
    deltas = {
        f"d{name}": f"{name} - lag({name}) OVER ({{track}})" for name in ("t", "x", "y")
    }
    velocities = with_local_windows(projected_df, MINUTE, 0, deltas).filter(
        f"dt = {MINUTE}"
    )
    velocities = materialize(
        velocities.select("mmsi", "t", "x", "y", "dx", "dy"), "velocities"
    )
    return (
        generate_candidate_pairs(
            velocities, [Extent.of_point(col(axis), range_km) for axis in "xy"], ["t"]
        )
        .selectExpr(
            *VESSEL_PAIR,
            "t",
            *(f"{n}_b - {n}_a AS {n}" for n in ("x", "y", "dx", "dy")),
        )
        .selectExpr(
            "*", "sqrt(x * x + y * y) AS range_km", "dx * dx + dy * dy AS pace_squared"
        )
        .selectExpr("*", "try_divide(-(x * dx + y * dy), pace_squared) AS lead")
        .selectExpr(
            "*",
            f"lead * {MINUTE} AS tcpa_sec",
            "hypot(x + dx * lead, y + dy * lead) miss",
        )
        .filter(
            f"range_km <= {range_km}D AND sqrt(pace_squared) >= {MIN_CLOSING_KM_PER_MINUTE}D"
            f" AND tcpa_sec BETWEEN 1 AND {settings.window_sec} AND miss <= {settings.close_km}D"
        )
        .selectExpr(
            *VESSEL_PAIR,
            "t AS minute_t",
            "range_km",
            "tcpa_sec",
            f"if(miss < {_HEADING_FOR_KM}D, 0, miss) AS dcpa_km",
        )
    )


def find_nearest_neighbours(
    resampled_df: DataFrame, radius_km: float = KM_PER_NM
) -> DataFrame:
    """For each resampled row, count the vessels within ``radius_km`` and find the nearest.

    ``resampled_df`` is read several times.
    """
    symmetric_pairs = "stack(2, mmsi_a, mmsi_b, mmsi_b, mmsi_a) AS (mmsi, other)"
    neighbour_stats = (
        find_nearby_ping_pairs(resampled_df, radius_km, seconds=0)
        .selectExpr("t_a AS t", "dist_km AS km", symmetric_pairs)
        .groupBy("t", "mmsi")
        .agg(expr("count(*) AS n"), expr("min(struct(km, other)) AS nearest"))
    )
    return resampled_df.join(
        neighbour_stats.hint("merge"), ["t", "mmsi"], "left"
    ).selectExpr(
        "mmsi",
        "t AS minute_t",
        "coalesce(n, 0) AS n_neighbors",
        "nearest.other AS nearest_mmsi",
        "nearest.km AS nearest_km",
    )


def compute_minute_velocities(resampled_df: DataFrame) -> DataFrame:
    """Add ``knots`` and ``course`` since the previous minute's row, dropping rows without one."""
    lag_exprs = {
        f"prev_{name}": f"lag({name}) OVER ({{track}})" for name in ("t", "lat", "lon")
    }
    coord_cols = ("prev_lat", "prev_lon", "lat", "lon")
    return (
        with_local_windows(resampled_df, MINUTE, 0, lag_exprs)
        .filter(f"t - prev_t = {MINUTE}")
        .withColumns(
            {"step_km": distance_km(*coord_cols), "course": bearing_deg(*coord_cols)}
        )
        .withColumn("knots", speed_knots("step_km", MINUTE))
        .drop(*lag_exprs, "step_km")
    )
