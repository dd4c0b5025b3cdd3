"""Enrich encounters with context: earlier meetings, courses, witnesses and aftermath."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from searoom.functions.geo import KM_PER_NM, angle_between, bearing_deg, distance_km
from searoom.functions.planning import is_broadcastable
from searoom.operators import joins
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.sequences import (
    AggregationSpec,
    to_spans,
    sessionize,
    with_neighbours,
)
from searoom.operators.tracks import GAP_SEC, count_reports_per_second
from searoom.operators.windows import SIDES, WINDOW_KEY, explode_sides
from searoom.settings import DEFAULTS, Settings

# Course differences below the first threshold are same-direction; above the second, head-on.
SAME_DIRECTION_DEG = 45
HEAD_ON_DEG = 135


def find_episodes(pairs: DataFrame) -> DataFrame:
    """Sessionize each vessel pair's close ping pairs into episodes, split at long gaps."""
    spans = to_spans(pairs, "collision_t").withColumn("n_ping_pairs", lit(1))
    episodes = sessionize(
        spans,
        VESSEL_PAIR,
        GAP_SEC,
        AggregationSpec(["n_ping_pairs"], least=["dist_km"]),
    )
    return episodes.selectExpr(
        *VESSEL_PAIR,
        "session_no AS episode_no",
        "start_t",
        "end_t",
        "end_t - start_t AS duration_sec",
        "n_ping_pairs",
        "dist_km AS min_dist_km",
    )


def with_geometry(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each vessel's approach course, the angle between the courses and ``meeting_kind``."""
    courses = {}
    for side in SIDES:
        approach = (
            f"{side}_pre_lat",
            f"{side}_pre_lon",
            f"{side}_near_lat",
            f"{side}_near_lon",
        )
        has_moved = distance_km(*approach) >= settings.min_span_km
        courses[f"course_{side}"] = when(has_moved, bearing_deg(*approach))
    meeting_kind = expr(f"""CASE
            WHEN angle_deg IS NULL THEN 'unknown'
            WHEN angle_deg < {SAME_DIRECTION_DEG} THEN 'same_way'
            WHEN angle_deg > {HEAD_ON_DEG} THEN 'head_on'
            ELSE 'crossing'
        END""")
    return (
        features.withColumns(courses)
        .withColumn("angle_deg", angle_between(*courses))
        .withColumn("meeting_kind", meeting_kind)
    )


def find_witnesses(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    radius_km: float = KM_PER_NM,
) -> DataFrame:
    """Find other vessels that reported within ``radius_km`` of each encounter during its window."""
    locations = encounters.select(*WINDOW_KEY, "collision_lat", "collision_lon")
    return (
        joins.join_nearby_pings(locations, tracks, radius_km, settings.window_sec)
        .filter("mmsi NOT IN (mmsi_a, mmsi_b)")
        .groupBy(*VESSEL_PAIR, col("mmsi").alias("witness_mmsi"))
        .agg(
            expr("sum(copies) AS n_pings"),
            expr("timestamp_seconds(min(t)) AS first_ts"),
            expr("timestamp_seconds(max(t)) AS last_ts"),
            expr("min(away_km) AS min_dist_km"),
        )
    )


def classify_aftermath(
    encounters: DataFrame, parsed_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each vessel as silent, stopped, slowed or continued, using unfiltered reports.

    Each per-second row holds the vessel's next report time, so the last row in the window gives
    the first report after it, however much later. ``encounters`` is read three times.
    """
    window_sec = settings.window_sec
    sides = explode_sides(encounters.select(*WINDOW_KEY))
    vessel_ids = sides.select("mmsi").distinct()
    if is_broadcastable(vessel_ids):
        parsed_df = parsed_df.join(broadcast(vessel_ids), "mmsi", "semi")
    report_counts = with_neighbours(
        count_reports_per_second(parsed_df, settings), ["mmsi"], ["t"]
    )
    after_filter = f"FILTER (WHERE dt_sec >= {settings.phase_gap_sec})"
    count_cols = ("n_reports", "n_moving", "n_fast")
    outcome = expr("""CASE
            WHEN n_reports = 0 THEN 'silent'
            WHEN 2 * n_moving < n_reports THEN 'stopped'
            WHEN 2 * n_fast < n_reports THEN 'slowed'
            ELSE 'continued'
        END""")
    # A lookback of close_sec includes the encounter's own ping, so every side has a row.
    return (
        joins.join_time_range(
            sides,
            report_counts,
            ["mmsi"],
            "collision_t",
            settings.close_sec,
            window_sec,
        )
        .groupBy(*VESSEL_PAIR, "side")
        .agg(
            *(
                expr(f"coalesce(sum({name}) {after_filter}, 0) AS {name}")
                for name in count_cols
            ),
            expr(
                f"min(next_t) FILTER (WHERE next_t > collision_t + {window_sec}) AS next_heard_t"
            ),
        )
        .withColumn("outcome", outcome)
    )
