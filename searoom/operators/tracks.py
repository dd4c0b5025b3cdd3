"""Per-vessel track analysis: voyages, gaps, stops, slowdowns and position interpolation.

A vessel's *track points* are its first ping of each second. A *usable leg* links two consecutive
track points unless they are too far apart in time or the step is a jump.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_and, col, count_if, expr, lead, when

from searoom.functions.clock import MINUTE
from searoom.functions.planning import prevent_pushdown
from searoom.operators import cleaning, legs
from searoom.operators.joins import join_spans
from searoom.operators.sequences import (
    AggregationSpec,
    to_spans,
    merge_state_runs,
    sessionize,
    with_local_windows,
)
from searoom.settings import DEFAULTS, Settings

# Session timeout: a longer interval between reports ends a voyage, a stop or a visit.
PAUSE_SEC = 1800
# A longer interval between reports is a gap. Positions are not interpolated across gaps.
GAP_SEC = 600
MIN_STOP_SEC = 600


def track_points(tracks: DataFrame) -> DataFrame:
    """Return the first ping per vessel and second."""
    return tracks.filter("leads_second").selectExpr(
        "mmsi", "t", "lat", "lon", "sog", "ship_type"
    )


def link_track_points(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return track points with the next point's fix and an ``is_usable`` flag for the leg to it."""
    lead_exprs = {
        f"next_{name}": f"lead({name}) OVER ({{track}})" for name in legs.FIX_COLUMNS
    }
    is_usable = expr(f"(next_t - t <= {GAP_SEC}) IS TRUE") & ~legs.is_jump(
        "next", settings
    )
    points = with_local_windows(track_points(tracks), 0, GAP_SEC, lead_exprs)
    return points.withColumn("is_usable", is_usable)


def build_position_spans(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each track point with the span, ``t`` to ``until_t``, it provides positions for."""
    return link_track_points(tracks, settings).selectExpr(
        "*", "if(is_usable, next_t - 1, t) until_t"
    )


def coordinate_at(coordinate: str, time_col: str, prefix: str = "") -> Column:
    """Interpolate ``lat`` or ``lon`` at ``time_col`` in a span whose columns start with ``prefix``."""
    fraction = f"({time_col} - {prefix}t) / ({prefix}next_t - {prefix}t)"
    offset = f"({prefix}next_{coordinate} - {prefix}{coordinate}) * ({fraction})"
    return expr(
        f"if({time_col} = {prefix}t, {prefix}{coordinate}, {prefix}{coordinate} + {offset})"
    )


def resample(
    tracks: DataFrame, settings: Settings = DEFAULTS, step_sec: int = MINUTE
) -> DataFrame:
    """Resample to a common time grid, interpolating along usable legs and never extrapolating."""
    first_tick = f"ceil(t / {step_sec}) * {step_sec}"
    ticks = f"if({first_tick} <= until_t, sequence({first_tick}, until_t, {step_sec}), NULL)"
    return (
        build_position_spans(tracks, settings)
        .selectExpr("*", f"explode({ticks}) AS tick")
        .withColumns({name: coordinate_at(name, "tick") for name in ("lat", "lon")})
        .selectExpr(
            "mmsi", "tick = t AS is_observed", "tick AS t", "lat", "lon", "ship_type"
        )
    )


def with_sailed_km(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the distance from the previous ping: 0 in the same second or after a timeout or jump."""
    is_valid_leg = expr(f"t - prev_t BETWEEN 1 AND {PAUSE_SEC}") & ~legs.is_jump(
        "prev", settings
    )
    sailed_km = when(is_valid_leg, legs.leg_km("prev")).otherwise(0.0)
    return legs.with_adjacent_fixes(tracks).withColumn("sailed_km", sailed_km)


def summarise_voyages(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionize tracks into voyages with their endpoints, ping count, mean speed and distance."""
    pings = to_spans(with_sailed_km(tracks, settings)).selectExpr(
        "*",
        "sog * copies AS sum_sog",
        "struct(t, lat, lon) AS origin",
        "struct(t, lat, lon) AS goal",
    )
    agg_spec = AggregationSpec(
        ["copies", "sum_sog", "sailed_km"], least=["origin"], greatest=["goal"]
    )
    return sessionize(pings, ["mmsi"], PAUSE_SEC, agg_spec).selectExpr(
        "mmsi",
        "session_no AS voyage_no",
        "start_t",
        "end_t",
        "origin.lat AS start_lat",
        "origin.lon AS start_lon",
        "goal.lat AS end_lat",
        "goal.lon AS end_lon",
        "copies AS n_pings",
        "sum_sog / copies AS mean_sog",
        "sailed_km",
    )


def count_reports_per_second(
    typed_reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total, moving and fast reports per MMSI and second, regardless of data quality."""
    return (
        typed_reports.withColumn("t", prevent_pushdown(col("t")))
        .groupBy("mmsi", "t")
        .agg(
            expr("count(*) AS n_reports"),
            count_if(col("sog") >= settings.min_sog_knots).alias("n_moving"),
            count_if(col("sog") >= settings.sail_on_knots).alias("n_fast"),
        )
        .filter("mmsi IS NOT NULL AND t IS NOT NULL")
    )


def find_reporting_gaps(
    tracks: DataFrame, typed_reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the gaps in each track and infer their cause from the reports dropped by cleaning."""
    # Sessions are more than GAP_SEC apart, so the date range bounds the window partition size.
    next_session_start = lead("start_t").over(
        Window.partitionBy("mmsi").orderBy("start_t")
    )
    gaps = (
        sessionize(to_spans(tracks), ["mmsi"], GAP_SEC)
        .select(
            "mmsi",
            expr("end_t + 1 AS hole_start"),
            (next_session_start - 1).alias("hole_end"),
        )
        .toDF("mmsi", "start_t", "end_t")
        .filter("end_t IS NOT NULL")
    )
    return (
        join_spans(count_reports_per_second(typed_reports, settings), gaps, "left")
        .groupBy("mmsi", "start_t", "end_t")
        .agg(
            expr("coalesce(sum(n_reports), 0) AS n_hidden_reports"),
            expr("sum(n_reports - n_moving) AS n_still"),
        )
        .selectExpr(
            "mmsi",
            "timestamp_seconds(start_t - 1) AS start_ts",
            "timestamp_seconds(end_t + 1) AS end_ts",
            "end_t - start_t + 2 AS gap_sec",
            "n_hidden_reports",
            """CASE
                WHEN n_hidden_reports = 0 THEN 'silent'
                WHEN 2 * n_still > n_hidden_reports THEN 'stopped'
                ELSE 'filtered'
            END AS cause""",
        )
    )


def find_stops(typed_reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find periods of at least ten minutes in which every report is moored, anchored or slow."""
    rules = cleaning.build_rejection_rules(settings)
    stop_rejection_rules = {
        **{name: rules[name] for name in ("malformed", "bad_mmsi", "bad_position")},
        "fixed_station": cleaning.is_fixed_station(),
        "out_of_period": ~cleaning.is_in_period(settings),
    }
    per_second = (
        cleaning.filter_valid_reports(typed_reports, stop_rejection_rules)
        .groupBy("mmsi", "t")
        .agg(
            bool_and(cleaning.is_at_rest() | rules["slow"]).alias("is_still"),
            expr("count(*) AS n_reports"),
            expr("sum(lat) AS sum_lat"),
            expr("sum(lon) AS sum_lon"),
        )
    )
    agg_spec = AggregationSpec(["n_reports", "sum_lat", "sum_lon"])
    return (
        merge_state_runs(
            to_spans(per_second), ["mmsi"], "is_still", agg_spec, PAUSE_SEC
        )
        .filter(f"is_still AND end_t - start_t >= {MIN_STOP_SEC}")
        .selectExpr(
            "mmsi",
            "start_t",
            "end_t",
            "n_reports",
            "sum_lat / n_reports AS lat",
            "sum_lon / n_reports AS lon",
        )
    )


def find_slowdowns(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find runs of track points where a vessel under way loses more than half its mean speed."""
    window_sec = settings.window_sec
    phase_gap_sec = settings.phase_gap_sec
    frames = {
        "sog_before": f"{window_sec} PRECEDING AND {phase_gap_sec} PRECEDING",
        "sog_after": f"{phase_gap_sec} FOLLOWING AND {window_sec} FOLLOWING",
    }
    mean_exprs = {
        name: f"round(avg(sog) OVER ({{track}} RANGE BETWEEN {frame}), 9)"
        for name, frame in frames.items()
    }
    is_slowing = (
        f"sog_before >= {settings.sail_on_knots}D AND sog_after < sog_before / 2"
    )
    points = with_local_windows(
        track_points(tracks), window_sec, window_sec, mean_exprs
    ).selectExpr(
        "mmsi",
        "t",
        f"({is_slowing}) IS TRUE AS is_slowing",
        "1 AS n_points",
        "struct(t, lat, lon, sog_before, sog_after) AS onset",
    )
    return (
        merge_state_runs(
            to_spans(points),
            ["mmsi"],
            "is_slowing",
            AggregationSpec(["n_points"], least=["onset"]),
        )
        .filter("is_slowing")
        .selectExpr("mmsi", "start_t", "end_t", "n_points", "onset.*")
        .drop("t")
    )
