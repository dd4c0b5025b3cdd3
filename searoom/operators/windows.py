"""Movement features for both vessels in the time window around each encounter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from searoom.functions.geo import distance_km, speed_knots
from searoom.operators.joins import join_time_range
from searoom.operators.pairing import VESSEL_PAIR
from searoom.settings import DEFAULTS, Settings

SIDES = ("a", "b")
PHASES = ("pre", "near", "post")
WINDOW_KEY = (*VESSEL_PAIR, "collision_t")
_MEAN_COLUMNS = ("lat", "lon", "sog")
_BBOX_AGGREGATES = (("min", "lat"), ("min", "lon"), ("max", "lat"), ("max", "lon"))


def explode_sides(encounters: DataFrame) -> DataFrame:
    """Explode each encounter into one row per ``side`` ("a" or "b") with that side's ``mmsi``."""
    return encounters.selectExpr(
        "*", "stack(2, 'a', mmsi_a, 'b', mmsi_b) AS (side, mmsi)"
    )


def get_window_pings(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
    widening: int = 1,
) -> DataFrame:
    """Return both vessels' distinct pings around each encounter.

    Adds the columns ``side``, ``dt_sec`` and ``phase``.
    """
    phase = expr(f"""CASE
            WHEN dt_sec <= {-settings.phase_gap_sec} THEN 'pre'
            WHEN abs(dt_sec) <= {settings.near_sec} THEN 'near'
            WHEN dt_sec >= {settings.phase_gap_sec} THEN 'post'
        END""")
    sides = explode_sides(encounters)
    join_keys = ["mmsi", *scope]
    window_sec = settings.window_sec
    pings = join_time_range(
        sides,
        tracks,
        join_keys,
        "collision_t",
        window_sec,
        window_sec,
        widening=widening,
    )
    return pings.withColumn("phase", phase)


def compute_window_sums(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Like ``get_window_pings``, but return partial sums and bounds instead of raw ping values.

    All but the first ping per vessel and second are pre-aggregated before the join, so an
    encounter matches at most two rows per side and second regardless of the ping rate. Sums and
    bounds for the first ping are computed after the join to keep the shuffled rows narrow.
    """
    agg_specs = {f"sum_{name}": ("sum", f"_{name} * _copies") for name in _MEAN_COLUMNS}
    agg_specs |= {f"{agg}_{name}": (agg, f"_{name}") for agg, name in _BBOX_AGGREGATES}
    agg_specs |= {
        "copies": ("sum", "_copies"),
        "n_speeds": ("sum", "nvl2(_sog, _copies, NULL)"),
    }
    group_keys = [*scope, "mmsi", "t"]
    renames = {name: f"_{name}" for name in (*_MEAN_COLUMNS, "copies")}
    tracks = tracks.withColumnsRenamed(renames)
    first_pings = tracks.filter("leads_second").select(*group_keys, *renames.values())
    agg_exprs = (
        expr(f"{agg}({value}) AS {name}") for name, (agg, value) in agg_specs.items()
    )
    preaggregated = (
        tracks.filter("NOT leads_second")
        .groupBy(*group_keys)
        .agg(struct(*agg_exprs).alias("_rest"))
    )
    combined = first_pings.unionByName(preaggregated, allowMissingColumns=True)
    sums = {
        name: expr(f"nvl2(_rest, _rest.{name}, {sql})")
        for name, (_, sql) in agg_specs.items()
    }
    joined = get_window_pings(encounters, combined, settings, scope, widening=6)
    return joined.withColumns(sums).drop("_rest", *renames.values())


def compute_phase_means(sums: DataFrame) -> DataFrame:
    """Aggregate window sums into each side's centroid and mean speed for each phase with pings."""
    return (
        sums.filter("phase IS NOT NULL")
        .groupBy(*VESSEL_PAIR, "side", "phase")
        .agg(
            _count().alias("n_pings"),
            *(_mean(name).alias(f"mean_{name}") for name in _MEAN_COLUMNS),
        )
    )


def summarise_movement(sums: DataFrame) -> DataFrame:
    """Aggregate window sums into each side's mean speed and bounding box diagonal."""
    return sums.groupBy(*VESSEL_PAIR, "side").agg(
        _count().alias("n_pings"),
        _mean("sog").alias("mean_sog"),
        _span_km().alias("span_km"),
    )


def pivot_sides(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot window sums to one row per key, with ``a_n``, ``a_span_km``, ``b_pre_lat``, etc."""
    columns = {}
    for side in SIDES:
        side_filter = f"side = '{side}'"
        columns[f"{side}_n"] = _count(side_filter)
        columns[f"{side}_sog"] = _mean("sog", side_filter)
        columns[f"{side}_span_km"] = _span_km(side_filter)
        for phase in PHASES:
            phase_filter = f"{side_filter} AND phase = '{phase}'"
            columns[f"{side}_{phase}_n"] = _count(phase_filter)
            columns |= {
                f"{side}_{phase}_{name}": _mean(name, phase_filter)
                for name in _MEAN_COLUMNS
            }
    return sums.groupBy(*keys).agg(
        *(value.alias(name) for name, value in columns.items())
    )


def _count(condition: str = "true") -> Column:
    return expr(f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)")


def _mean(name: str, condition: str = "true") -> Column:
    filter_clause = f"FILTER (WHERE {condition})"
    count_column = "n_speeds" if name == "sog" else "copies"
    return expr(
        f"sum(sum_{name}) {filter_clause} / sum({count_column}) {filter_clause}"
    )


def _span_km(condition: str = "true") -> Column:
    bbox = (
        f"{agg}({agg}_{name}) FILTER (WHERE {condition})"
        for agg, name in _BBOX_AGGREGATES
    )
    return coalesce(distance_km(*bbox), lit(0.0))


def centroid_columns(side: str, phase: str) -> tuple[str, str]:
    """Return a centroid's latitude and longitude column names in the ``pivot_sides`` output."""
    return f"{side}_{phase}_lat", f"{side}_{phase}_lon"


def centroid_distances() -> dict[str, Column]:
    """Return the centroid distance columns ``<phase>_dist_km``, null if a centroid is missing."""
    return {
        f"{phase}_dist_km": distance_km(
            *centroid_columns("a", phase), *centroid_columns("b", phase)
        )
        for phase in PHASES
    }


def with_features(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add per-side movement features, per-phase separation, and approach and divergence rates.

    Needs only one join and one aggregation because all encounter columns form the grouping key.
    The rows of ``encounters`` must therefore be distinct.
    """
    sums = compute_window_sums(encounters, tracks, settings, scope)
    offsets = {
        f"{side}_to_near_km": distance_km(
            "collision_lat", "collision_lon", *centroid_columns(side, "near")
        )
        for side in SIDES
    }
    phase_midpoint_sec = (settings.window_sec + settings.phase_gap_sec) / 2
    separation_features = {}
    for name, phase in (("approach", "pre"), ("diverge", "post")):
        delta_km = f"{phase}_dist_km - dist_km"
        separation_features[f"{name}_km"] = expr(delta_km)
        separation_features[f"{name}_rate_knots"] = speed_knots(
            f"greatest({delta_km}, 0)", phase_midpoint_sec
        )
    return (
        pivot_sides(sums, encounters.columns)
        .withColumns(centroid_distances() | offsets)
        .withColumns(separation_features)
    )
