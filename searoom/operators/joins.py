"""Temporal and spatial range joins, each an equi-join on buckets plus an exact filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, sequence

from searoom.functions.clock import HOUR, time_bucket
from searoom.functions.geo import distance_km, to_ecef, within_km
from searoom.functions.planning import broadcast_if_small, prefilter_by_keys

SPACE_AXES = ("x", "y", "z")
# Pads every search radius so floating-point error cannot drop a pair exactly on the boundary.
TOLERANCE_KM = 1e-6


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``_<suffix>`` to every column name not in ``exclude``."""
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def join_time_range(
    events: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    event_t: str,
    before_sec: int,
    after_sec: int,
    row_t: str = "t",
    widening: int = 1,
) -> DataFrame:
    """Join each event to the rows with matching ``on`` keys within its inclusive time range.

    The join key includes a time bucket, so a busy vessel's events are spread across tasks and
    compared only with rows close in time. Adds ``dt_sec``, the row's time minus the event's.
    ``events`` is read three times. For keys with few rows per second, increase ``widening``, the
    bucket size multiplier, to replicate each event to fewer buckets.
    """
    row_bucket, event_buckets = _time_bucket_keys(
        event_t, before_sec, after_sec, row_t, widening
    )
    return (
        prefilter_time_range(events, df, on, event_t, before_sec, after_sec, row_t)
        .withColumn("_bucket", row_bucket)
        .join(events.withColumn("_bucket", event_buckets), ["_bucket", *on])
        .withColumn("dt_sec", expr(f"{row_t} - {event_t}"))
        .filter(f"dt_sec BETWEEN {-before_sec} AND {after_sec}")
        .drop("_bucket")
    )


def prefilter_time_range(
    events: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    event_t: str,
    before_sec: int,
    after_sec: int,
    row_t: str = "t",
) -> DataFrame:
    """Return a superset of the rows ``join_time_range`` would match, without shuffling ``df``."""
    row_bucket, event_buckets = _time_bucket_keys(event_t, before_sec, after_sec, row_t)
    keys = ["_bucket", *on]
    bucketed_df = df.withColumn("_bucket", row_bucket)
    event_keys = events.withColumn("_bucket", event_buckets)[keys]
    if event_keys.dtypes != bucketed_df[keys].dtypes:
        return df
    return prefilter_by_keys(bucketed_df, event_keys, keys).drop("_bucket")


def _time_bucket_keys(
    event_t: str, before_sec: int, after_sec: int, row_t: str, widening: int = 1
) -> tuple[Column, Column]:
    """Return a row's time bucket and the exploded buckets that an event's range overlaps."""
    bucket_sec = widening * max((before_sec + after_sec) // 2, 1)
    event_buckets = sequence(
        time_bucket(f"try_subtract({event_t}, {before_sec})", bucket_sec),
        time_bucket(f"try_add({event_t}, {after_sec})", bucket_sec),
    )
    return time_bucket(row_t, bucket_sec), explode(event_buckets)


def join_spans(
    df: DataFrame, spans: DataFrame, how: str = "inner", few: bool = False
) -> DataFrame:
    """Join each vessel's spans to its rows between ``start_t`` and ``end_t``.

    Spans may share an endpoint but must not otherwise overlap. A span can last weeks, so it is
    exploded into one row per four-hour bucket it overlaps. If ``few`` is set, the spans are counted
    and, if small enough, broadcast to avoid shuffling ``df``.
    """
    bucket_sec = 4 * HOUR
    buckets = explode(
        sequence(time_bucket("start_t", bucket_sec), time_bucket("end_t", bucket_sec))
    )
    df = df.withColumnRenamed("mmsi", "_mmsi")
    join_condition = (col("_bucket") == time_bucket("t", bucket_sec)) & expr(
        "mmsi = _mmsi AND t BETWEEN start_t AND end_t"
    )
    spans = spans.withColumn("_bucket", buckets)
    spans, df = (broadcast_if_small(spans), df) if few else (spans, df.hint("merge"))
    return spans.join(df, join_condition, how).drop("_bucket", "_mmsi")


def join_nearby_pings(
    encounters: DataFrame, pings: DataFrame, radius_km: float, window_sec: int
) -> DataFrame:
    """Join encounters to all pings within ``radius_km`` and ``window_sec``, adding ``away_km``."""
    padded_km = radius_km + TOLERANCE_KM
    cell_km = 4 * radius_km
    for axis, coord in to_ecef("collision_lat", "collision_lon").items():
        cells = sequence(
            floor((coord - padded_km) / cell_km), floor((coord + padded_km) / cell_km)
        )
        encounters = encounters.withColumn(axis, explode(cells))
    ping_cells = {
        axis: floor(coord / cell_km) for axis, coord in to_ecef("lat", "lon").items()
    }
    pings = pings.withColumns(ping_cells)
    coord_cols = ("collision_lat", "collision_lon", "lat", "lon")
    return (
        join_time_range(
            encounters, pings, SPACE_AXES, "collision_t", window_sec, window_sec
        )
        .filter(within_km(*coord_cols, radius_km))
        .withColumn("away_km", distance_km(*coord_cols))
        .drop(*SPACE_AXES)
    )
