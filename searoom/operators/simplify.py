"""Track simplification that keeps time-interpolated vessel positions within a tolerance."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from searoom.functions.geo import distance_km
from searoom.operators import kernels
from searoom.operators.joins import join_spans
from searoom.operators.sequences import AggregationSpec, to_spans, sessionize
from searoom.operators.tracks import PAUSE_SEC, track_points
from searoom.sources.scratch import materialize

_SEGMENT_KEY = ("mmsi", "voyage_no", "head", "tail")
_FIX_STRUCT_SQL = "struct(t, lat, lon)"


def simplify(
    tracks: DataFrame, tolerance_km: float = 0.05, points_per_task: int = 500_000
) -> DataFrame:
    """Simplify each voyage with Douglas-Peucker, so dropped points interpolate within the tolerance.

    Starting from a voyage's endpoints, the point with the largest error is added until the
    tolerance is met. Segments larger than ``points_per_task`` find that point with a distributed
    aggregation, and the rest are simplified within a task, so the result does not depend on that
    threshold. ``tracks`` is read several times.
    """

    def simplify_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("t")
        t, lat, lon = (segment[name].to_numpy() for name in ("t", "lat", "lon"))
        return segment.filter(kernels.douglas_peucker(t, lat, lon, tolerance_km))

    points = track_points(tracks).select("mmsi", "t", "lat", "lon")
    point_spans = to_spans(points).selectExpr(
        "*", "1 AS n_points", f"{_FIX_STRUCT_SQL} AS head", f"{_FIX_STRUCT_SQL} AS tail"
    )
    voyages = sessionize(
        point_spans,
        ["mmsi"],
        PAUSE_SEC,
        AggregationSpec(["n_points"], ["head"], ["tail"]),
    )
    segments = materialize(
        voyages.withColumnRenamed("session_no", "voyage_no"), "voyages"
    )
    fits_in_task = col("n_points") <= points_per_task
    small_segments, large_segments = (
        segments.filter(condition).select(*_SEGMENT_KEY)
        for condition in (fits_in_task, ~fits_in_task)
    )
    straight_segments = large_segments.limit(0)
    long_voyage_points = None
    while not large_segments.isEmpty():
        if long_voyage_points is None:
            large_segment_points = _join_segment_points(
                large_segments, points, few=True
            ).select(*points.columns)
            long_voyage_points = materialize(large_segment_points, "points")
        segments = materialize(
            _with_max_error_point(large_segments, long_voyage_points), "segments"
        )
        within_tolerance = col("off_km") <= tolerance_km
        small_segments = small_segments.union(
            segments.filter(fits_in_task).select(*_SEGMENT_KEY)
        )
        straight_segments = straight_segments.union(
            segments.filter(~fits_in_task & within_tolerance).select(*_SEGMENT_KEY)
        )
        split_sql = "stack(2, head, worst, worst, tail) AS (head, tail)"
        large_segments = segments.filter(~fits_in_task & ~within_tolerance).selectExpr(
            "mmsi", "voyage_no", split_sql
        )

    small_segment_points = _join_segment_points(small_segments, points).select(
        "mmsi", "voyage_no", "t", "lat", "lon", "start_t"
    )
    simplified = (
        small_segment_points.groupBy("mmsi", "start_t")
        .applyInArrow(simplify_segment, small_segment_points.schema)
        .drop("start_t")
    )
    endpoints = straight_segments.selectExpr(
        "mmsi", "voyage_no", "inline(array(head, tail))"
    )
    return simplified.union(endpoints).distinct()


def _join_segment_points(
    segments: DataFrame, points: DataFrame, few: bool = False
) -> DataFrame:
    spans = segments.selectExpr("*", "head.t AS start_t", "tail.t AS end_t")
    return join_spans(points, spans, few=few)


def _with_max_error_point(segments: DataFrame, points: DataFrame) -> DataFrame:
    """Return each segment's ``n_points``, maximum interpolation error (``off_km``) and the
    earliest point with that error (``worst``).
    """
    interpolated_coords = (
        f"(head.{axis} + (tail.{axis} - head.{axis}) / (end_t - start_t) * (t - start_t))"
        for axis in ("lat", "lon")
    )
    return (
        _join_segment_points(segments, points, few=True)
        .withColumn("km", distance_km("lat", "lon", *interpolated_coords))
        .groupBy(*_SEGMENT_KEY)
        .agg(
            expr("count(*) AS n_points"),
            expr(f"max_by({_FIX_STRUCT_SQL}, struct(km, -t)) AS worst"),
            expr("max(km) AS off_km"),
        )
    )
