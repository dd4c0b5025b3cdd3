"""Split the fixes of each MMSI into physically plausible tracks.

Each fix is assigned to the nearest track that can reach it, so the algorithm is sequential.
However, no track continues across a long gap, so an MMSI's *sessions* between such gaps are
independent. A session in which every fix can reach the next is a single track and only needs an
aggregation. Only sessions that contain a jump (``is_tangled``) are scanned fix by fix.

If such a session is too large for one task, it is split into slices. The only state a slice needs
from earlier slices is its *tails*: the last fixes of the tracks still open when it begins, oldest
track first. Slices run in parallel on assumed tails, initially empty, and those whose tails change
are recomputed until the tails converge. The result is identical to a single sequential scan.
"""

import logging
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from searoom.functions.clock import time_bucket
from searoom.operators import kernels, legs
from searoom.operators.joins import join_spans
from searoom.operators.legs import FIX_COLUMNS
from searoom.operators.sequences import (
    AggregationSpec,
    to_spans,
    flat_map_sorted_groups,
    with_running_total,
)
from searoom.operators.tracks import GAP_SEC
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import RollingTable, materialize, materialize_steps

log = logging.getLogger(__name__)

FIXES_PER_TASK = 1_000_000

# A slice is identified by its start time.
_SLICE_KEY = ["mmsi", "slice"]
_FIX_TYPE = "struct<t: long, lat: double, lon: double>"
_SEGMENT_SCHEMA = f"first {_FIX_TYPE}, last {_FIX_TYPE}, n_fixes long, length_km double"
_SEGMENT_COLUMNS = ["first", "last", "n_fixes", "length_km"]
_STAYS_OPEN_SQL = f"(last.t + {GAP_SEC} >= next_slice) IS TRUE"
_CROSSES_BOUNDARY_SQL = f"({_STAYS_OPEN_SQL} OR first.t < slice)"


def separate_tracks(
    pings: DataFrame,
    settings: Settings = DEFAULTS,
    fixes_per_task: int = FIXES_PER_TASK,
) -> DataFrame:
    """Return ``start_t``, ``end_t``, ``n_fixes`` and ``length_km`` per MMSI and ``track_no``."""
    fixes = materialize(pings.select("mmsi", *FIX_COLUMNS).distinct(), "fixes")
    slices = materialize(
        summarise_session_slices(fixes, settings, fixes_per_task), "slices"
    )
    slices_to_scan = slices.filter("is_tangled")
    resolve_tails = partial(
        _resolve_slice_tails, fixes, slices_to_scan.filter("is_cut"), settings
    )
    tails = materialize_steps(fixes.sparkSession, resolve_tails, "tails")
    segments = materialize(
        _build_track_segments(fixes, slices_to_scan, tails, settings), "pieces"
    )

    complete_tracks = segments.filter(f"NOT {_CROSSES_BOUNDARY_SQL}").select(
        "mmsi", *_SEGMENT_COLUMNS
    )
    complete_tracks = complete_tracks.union(
        slices.filter("NOT is_tangled").select(*complete_tracks.columns)
    )
    tracks = (
        complete_tracks.withColumn("origin", col("first"))
        .unionByName(
            _with_track_origin(segments.filter(_CROSSES_BOUNDARY_SQL)).select(
                *complete_tracks.columns, "origin"
            )
        )
        .groupBy("mmsi", "origin")
        .agg(
            expr("max(last.t) AS end_t"),
            expr("sum(n_fixes) AS n_fixes"),
            expr("sum(length_km) AS length_km"),
        )
        .withColumn("start_t", col("origin.t"))
    )
    return with_running_total(
        tracks, ["mmsi"], ["start_t", "origin"], lit(1), "track_no"
    )


def summarise_session_slices(
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    fixes_per_task: int = FIXES_PER_TASK,
) -> DataFrame:
    """Aggregate each session slice as if it were one track. A session without jumps is one slice."""
    leg_km = when(expr(f"t - prev_t <= {GAP_SEC}"), legs.leg_km("prev")).otherwise(0.0)
    fix = struct(*FIX_COLUMNS)
    fix_spans = to_spans(
        legs.with_adjacent_fixes(fixes, order=FIX_COLUMNS)
    ).withColumns(
        {
            "first": fix,
            "last": fix,
            "n_fixes": lit(1),
            "length_km": leg_km,
            "is_tangled": leg_km > legs.max_plausible_km("prev", settings),
        }
    )
    agg_exprs = AggregationSpec(
        ["n_fixes", "length_km"], ["first"], ["last", "is_tangled"]
    ).aggregates()
    # A bucket is too short to contain a gap, and the date range bounds the bucket count per MMSI.
    buckets = fix_spans.groupBy("mmsi", time_bucket("t", GAP_SEC)).agg(*agg_exprs)
    mmsi_window = Window.partitionBy("mmsi").orderBy("start_t")
    session_window = Window.partitionBy("mmsi", "spell")
    n_preceding_fixes = F.sum("n_fixes").over(session_window.orderBy("start_t")) - col(
        "n_fixes"
    )
    return (
        buckets.withColumn(
            "paused", col("start_t") - lag("end_t").over(mmsi_window) > GAP_SEC
        )
        .withColumn("spell", count_if("paused").over(mmsi_window))
        .withColumn("is_tangled", F.max("is_tangled").over(session_window))
        .withColumn(
            "part", when(col("is_tangled"), floor(n_preceding_fixes / fixes_per_task))
        )
        .groupBy("mmsi", "spell", "part")
        .agg(*agg_exprs)
        .withColumn("slice", col("start_t"))
        .withColumn("next_slice", lead("slice").over(session_window.orderBy("slice")))
        .withColumn("is_cut", F.count("*").over(session_window) > 1)
    )


def _resolve_slice_tails(
    fixes: DataFrame, slices: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute slice tails until they converge, keeping only boundary segments between passes."""
    tails = fixes.selectExpr(
        "mmsi", "t AS slice", *FIX_COLUMNS, "0 AS seniority"
    ).limit(0)
    stale_slices, boundary_segments = slices, None
    stale_table = RollingTable("stale")
    boundary_table = RollingTable("seams")
    for n_passes in count():
        if stale_slices.isEmpty():
            log.info("the seams of long spells took %d sweeps", n_passes)
            return tails
        segments = _build_track_segments(
            fixes, stale_slices, tails.join(stale_slices, _SLICE_KEY, "semi"), settings
        )
        segments = segments.filter(_CROSSES_BOUNDARY_SQL)
        if boundary_segments is not None:
            segments = segments.unionByName(
                boundary_segments.join(stale_slices, _SLICE_KEY, "anti")
            )
        boundary_segments = boundary_table.replace(segments)
        previous_tails = tails
        tails = materialize(_get_inherited_tails(boundary_segments), "tails")
        changed_tails = (
            tails.union(previous_tails)
            .groupBy(*tails.columns)
            .count()
            .filter("count = 1")
        )
        stale_slices = stale_table.replace(
            slices.join(changed_tails, _SLICE_KEY, "semi")
        )


def _build_track_segments(
    fixes: DataFrame, slices: DataFrame, tails: DataFrame, settings: Settings
) -> DataFrame:
    """Build track segments from each slice's fixes, using its tails as the initial state."""
    assign_to_tracks = partial(
        kernels.thread_fixes,
        max_gap_sec=GAP_SEC,
        jump_km=settings.jump_km,
        jump_knots=settings.jump_knots,
    )
    slice_fixes = join_spans(
        fixes, slices.select(*_SLICE_KEY, "start_t", "end_t")
    ).select(*_SLICE_KEY, *FIX_COLUMNS)
    rows = slice_fixes.unionByName(tails, allowMissingColumns=True)
    rows = rows.withColumn("is_tail", col("seniority").isNotNull())
    sort_cols = [asc_nulls_last("seniority"), *FIX_COLUMNS]
    segments = flat_map_sorted_groups(
        rows,
        _SLICE_KEY,
        sort_cols,
        ["is_tail", *FIX_COLUMNS],
        assign_to_tracks,
        _SEGMENT_SCHEMA,
    )
    return segments.join(
        slices.filter("is_cut").select(*_SLICE_KEY, "next_slice"), _SLICE_KEY, "left"
    )


def _with_track_origin(boundary_segments: DataFrame) -> DataFrame:
    """Add ``origin``, the first fix of the full track, to the segments at slice boundaries.

    An MMSI has one boundary per ``fixes_per_task`` fixes. Open tracks end more than ``jump_km``
    apart, so the geographic area bounds their number at each boundary.
    """
    trace_origins = kernels.trace_origins
    output_schema = f"origin {_FIX_TYPE}, {_SEGMENT_SCHEMA}"
    return flat_map_sorted_groups(
        boundary_segments,
        ["mmsi"],
        ["slice"],
        _SEGMENT_COLUMNS,
        trace_origins,
        output_schema,
    )


def _get_inherited_tails(boundary_segments: DataFrame) -> DataFrame:
    """Return the tails each slice inherits from the previous slice, ranked oldest track first."""
    open_segments = boundary_segments.filter(_STAYS_OPEN_SQL).selectExpr(
        "mmsi", "last", "next_slice AS slice"
    )
    return (
        open_segments.join(_with_track_origin(boundary_segments), ["mmsi", "last"])
        .withColumn(
            "seniority",
            row_number().over(Window.partitionBy(*_SLICE_KEY).orderBy("origin")),
        )
        .select(*_SLICE_KEY, "last.*", "seniority")
    )
