"""Compute each ping's legs: from the previous ping, to the next, and between those two."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from searoom.functions.clock import HOUR
from searoom.functions.geo import KM_PER_NM, distance_km, speed_knots
from searoom.operators.cleaning import PING_COLUMNS, TRACK_ORDER
from searoom.operators.copies import deduplicate_with_counts, expand_duplicates
from searoom.operators.sequences import (
    deduplicate_in_slices,
    compute_slice_offsets,
    with_neighbours,
    with_slices,
)
from searoom.settings import Settings
from searoom.sources.scratch import materialize

FIX_COLUMNS = ("t", "lat", "lon")
# Column prefixes of each leg's start and end points.
LEG_PREFIXES = {
    "prev": ("prev_", ""),
    "next": ("", "next_"),
    "bridge": ("prev_", "next_"),
}


def with_adjacent_fixes(
    pings: DataFrame,
    scope: Sequence[str] = (),
    order: Sequence[str] = TRACK_ORDER,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Add the time and position of the vessel's previous and next ping to deduplicated pings.

    ``prepare`` runs right after the repartition by ``mmsi`` and ``slice`` and must preserve both
    columns. It can therefore merge pings or assign them to scopes without its output being
    shuffled. Pings that do not match ``needed`` may be dropped if they have both neighbours.
    """
    keys = [*scope, "mmsi"]
    if prepare:
        sliced_df = prepare(with_slices(pings, ["mmsi"]).repartition("mmsi", "slice"))
    else:
        sliced_df = with_slices(pings, keys)
    linked_df = with_neighbours(
        sliced_df, keys, order, ["lat", "lon"], col("slice"), needed
    )
    return linked_df.drop("slice")


def deduplicate_with_adjacent_fixes(
    pings: DataFrame, scope: Sequence[str] = (), source_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate pings and add ``copies`` and the adjacent fixes in a single shuffle.

    Intended for pings that are materialized, or selected from the reports in ``source_df``.
    """
    keys = [*scope, "mmsi"]
    sliced_df = deduplicate_in_slices(pings, keys, TRACK_ORDER, source_df)
    return with_neighbours(
        sliced_df, keys, TRACK_ORDER, ["lat", "lon"], col("slice")
    ).drop("slice")


def leg_km(leg: str) -> Column:
    """Return the length of leg ``prev``, ``next`` or ``bridge``; null if an endpoint is missing."""
    start, end = LEG_PREFIXES[leg]
    return distance_km(f"{start}lat", f"{start}lon", f"{end}lat", f"{end}lon")


def with_legs(pings: DataFrame) -> DataFrame:
    """Add ``_km``, ``_sec`` and ``_knots`` columns for the legs ``prev``, ``next`` and ``bridge``.

    A leg with a missing endpoint has 0 km, 0 knots and null seconds.
    """
    metrics = {}
    for leg, (start, end) in LEG_PREFIXES.items():
        metrics[f"{leg}_km"] = coalesce(leg_km(leg), lit(0.0))
        metrics[f"{leg}_sec"] = expr(f"{end}t - {start}t")
    speeds = {
        f"{leg}_knots": speed_knots(f"{leg}_km", f"{leg}_sec") for leg in LEG_PREFIXES
    }
    return pings.withColumns(metrics).withColumns(speeds)


def max_plausible_km(leg: str, settings: Settings) -> Column:
    """Return the maximum plausible distance for a leg, given its duration."""
    start, end = LEG_PREFIXES[leg]
    km_per_hour = settings.jump_knots * KM_PER_NM
    return expr(
        f"greatest({settings.jump_km}D, {km_per_hour}D * ({end}t - {start}t) / {HOUR})"
    )


def is_jump(leg: str, settings: Settings) -> Column:
    """Check whether a leg exceeds both distance and speed limits; null if an endpoint is missing."""
    start, end = LEG_PREFIXES[leg]
    return expr(f"{end}t > {start}t") & (leg_km(leg) > max_plausible_km(leg, settings))


def with_sequence_numbers(pings: DataFrame, only: Column | None = None) -> DataFrame:
    """Deduplicate pings and add adjacent fixes and ``seq``, the row number of each first copy.

    All pings are numbered within their slice. The optional filter ``only`` is then applied before
    the join that adds the offset of the vessel's earlier slices.
    """
    sliced_df = with_slices(deduplicate_with_counts(pings, PING_COLUMNS), ["mmsi"])
    slice_window = Window.partitionBy("mmsi", "slice").orderBy(*TRACK_ORDER)
    running_count = F.sum("copies").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = sliced_df.withColumn("seq", running_count)
    linked_df = with_neighbours(
        numbered_df, ["mmsi"], TRACK_ORDER, ["lat", "lon"], col("slice")
    )
    return (
        (linked_df if only is None else linked_df.filter(only))
        .join(
            compute_slice_offsets(sliced_df, ["mmsi"], "slice", col("copies")),
            ["mmsi", "slice"],
        )
        .withColumn("seq", expr("before + seq - copies + 1"))
        .drop("slice", "before")
    )


def compute_report_legs(pings: DataFrame) -> DataFrame:
    """Return every ping with its ``seq`` and three legs, numbering duplicates consecutively."""
    numbered_df = materialize(
        with_sequence_numbers(pings).drop("sog", "name", "ship_type"), "numbered"
    )
    adjacent_fixes = {
        f"{side}_{name}": expr(f"if({has_duplicate}, {name}, {side}_{name})")
        for side, has_duplicate in (
            ("prev", "copy_no > 1"),
            ("next", "copy_no < copies"),
        )
        for name in FIX_COLUMNS
    }
    reports = expand_duplicates(numbered_df)
    return with_legs(
        reports.withColumns({**adjacent_fixes, "seq": expr("seq + copy_no - 1")})
    )
