"""Position spike detection and removal, based on each ping's previous and next fix."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from searoom.operators.cleaning import PING_COLUMNS
from searoom.operators.copies import deduplicate_with_counts
from searoom.operators.legs import (
    FIX_COLUMNS,
    deduplicate_with_adjacent_fixes,
    is_jump,
    leg_km,
    with_sequence_numbers,
    with_adjacent_fixes,
)
from searoom.operators.sequences import with_neighbours
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

TRACK_COLUMNS = (*PING_COLUMNS, "copies", "leads_second", "shares_second")


def has_no_valid_leg(settings: Settings) -> Column:
    """Return whether the legs to both adjacent fixes are jumps or missing."""
    leg_is_valid = [
        (~is_jump(leg, settings)).eqNullSafe(True) for leg in ("prev", "next")
    ]
    return ~leg_is_valid[0] & ~leg_is_valid[1]


def is_spike_candidate(settings: Settings) -> Column:
    """Return whether a ping has no valid leg. A duplicate of the ping counts as a valid leg."""
    return expr("copies = 1") & has_no_valid_leg(settings)


def with_spike_kind(pings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``spike_kind`` (null for non-spikes) to deduplicated pings with adjacent fix columns.

    A spike is "isolated" if the track jumps to it and back, and "first" or "last" if its only leg
    is a jump.
    """
    kind = (
        when(expr("prev_t IS NULL AND next_t IS NOT NULL"), "first")
        .when(expr("next_t IS NULL AND prev_t IS NOT NULL"), "last")
        .when(~is_jump("bridge", settings), "isolated")
    )
    return pings.withColumn("spike_kind", when(is_spike_candidate(settings), kind))


def same_second_flags() -> dict[str, Column]:
    """Return flags for whether a ping is the first, or one of several, for its vessel and second.

    Requires the adjacent fix columns. A spike is always the only ping in its second, so removing
    spikes does not change the flags of other pings.
    """
    return {
        "leads_second": expr("NOT (prev_t <=> t)"),
        "shares_second": expr("prev_t <=> t OR next_t <=> t"),
    }


def denoise(
    pings: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
    explode_scopes: Callable[[DataFrame], DataFrame] | None = None,
    stored: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build tracks by deduplicating pings and removing spikes in a single pass.

    Each ping is checked against its original neighbours. The ``scope`` columns must either exist
    or be added by ``explode_scopes``, which emits one row per scope a ping belongs to. In that
    case each ping is shuffled once for all of its scopes.

    Without ``explode_scopes``, the separate shuffle for counting duplicates is skipped if the pings
    are ``stored`` (cheap to re-read) or if ``source`` is given. ``source`` holds the typed reports
    the pings were filtered from; only its ids and timestamps are re-read.
    """
    if (stored or source is not None) and not explode_scopes:
        linked_pings = deduplicate_with_adjacent_fixes(pings, scope, source)
    else:
        deduplicated = deduplicate_with_counts(
            pings, PING_COLUMNS if explode_scopes else [*scope, *PING_COLUMNS]
        )
        linked_pings = with_adjacent_fixes(deduplicated, scope, prepare=explode_scopes)
    return (
        with_spike_kind(linked_pings, settings)
        .filter("spike_kind IS NULL")
        .withColumns(same_second_flags())
        .select(*scope, *TRACK_COLUMNS)
    )


def find_displaced_runs(
    pings: DataFrame, settings: Settings = DEFAULTS, max_pings: int = 5
) -> DataFrame:
    """Find runs of 2 to ``max_pings`` pings that the track jumps to and then back from.

    Each such ping has a valid leg, so spike detection misses it. A run extends from one jump to
    the vessel's next, so only the pings at the end of a jump need to be checked.
    """
    jump_ends = (
        with_sequence_numbers(pings, only=is_jump("prev", settings).eqNullSafe(True))
        .withColumn("jump_km", leg_km("prev"))
        .selectExpr(
            "mmsi",
            "seq",
            *FIX_COLUMNS,
            "jump_km",
            "struct(prev_t, prev_lat, prev_lon) AS origin",
        )
    )
    between_jumps = with_neighbours(
        materialize(jump_ends, "jumps"),
        ["mmsi"],
        ["t"],
        ["lat", "lon", "seq", "origin"],
    ).selectExpr(
        "mmsi",
        "seq AS first_seq",
        "t AS start_t",
        "next_origin.prev_t AS end_t",
        "next_seq - seq AS n_pings",
        "jump_km",
        "origin.*",
        *(f"next_{name}" for name in FIX_COLUMNS),
    )
    is_short = col("n_pings").between(2, max_pings)
    return between_jumps.filter(is_short & ~is_jump("bridge", settings))
