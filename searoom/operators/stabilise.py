"""Iterative spike removal that runs to convergence without a Spark job for every pass.

Neither end of a valid leg can become a spike while the other exists, so both are always kept.
Only *candidate* pings, whose legs are all jumps, can be removed. Each run of candidates between
two non-candidates (*anchors*) is therefore independent, and nearly always fits in a single task.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from searoom.functions.planning import broadcast_if_small
from searoom.operators import kernels, legs, spikes
from searoom.operators.copies import deduplicate_with_counts
from searoom.operators.legs import FIX_COLUMNS
from searoom.operators.sequences import (
    flat_map_sorted_groups,
    with_neighbours,
    with_running_total,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import RollingTable

MAX_RUN_PER_TASK = 500_000

_RUN_KEY = ["mmsi", "run_no"]
_ADJACENT_FIX_COLUMNS = tuple(
    f"{side}_{name}" for side in ("prev", "next") for name in FIX_COLUMNS
)
_REMOVAL_SCHEMA = "t long, lat double, lon double, pass_no int, spike_kind string"


def find_spikes_iteratively(
    pings: DataFrame, settings: Settings = DEFAULTS, max_run: int = MAX_RUN_PER_TASK
) -> DataFrame:
    """Return the spikes found in all passes, with their ``pass_no`` and ``spike_kind``.

    A run of more than ``max_run`` candidates is too large for one task. It is processed in
    distributed passes until it converges or splits into shorter runs.
    """
    fixes = deduplicate_with_counts(pings, ["mmsi", *FIX_COLUMNS])
    removals = []
    candidate_table = RollingTable("loose")
    removal_table = RollingTable("removals")
    for pass_no in count(1):
        candidates = _find_candidate_runs(fixes, settings, candidate_table)
        oversized_keys = (
            candidates.groupBy(*_RUN_KEY)
            .count()
            .filter(col("count") > max_run)
            .select(*_RUN_KEY)
        )
        if oversized_keys.isEmpty():
            removals.append(_find_spikes_per_run(candidates, pass_no, settings))
            break
        oversized_keys = broadcast_if_small(oversized_keys)
        removals.append(
            _find_spikes_per_run(
                candidates.join(oversized_keys, _RUN_KEY, "anti"), pass_no, settings
            )
        )
        oversized_runs = candidates.join(oversized_keys, _RUN_KEY, "semi")
        detected_spikes = oversized_runs.filter("spike_kind IS NOT NULL")
        if detected_spikes.isEmpty():
            break
        removals.append(
            detected_spikes.selectExpr(
                "mmsi", *FIX_COLUMNS, f"{pass_no} AS pass_no", "spike_kind"
            )
        )
        removals = [removal_table.replace(reduce(DataFrame.unionByName, removals))]
        fixes = _get_next_pass_fixes(oversized_runs)
    return reduce(DataFrame.unionByName, removals)


def remove_spikes(pings: DataFrame, detected_spikes: DataFrame) -> DataFrame:
    """Remove the detected spikes. A spike never shares its second, so (mmsi, t) identifies it."""
    return pings.join(detected_spikes.select("mmsi", "t"), ["mmsi", "t"], "anti")


def _find_candidate_runs(
    fixes: DataFrame, settings: Settings, table: RollingTable
) -> DataFrame:
    """Return spike candidates with adjacent fixes, this pass's ``spike_kind`` and ``run_no``."""
    candidates = table.replace(
        spikes.with_spike_kind(
            legs.with_adjacent_fixes(fixes, order=FIX_COLUMNS), settings
        )
        .filter(spikes.is_spike_candidate(settings))
        .selectExpr(
            "mmsi", *FIX_COLUMNS, *_ADJACENT_FIX_COLUMNS, "spike_kind", "t AS loose_t"
        )
    )
    with_boundaries = with_neighbours(candidates, ["mmsi"], ["loose_t"]).selectExpr(
        *candidates.columns,
        "(prev_t = prev_loose_t) IS NOT TRUE AS opens_run",
        "(next_t = next_loose_t) IS NOT TRUE AS closes_run",
    )
    numbered_runs = with_running_total(
        with_boundaries, ["mmsi"], ["t"], expr("int(opens_run)"), "run_no"
    )
    return table.replace(numbered_runs)


def _with_anchors(candidates: DataFrame) -> DataFrame:
    """Return each run's fixes plus the anchor fixes on either side, which are not ``removable``."""
    stack_sql = (
        "stack(3, t, lat, lon, true,"
        " if(opens_run, prev_t, NULL), prev_lat, prev_lon, false,"
        " if(closes_run, next_t, NULL), next_lat, next_lon, false) AS (t, lat, lon, removable)"
    )
    return candidates.selectExpr(*_RUN_KEY, "spike_kind", stack_sql).filter(
        "t IS NOT NULL"
    )


def _get_next_pass_fixes(candidates: DataFrame) -> DataFrame:
    """Return the fixes for the next pass. Anchors get ``copies = 2`` so they are never removed."""
    return (
        _with_anchors(candidates)
        .filter("spike_kind IS NULL OR NOT removable")
        .selectExpr("mmsi", *FIX_COLUMNS, "if(removable, 1, 2) AS copies")
        .distinct()
    )


def _find_spikes_per_run(
    candidates: DataFrame, first_pass: int, settings: Settings
) -> DataFrame:
    find_spikes = partial(
        kernels.peel_spikes,
        first_pass=first_pass,
        jump_km=settings.jump_km,
        jump_knots=settings.jump_knots,
    )
    runs = _with_anchors(candidates)
    return flat_map_sorted_groups(
        runs, _RUN_KEY, ["t"], [*FIX_COLUMNS, "removable"], find_spikes, _REMOVAL_SCHEMA
    ).drop("run_no")
