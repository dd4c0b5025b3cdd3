"""Sequential algorithms that cannot be written as Spark expressions, each run on bounded input.

This module is pickled by value, so workers need NumPy but not this package.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from searoom.functions.clock import HOUR
from searoom.functions.geo import EARTH_RADIUS_KM, KM_PER_NM

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fix = tuple[int, float, float]

_KM_PER_DEGREE_LOWER_BOUND = 111


def _haversine(backend, lat1, lon1, lat2, lon2):
    """Return the haversine of the central angle, using ``math`` or, for arrays, ``numpy``."""
    phi1 = backend.radians(lat1)
    phi2 = backend.radians(lat2)
    lon_term = backend.sin((backend.radians(lon2) - backend.radians(lon1)) / 2) ** 2
    return (
        backend.sin((phi2 - phi1) / 2) ** 2
        + backend.cos(phi1) * backend.cos(phi2) * lon_term
    )


def _leg_km(start: Fix, end: Fix) -> float:
    haversine = _haversine(math, start[1], start[2], end[1], end[2])
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(haversine, 1.0)))


def douglas_peucker(
    t: np.ndarray, lat: np.ndarray, lon: np.ndarray, tolerance_km: float
) -> np.ndarray:
    """Simplify a track with time-based Douglas-Peucker and return a mask of the points to keep.

    Dropped points can be interpolated to within ``tolerance_km``. Each pass splits every segment
    that exceeds the tolerance at its point of maximum error.
    """
    threshold = math.sin(tolerance_km / EARTH_RADIUS_KM / 2) ** 2
    keep_mask = np.zeros(len(t), dtype=bool)
    keep_mask[[0, -1]] = True
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        interpolated = [
            np.interp(t[candidates], t[anchors], values[anchors])
            for values in (lat, lon)
        ]
        error = _haversine(np, lat[candidates], lon[candidates], *interpolated)
        is_segment_start = np.diff(np.searchsorted(anchors, candidates), prepend=-1) > 0
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(error, np.flatnonzero(is_segment_start))[
            segment_ids
        ]
        peaks = np.flatnonzero((error == max_error) & (max_error > threshold))
        keep_mask[candidates[peaks[np.diff(segment_ids[peaks], prepend=-1) > 0]]] = True
        candidates = candidates[(max_error > threshold) & ~keep_mask[candidates]]
    return keep_mask


def peel_spikes(
    rows: Iterable[tuple], first_pass: int, jump_km: float, jump_knots: float
) -> Iterator[tuple]:
    """Remove spikes from time-ordered rows ``(t, lat, lon, removable)`` until none remain.

    Yields the fix, pass number and spike kind of each removal. Later passes recheck only the fixes
    whose neighbours were removed in the previous pass.
    """
    fixes = list(rows)
    prev_idx = [None, *range(len(fixes) - 1)]
    next_idx = [*range(1, len(fixes)), None]

    def is_jump(start: int | None, end: int | None) -> bool:
        if start is None or end is None:
            return False
        dist_km = _leg_km(fixes[start], fixes[end])
        hours = (fixes[end][0] - fixes[start][0]) / HOUR
        return dist_km > jump_km and dist_km / hours / KM_PER_NM > jump_knots

    def classify_spike(i: int) -> str | None:
        jumps_in = is_jump(prev_idx[i], i)
        jumps_out = is_jump(i, next_idx[i])
        if jumps_in and jumps_out:
            return None if is_jump(prev_idx[i], next_idx[i]) else "isolated"
        if jumps_out and prev_idx[i] is None:
            return "first"
        return "last" if jumps_in and next_idx[i] is None else None

    remaining = {i for i, (*_, removable) in enumerate(fixes) if removable}
    candidates, pass_no = set(remaining), first_pass
    while candidates:
        spikes = {i: kind for i in candidates if (kind := classify_spike(i))}
        neighbours = set()
        for i, kind in spikes.items():
            yield *fixes[i][:3], pass_no, kind
            remaining.remove(i)
            neighbours.update((prev_idx[i], next_idx[i]))
            if prev_idx[i] is not None:
                next_idx[prev_idx[i]] = next_idx[i]
            if next_idx[i] is not None:
                prev_idx[next_idx[i]] = prev_idx[i]
        candidates, pass_no = neighbours & remaining, pass_no + 1


@dataclass
class _TrackSegment:
    first: Fix
    last: Fix
    n_fixes: int = 0
    length_km: float = 0.0


def _segments_to_rows(pieces: Iterable[_TrackSegment]) -> list[tuple]:
    return [(p.first, p.last, p.n_fixes, p.length_km) for p in pieces if p.n_fixes]


def thread_fixes(
    rows: Iterable[tuple], max_gap_sec: int, jump_km: float, jump_knots: float
) -> Iterator[tuple]:
    """Assign each fix, in order, to the nearest track within plausible range, or start a new one.

    Rows are ``(is_tail, t, lat, lon)``. Tail rows hold the last fix of each initially active track
    and come first, oldest track first. Yields ``(first, last, n_fixes, length_km)`` for each track
    that gained fixes, where ``first`` is its tail if it had one. Only active tracks stay in memory.
    """
    km_per_hour = jump_knots * KM_PER_NM
    active: list[_TrackSegment] = []
    current_t = None
    for row in rows:
        is_tail, fix = row[0], row[1:]
        if is_tail:
            active.append(_TrackSegment(fix, fix))
            continue
        if fix[0] != current_t:
            current_t = fix[0]
            yield from _segments_to_rows(
                seg for seg in active if current_t - seg.last[0] > max_gap_sec
            )
            active = [seg for seg in active if current_t - seg.last[0] <= max_gap_sec]
        nearest, nearest_km = None, math.inf
        for seg in active:
            max_km = max(jump_km, km_per_hour * (current_t - seg.last[0]) / HOUR)
            if abs(fix[1] - seg.last[1]) * _KM_PER_DEGREE_LOWER_BOUND > max_km:
                continue
            dist_km = _leg_km(seg.last, fix)
            if dist_km <= max_km and dist_km < nearest_km:
                nearest, nearest_km = seg, dist_km
        if nearest is None:
            nearest, nearest_km = _TrackSegment(fix, fix), 0.0
            active.append(nearest)
        nearest.last = fix
        nearest.n_fixes += 1
        nearest.length_km += nearest_km
    yield from _segments_to_rows(active)


def trace_origins(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """Prepend the track's first fix to each row ``(first, last, ...)``. Requires time order."""
    origins = {}
    for first, last, *rest in pieces:
        origin = origins.pop(tuple(first.values()), first)
        origins[tuple(last.values())] = origin
        yield origin, first, last, *rest


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the lowest index in its connected component."""
    parents = np.arange(n_nodes)
    while not np.array_equal(src_roots := parents[src], dst_roots := parents[dst]):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
