"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import count
from math import asin, cos, radians, sin, sqrt

import numpy as np


def distance_km(start: tuple, end: tuple) -> float:
    """Return the haversine distance between two ``(t, lat, lon)`` fixes."""
    lat1, lon1, lat2, lon2 = map(radians, (*start[1:], *end[1:]))
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 12742 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + lon_term))


def is_jump(start: tuple | None, end: tuple | None) -> bool:
    if not (start and end and end[0] > start[0]):
        return False
    return distance_km(start, end) > max(1, 111.12 * (end[0] - start[0]) / 3600)


def spikes_until_stable(fixes: list[tuple]) -> list[tuple]:
    """Remove one vessel's spikes until convergence and return ``(t, pass_no, kind)`` for each."""
    remaining, removed = sorted(fixes), []
    for pass_no in count(1):
        retained = []
        for prev_fix, fix, next_fix in zip(
            [None, *remaining], remaining, [*remaining[1:], None]
        ):
            if (
                is_jump(prev_fix, fix)
                and is_jump(fix, next_fix)
                and not is_jump(prev_fix, next_fix)
            ):
                removed.append((fix[0], pass_no, "isolated"))
            elif prev_fix is None and is_jump(fix, next_fix):
                removed.append((fix[0], pass_no, "first"))
            elif next_fix is None and is_jump(prev_fix, fix):
                removed.append((fix[0], pass_no, "last"))
            else:
                retained.append(fix)
        if retained == remaining:
            return sorted(removed)
        remaining = retained


def split_into_tracks(fixes: list[tuple]) -> list[list[tuple]]:
    """Split one MMSI's fixes into tracks, ordered by start time."""
    tracks = []
    for fix in sorted(set(fixes)):
        active_tracks = (track for track in tracks if fix[0] - track[-1][0] <= 600)
        candidates = [
            track
            for track in active_tracks
            if distance_km(track[-1], fix)
            <= max(1, 111.12 * (fix[0] - track[-1][0]) / 3600)
        ]
        if candidates:
            min(candidates, key=lambda track: distance_km(track[-1], fix)).append(fix)
        else:
            tracks.append([fix])
    return tracks


def interpolation_error(fix: tuple, start: tuple, end: tuple) -> float:
    fraction = (fix[0] - start[0]) / (end[0] - start[0])
    return distance_km(fix, tuple(a + (b - a) * fraction for a, b in zip(start, end)))


def douglas_peucker(fixes: list[tuple], tolerance_km: float) -> list[tuple]:
    retained_indices = {0, len(fixes) - 1}
    segments = [(0, len(fixes) - 1)]
    while segments:
        start, end = segments.pop()
        interior = range(start + 1, end)
        errors = {
            n: interpolation_error(fixes[n], fixes[start], fixes[end]) for n in interior
        }
        if errors and errors[split_index := max(errors, key=errors.get)] > tolerance_km:
            retained_indices.add(split_index)
            segments += [(start, split_index), (split_index, end)]
    return [fixes[n] for n in sorted(retained_indices)]


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def page_rank(edges: Iterable[tuple]) -> dict:
    adjacency = build_adjacency(edges)
    transition = np.array(
        [
            [(a in adjacency[b]) / len(adjacency[b]) for b in adjacency]
            for a in adjacency
        ]
    )
    teleport = np.full(len(adjacency), 0.15 / len(adjacency))
    return dict(
        zip(
            adjacency,
            np.linalg.solve(np.eye(len(adjacency)) - 0.85 * transition, teleport),
        )
    )
