"""Select substrings (segments) as blocking keys for an edit-distance similarity join on lines.

Any two lines within the allowed edit distance share at least one selected segment. All substrings
of a given size are ranked by hash. For a line that allows k edits, segments are selected in rank
order until k + 1 of them are non-overlapping (Xiao et al., "Ed-Join", 2008). Of two matching lines,
the one with the lower rank threshold has a segment that no edit changed, and the other line selects
it too. The segment count therefore grows with line length, not with the square of the edit count.

This holds for any ranking shared by all lines. Frequent segments get a rank penalty so that
unrelated lines rarely become candidate pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from searoom.llm.arrays import (
    hash_columns,
    sizes_to_offsets,
    concat_ranges,
    text_chunk_slices,
)

_RANK_BITS = 8
_MAX_RANK = (1 << _RANK_BITS) - 1
_RANK_THRESHOLDS = np.geomspace(12, _MAX_RANK, 32).round().astype(np.uint8)
_SLOT_BITS = 26
_RANK_PENALTY = 96
# The sweep is worthwhile when a batch has at least one line per this many characters of its
# longest line.
_CHARS_PER_SWEPT_LINE = 64


@dataclass(frozen=True)
class LengthClass:
    """Lines of length ``shortest`` to ``longest``, matched on segments of ``segment_chars``."""

    shortest: int
    longest: int
    segment_chars: int


@dataclass(frozen=True)
class LineMatchRule:
    """Edit-distance rule for near-duplicate lines. Lengths are in characters, after trimming.

    Two lines may differ by one edit per ``chars_per_edit`` characters of the longer line. At least
    one edit is allowed unless that line is a single character. Blank lines are always kept.
    """

    chars_per_edit: int = 20

    def __post_init__(self) -> None:
        if self.chars_per_edit < 2:
            raise ValueError("chars_per_edit must be at least 2")

    def max_edits(self, longer_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance between two lines, given the longer line's length."""
        return np.maximum(longer_length // self.chars_per_edit, longer_length > 1)

    def longest_partner(self, length: np.ndarray) -> np.ndarray:
        return length + np.maximum(length // (self.chars_per_edit - 1), 1)

    def length_classes(self, max_length: int) -> Iterator[LengthClass]:
        """Yield length classes that overlap just enough for any two matching lines to share one."""
        lower = 2
        while lower <= max_length:
            edits = int(self.max_edits(lower))
            max_size = lower // (edits + 1)
            # Shorter segments reach the non-overlapping count sooner, so fewer are selected.
            upper, size = (
                (lower, max_size)
                if edits == 1
                else (2 * lower - 1, max(max_size * 3 // 4, 1))
            )
            yield LengthClass(lower - edits, upper, size)
            lower = upper + 1


def build_frequent_segment_bitmap(
    sample: pa.ChunkedArray, rule: LineMatchRule
) -> np.ndarray:
    """Build a bitmap of the segments that occur more than once in a bounded sample of lines.

    Segments whose rank is already at least ``_RANK_PENALTY`` are excluded.
    """
    classes = rule.length_classes(pc.max(pc.utf8_length(sample)).as_py() or 0)
    bitmap = np.zeros(_RANK_PENALTY << _SLOT_BITS - _RANK_BITS - 3, np.uint8)
    # Skip single-edit classes: their segments cover the whole line, so ranking has no effect.
    for size in {c.segment_chars for c in classes if rule.max_edits(c.longest) > 1}:
        texts = (
            "\n".join(sample[chunk].to_pylist())
            for chunk in text_chunk_slices(sample, 1 << 18)
        )
        hashes = np.concatenate(
            [_combine_half_hashes(*_half_hashes(text, size)) for text in texts]
        )
        hashes.sort()
        hashes = hashes[
            : hashes.searchsorted(np.uint32(_RANK_PENALTY << 32 - _RANK_BITS))
        ]
        np.bitwise_or.at(
            bitmap, *_bitmap_index_and_mask(hashes[1:][hashes[1:] == hashes[:-1]])
        )
    return bitmap


def select_segments(
    lines: Sequence[str],
    rule: LineMatchRule,
    length_class: LengthClass,
    frequent_bitmap: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line index, key and start offset of each selected segment, ordered by line.

    All ``lines`` must belong to ``length_class``.
    """
    size = length_class.segment_chars
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    offsets = sizes_to_offsets(lengths)
    edits = rule.max_edits(
        np.minimum(rule.longest_partner(lengths), length_class.longest)
    )
    heads, tails = _half_hashes("".join([*lines, " " * (size - 1)]), size)
    hashes = _combine_half_hashes(heads, tails)
    ranks = (hashes >> 32 - _RANK_BITS).astype(np.uint8)
    if frequent_bitmap is not None:
        low_rank_indices = np.flatnonzero(ranks < _RANK_PENALTY)
        byte_indices, bit_masks = _bitmap_index_and_mask(hashes[low_rank_indices])
        ranks[
            low_rank_indices[frequent_bitmap.take(byte_indices) & bit_masks > 0]
        ] += _RANK_PENALTY

    use_sweep = size > 1 and lengths.max() <= _CHARS_PER_SWEPT_LINE * len(lines)
    find_thresholds = (
        _rank_thresholds_by_sweep if use_sweep else _rank_thresholds_by_bisection
    )
    is_selected = ranks <= find_thresholds(ranks, size, offsets, edits + 1).repeat(
        lengths
    )
    n_incomplete = np.minimum(lengths, size - 1)
    is_selected[concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = False
    starts = np.flatnonzero(is_selected)
    counts = np.diff(starts.searchsorted(offsets))
    packed_hashes = (
        np.stack([heads.take(starts), tails.take(starts)], axis=1)
        .view(np.uint64)
        .ravel()
    )
    keys = hash_columns(
        packed_hashes + hash_columns(np.array([length_class.longest]))
    ).view(np.int64)
    return (
        np.arange(len(lines)).repeat(counts),
        keys,
        starts - offsets[:-1].repeat(counts),
    )


def _rank_thresholds_by_sweep(
    ranks: np.ndarray, size: int, offsets: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the lowest rank threshold that gives each line ``wanted`` non-overlapping segments.

    Uses dynamic programming, vectorized across lines. Row ``n`` of ``thresholds`` holds the
    threshold for ``n`` segments in the prefix scanned so far. Each row scans far enough ahead of
    the previous row that its next segment overlaps none of that row's segments.
    """
    lengths = np.diff(offsets)
    max_segments = int(wanted.max())
    n_steps = int((lengths - wanted * (size - 1)).max(initial=1))
    lookahead = (max_segments - 1) * (size - 1)
    width = n_steps + lookahead
    rank_matrix = sliding_window_view(np.pad(ranks, (0, width)), width)[offsets[:-1]]
    padding_mask = np.repeat(np.array([0, _MAX_RANK], np.uint8), width)
    rank_matrix |= sliding_window_view(padding_mask, width)[
        width - np.clip(lengths - size + 1, 0, width)
    ]
    thresholds = np.full((max_segments + 1, len(lengths)), _MAX_RANK, np.uint8)
    thresholds[0] = 0
    prev_rows = thresholds[:-1]
    next_rows = thresholds[1:]
    steps = sliding_window_view(rank_matrix.T.copy(), lookahead + 1, axis=0)[
        ..., :: size - 1
    ]
    for step_ranks in steps.swapaxes(1, 2):
        np.minimum(next_rows, np.maximum(prev_rows, step_ranks), out=next_rows)
    return thresholds[wanted, np.arange(len(lengths))]


def _rank_thresholds_by_bisection(
    ranks: np.ndarray, size: int, offsets: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Approximate ``_rank_thresholds_by_sweep`` by binary search, rounding thresholds up.

    Takes a few passes regardless of line length.
    """
    levels = np.full(len(wanted), len(_RANK_THRESHOLDS) - 1)
    step = len(_RANK_THRESHOLDS)
    while step := step // 2:
        is_selected = ranks <= _RANK_THRESHOLDS[levels - step].repeat(np.diff(offsets))
        levels -= step * _hold_apart(is_selected, size, offsets, wanted)
    return _RANK_THRESHOLDS[levels]


def _half_hashes(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash both halves of every ``size``-character window, using prefix doubling."""
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    width, half = 1, (size + 1) // 2
    while step := min(width, half - width):
        hashes, tails = hashes[:-step] * _hash_multiplier(width), hashes[step:]
        hashes += tails
        width += step
    tails = hashes[size - half :]
    return hashes[: len(tails)], tails


def _combine_half_hashes(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    hashes = heads * _hash_multiplier(-1)
    hashes += tails
    hashes *= _hash_multiplier(-2)
    return hashes


@cache
def _hash_multiplier(number: int) -> np.uint32:
    return np.uint32(
        hash_columns(np.array([number]), np.array([number]))[0] >> np.uint64(32)
        | np.uint64(1)
    )


def _bitmap_index_and_mask(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes >> 35 - _SLOT_BITS, np.uint8(1) << (hashes.astype(np.uint8) & 7)


def _hold_apart(
    is_selected: np.ndarray, size: int, offsets: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Check whether each line has at least ``wanted`` non-overlapping selected segments.

    Each segment points to the first one after its end, and the chain is followed by binary lifting.
    """
    starts = np.flatnonzero(np.append(is_selected, True))
    successors = np.arange(len(starts)) + _forward_window_counts(
        is_selected, size
    ).take(starts)
    last = starts.searchsorted(offsets[:-1])
    hops = wanted - 1
    for bit in range(int(hops.max()).bit_length()):
        successors = successors.take(successors) if bit else successors
        last = np.where(hops >> bit & 1, successors.take(last), last)
    return starts.take(last) + size <= offsets[1:]


def _forward_window_counts(flags: np.ndarray, size: int) -> np.ndarray:
    """Count set flags in the ``size``-long window from each index, including one past the end."""
    flags = np.append(flags, np.zeros(size, np.min_scalar_type(size)))
    counts, width = flags, 1
    for digit in f"{size:b}"[1:]:
        counts = counts[:-width] + counts[width:]
        width = 2 * width
        if digit == "1":
            counts = counts[:-1] + flags[width:]
            width = width + 1
    return counts
