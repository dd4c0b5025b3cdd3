"""Fast checks for whether two strings are within a bounded edit distance."""

from collections.abc import Iterator, Sequence
from itertools import batched, compress, groupby

import numpy as np

from searoom.llm.arrays import parent_indices, chunk_slices

_QGRAM_CHARS = 5
_N_BINS = 64
_SEQUENTIAL_LIMIT = 8
_CHARS_PER_BATCH = 1 << 18
_COLUMNS_PER_CHECK = 32
_COLUMNS_AT_ONCE = 512
_CELLS_PER_BATCH = 1 << 22
# For queries of up to _MAX_POOLED_CHARS, the first _N_POOLED candidates are batched across queries.
_N_POOLED, _MAX_POOLED_CHARS = 16, 2_048

SearchQuery = tuple[str, Sequence[str], Sequence[int]]


def batch_first_within_edits(queries: Sequence[SearchQuery]) -> dict[int, int]:
    """Map each query index to its ``first_within_edits`` result, omitting unmatched queries."""
    first_matches = {}
    pending_pairs = {}
    n_pooled = []
    for query_idx, (one, candidates, max_edits) in enumerate(queries):
        n_pooled.append(_N_POOLED if len(one) <= _MAX_POOLED_CHARS else 0)
        for idx, (other, limit) in enumerate(
            zip(candidates[: n_pooled[query_idx]], max_edits)
        ):
            if aligns_greedily(one, other, limit):
                first_matches[query_idx] = idx
                break
            pending_pairs[query_idx, idx] = one, other, limit
    first_matches.update(sorted(_find_matching_keys(pending_pairs), reverse=True))
    for query_idx, ((one, candidates, max_edits), start) in enumerate(
        zip(queries, n_pooled)
    ):
        if query_idx not in first_matches:
            if (
                idx := first_within_edits(one, candidates[start:], max_edits[start:])
            ) is not None:
                first_matches[query_idx] = start + idx
    return first_matches


def _find_matching_keys[K](pairs: dict[K, tuple[str, str, int]]) -> Iterator[K]:
    """Yield the keys of pairs within their edit limit, batching pairs of similar length."""
    keys_by_length = sorted(pairs, key=lambda key: len(pairs[key][0]))
    for length_bits, group in groupby(
        keys_by_length, lambda key: len(pairs[key][0]).bit_length()
    ):
        for keys in batched(group, _CHARS_PER_BATCH >> length_bits):
            texts, candidates, max_edits = zip(*map(pairs.get, keys))
            if len(keys) > _SEQUENTIAL_LIMIT:
                yield from compress(
                    keys, pairs_within_edits(texts, candidates, np.array(max_edits))
                )
            else:
                yield from compress(
                    keys, map(within_edits, texts, candidates, max_edits)
                )


def first_within_edits(
    one: str, candidates: Sequence[str], max_edits: Sequence[int]
) -> int | None:
    """Return the index of the first candidate within its ``max_edits`` of ``one``, or None."""
    for idx, (other, limit) in enumerate(
        zip(candidates[:_SEQUENTIAL_LIMIT], max_edits)
    ):
        if aligns_greedily(one, other, limit):
            return idx
        if passes_qgram_filter(one, other, limit) and within_edits(one, other, limit):
            return idx
    idx = _SEQUENTIAL_LIMIT
    while idx < len(candidates):
        end = idx + min(8 * idx, 1 + _CHARS_PER_BATCH // (len(one) + 1))
        is_match = each_within_edits(
            one, candidates[idx:end], np.array(max_edits[idx:end])
        )
        if is_match.any():
            return idx + int(is_match.argmax())
        idx = end
    return None


def within_edits(one: str, other: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only a band of ``2 * max_edits + 1`` diagonals of the distance matrix is stored, one column at a
    time, as bit vectors of the positive and negative deltas between cells (Myers 1999, Hyyrö 2003).
    Values never decrease along a diagonal, so the search exits early once the diagonal of the last
    cell exceeds the limit.
    """
    short, long = sorted((one, other), key=len)
    edits = len(long) - len(short)
    if edits > max_edits:
        return False
    for _ in ("common start", "common end"):
        prefix_len = _common_prefix_length(short, long)
        short = short[prefix_len:][::-1]
        long = long[prefix_len:][::-1]

    band_mask = (2 << 2 * max_edits) - 1
    last_diagonal = 1 << max_edits + edits
    # Hyyrö's notation: vp/vn flag vertical deltas of +1/-1, hp horizontal +1 and d0 diagonal 0.
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    for match_mask in _match_bitmasks(short, long, max_edits):
        d0 = (((match_mask & vp) + vp ^ vp) | match_mask | vn) & band_mask
        if not d0 & last_diagonal:
            edits += 1
            if edits > max_edits:
                return False
        hp = vn | (d0 | vp) ^ band_mask
        d0_shifted = d0 >> 1
        vp = d0 & vp | (d0_shifted | hp) ^ band_mask
        vn = d0_shifted & hp
    return True


def _match_bitmasks(short: str, long: str, radius: int) -> Iterator[int]:
    """Yield a bitmask of the matching positions in ``long`` for each character of ``short``.

    Bit 0 corresponds to ``radius`` positions before the character's own index.
    """
    n_columns = min(_COLUMNS_AT_ONCE, 1 + _CELLS_PER_BATCH // (2 * radius + 1))
    for start in range(0, len(short), n_columns):
        columns, first_row = short[start : start + n_columns], max(start - radius, 0)
        rows, alphabet = long[first_row : start + n_columns + radius], "".join(
            set(columns)
        )
        matches = np.packbits(
            _code_points(alphabet)[:, None] == _code_points(rows), 1, "little"
        )
        packed, width, padding = (
            matches.tobytes(),
            matches.shape[1],
            first_row - start + radius,
        )
        masks_by_char = {
            character: int.from_bytes(packed[i * width : (i + 1) * width], "little")
            << padding
            for i, character in enumerate(alphabet)
        }
        yield from [
            masks_by_char[character] >> i for i, character in enumerate(columns)
        ]


def aligns_greedily(one: str, other: str, max_edits: int) -> bool:
    """Return whether a greedy alignment needs at most ``max_edits`` edits.

    After each mismatch, the alignment resumes at the nearest shared q-gram. This confirms most
    near-duplicates, but a False result is inconclusive.
    """
    pos, other_pos, budget = 0, 0, max_edits
    while True:
        for step in (64, 8, 1):
            while (chunk := one[pos : pos + step]) and other.startswith(
                chunk, other_pos
            ):
                pos = pos + len(chunk)
                other_pos = other_pos + len(chunk)
        if max(len(one) - pos, len(other) - other_pos) <= budget:
            return True
        anchor, edits, start = None, budget + 1, pos
        while start - pos < edits and (chunk := one[start : start + _QGRAM_CHARS]):
            match_pos = other.find(chunk, other_pos, other_pos + edits - 1 + len(chunk))
            if match_pos >= 0:
                anchor = (start, match_pos)
                edits = max(start - pos, match_pos - other_pos)
            start += 1
        if anchor is None:
            return False
        (pos, other_pos), budget = anchor, budget - edits


def each_within_edits(
    one: str, candidates: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the candidates within their ``max_edits`` of ``one``."""
    return pairs_within_edits([one] * len(candidates), candidates, max_edits)


def pairs_within_edits(
    texts: Sequence[str], candidates: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for many pairs at once by packing their bands into one integer.

    Each band is centred on the diagonal of its last cell and has padding bits to absorb its carry.
    """
    # A common suffix preserves the distance and gives all pairs the same number of columns.
    n_columns = max(map(len, texts))
    candidates = [
        other + " " * (n_columns - len(one)) for one, other in zip(texts, candidates)
    ]
    padded = _code_points("".join(one.ljust(n_columns) for one in texts))
    characters = padded.reshape(len(texts), n_columns).T.copy()[..., None]
    length_diff = np.array([len(other) - n_columns for other in candidates])
    edits = np.abs(length_diff)
    radius = int(max(max_edits.max(), edits.max()))
    width = (2 * radius + 9) // 8 * 8
    rows = np.full((len(candidates), n_columns + width), -1, np.int32)
    for row, other, start in zip(rows, candidates, (radius - length_diff).tolist()):
        row[start : start + len(other)] = _code_points(other)

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    bit_positions = np.tile(np.arange(width), (len(candidates), 1))
    band_mask = to_bitmask(bit_positions <= 2 * radius)
    lsb_mask = to_bitmask(bit_positions == 0)
    vn = to_bitmask(bit_positions < (radius - length_diff)[:, None])
    vp = band_mask ^ vn
    for columns in batched(enumerate(characters), _COLUMNS_PER_CHECK):
        d0_counts = 0
        for column, character in columns:
            match_mask = to_bitmask(rows[:, column : column + width] == character)
            d0 = (((match_mask & vp) + vp ^ vp) | match_mask | vn) & band_mask
            d0_counts += d0 >> radius & lsb_mask
            hp = vn | (d0 | vp) ^ band_mask
            hn = d0 & vp
            d0_shifted = d0 >> 1 & band_mask
            vp = hn | (d0_shifted | hp) ^ band_mask
            vn = d0_shifted & hp
        counters = np.frombuffer(
            d0_counts.to_bytes(bit_positions.size // 8, "little"), np.uint8
        )
        edits += len(columns) - counters[:: width // 8]
        if (edits > max_edits).all():
            break
    return edits <= max_edits


def character_counts(texts: Sequence[str]) -> np.ndarray:
    """Return a binned character histogram for each text, with counts capped at 255."""
    lengths = np.array([len(text) for text in texts], np.int64)
    counts = np.zeros((len(texts), _N_BINS), np.uint8)
    for chunk in chunk_slices(lengths, _CHARS_PER_BATCH):
        bins = parent_indices(lengths[chunk]) * _N_BINS + (
            _code_points("".join(texts[chunk])) & _N_BINS - 1
        )
        bin_counts = np.bincount(bins, minlength=counts[chunk].size)
        counts[chunk] = np.minimum(bin_counts, 255).reshape(-1, _N_BINS)
    return counts


def edit_distance_lower_bound(
    counts: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the minimum edits needed to equalize each pair of ``character_counts`` rows."""
    edits = np.zeros(len(one), np.int64)
    for chunk in chunk_slices(np.full(len(one), _N_BINS), _CHARS_PER_BATCH):
        count_diff = counts[one[chunk]].astype(np.int16) - counts[other[chunk]]
        edits[chunk] = (
            np.abs(count_diff).sum(axis=1) + np.abs(count_diff.sum(axis=1))
        ) // 2
    return edits


def passes_qgram_filter(one: str, other: str, max_edits: int) -> bool:
    """Return whether at most ``max_edits`` disjoint q-grams of ``one`` lack a nearby match."""
    budget = max_edits
    for start in range(0, len(one), _QGRAM_CHARS):
        end = start + _QGRAM_CHARS
        budget -= (
            other.find(one[start:end], max(start - max_edits, 0), end + max_edits) < 0
        )
        if budget < 0:
            return False
    return True


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _common_prefix_length(short: str, long: str) -> int:
    low, high = 0, len(short)
    while low < high:
        middle = (low + high + 1) // 2
        if long.startswith(short[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low
