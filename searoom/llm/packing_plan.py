"""Bin packing over a length histogram using the configuration linear program (LP).

A *pattern* is a combination of piece lengths that fits in one sequence. The LP chooses how often to
use each pattern to cover all pieces with the fewest sequences. Its dual assigns each length a price
such that no pattern's total price exceeds 1. The solver uses column generation: multiplicative
weight updates estimate usages and dual prices for the current patterns, and a knapsack over those
prices generates better ones. The final usages are rounded to integers. Time and memory depend only
on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from searoom.llm.arrays import parent_indices

# (length, piece count) pairs, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

PRICING_PASSES = 5
WEIGHT_STEPS = 150
MAX_ROUNDING_PASSES = 3

_PRICE_STEP = 1.5e-4
_LOOKAHEAD_STEPS = 30
_TRIAL_SHARE = 0.05
_NEAR_TIE_RATIO = 0.9


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return sequence counts per pattern that exactly cover a histogram of piece lengths.

    The LP is re-solved for the pieces remaining after each rounding pass. Any final remainder is
    packed with best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    remaining = +Counter(histogram)
    plan: Counter[Pattern] = Counter()
    for _ in range(MAX_ROUNDING_PASSES):
        if not (
            rounded := _round_usages(solve_relaxation(remaining, capacity), remaining)
        ):
            break
        plan.update(rounded)
        remaining = +remaining
    return _best_fit_decreasing(plan, remaining, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Approximately solve the LP relaxation and return the fractional usage of each pattern.

    Each step adjusts a length's price in proportion to log(demand / coverage), and scales a
    pattern's usage exponentially in its surplus (total price minus 1). Extrapolating the prices
    several steps ahead and averaging the later iterates prevents oscillation.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    prices = np.full(capacity + 1, -np.inf)
    prices[lengths] = lengths / capacity
    rng = np.random.default_rng(0)
    usages: dict[Pattern, float] = {}
    for _ in range(PRICING_PASSES):
        for pattern in find_best_patterns(prices, rng):
            if pattern not in usages:
                usages[pattern] = _TRIAL_SHARE * min(
                    histogram[size] / n for size, n in pattern
                )
        pattern_idx = parent_indices(np.array([len(pattern) for pattern in usages]))
        length, copies = np.array([entry for pattern in usages for entry in pattern]).T
        length_idx = np.searchsorted(lengths, length)
        copies = copies.astype(float)
        learning_rate = 1 / (
            _LOOKAHEAD_STEPS * _PRICE_STEP * np.bincount(pattern_idx, copies)
        )
        usage = np.array(list(usages.values()))
        mean_usage = np.zeros(len(usage))
        for step in range(WEIGHT_STEPS):
            log_shortfall = np.log(
                demand / np.bincount(length_idx, usage[pattern_idx] * copies)
            )
            prices[lengths] += _PRICE_STEP * log_shortfall
            lookahead_prices = (
                prices[lengths] + _LOOKAHEAD_STEPS * _PRICE_STEP * log_shortfall
            )
            surplus = (
                np.bincount(pattern_idx, lookahead_prices[length_idx] * copies) - 1
            )
            usage = np.maximum(usage * np.exp(learning_rate * surplus), 1e-9)
            mean_usage += (usage - mean_usage) / max(step - WEIGHT_STEPS // 2, 1)
        shares = np.bincount(
            pattern_idx, mean_usage[pattern_idx] * copies / demand[length_idx]
        )
        usages = {
            p: u
            for p, u, share in zip(usages, mean_usage.tolist(), shares)
            if share > 1e-3
        }
    return usages


def find_best_patterns(prices: np.ndarray, rng: np.random.Generator) -> list[Pattern]:
    """Find each length's highest-value patterns with up to 1, 2, 3, 4 or unlimited extra pieces.

    Uses a knapsack recurrence over the remaining capacity: the best solution with a + b pieces is
    the best split of that capacity between solutions with a and b pieces. Near ties are broken
    randomly so that the patterns do not all compete for the same few lengths.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(np.isfinite(prices)).tolist()
    capacities = np.arange(capacity + 1)
    values = np.maximum.accumulate(np.maximum(prices, 0))
    best_lengths = np.maximum.accumulate(np.where(prices == values, capacities, 0))
    single_pieces = [(length,) if length else () for length in best_lengths.tolist()]
    solutions = {1: (values.astype(np.float32), single_pieces)}
    jitter = rng.random((capacity + 1, capacity + 1), np.float32) * (
        _NEAR_TIE_RATIO / capacity
    )
    while (max_pieces := max(solutions)) < capacity // lengths[0] - 1:
        n_extra = 1 if max_pieces < 4 else max_pieces
        (values, pieces), (other_values, other_pieces) = (
            solutions[max_pieces],
            solutions[n_extra],
        )
        padded = np.pad(other_values[::-1], (0, capacity), constant_values=-np.inf)
        split_values = sliding_window_view(padded, capacity + 1)[::-1] + values
        best_splits = (split_values + jitter).argmax(axis=1)
        combined = [
            pieces[i] + other_pieces[size - i]
            for size, i in enumerate(best_splits.tolist())
        ]
        solutions[max_pieces + n_extra] = (
            split_values[capacities, best_splits],
            combined,
        )
    selected = (solutions[n][1] for n in solutions if n <= 4 or n == max(solutions))
    candidates = (
        (length, *pieces[capacity - length])
        for pieces in selected
        for length in lengths
    )
    return sorted({_to_pattern(Counter(pieces)) for pieces in candidates})


def _to_pattern(piece_counts: Mapping[int, int]) -> Pattern:
    return tuple(sorted(piece_counts.items(), reverse=True))


def _round_usages(
    usages: dict[Pattern, float], remaining: Counter[int]
) -> Counter[Pattern]:
    """Round usages down, then up where possible, subtracting packed pieces from ``remaining``."""
    rounded: Counter[Pattern] = Counter()
    floors = [(pattern, int(usage)) for pattern, usage in usages.items()]
    by_fraction = sorted(usages, key=lambda pattern: usages[pattern] % 1, reverse=True)
    increments = [(pattern, 1) for pattern in by_fraction if usages[pattern] % 1 >= 0.5]
    for pattern, requested in floors + increments:
        if n := min(
            requested, *(remaining[length] // copies for length, copies in pattern)
        ):
            rounded[pattern] += n
            remaining.subtract({length: n * copies for length, copies in pattern})
    return rounded


def _best_fit_decreasing(
    plan: Counter[Pattern], remaining: Counter[int], capacity: int
) -> Counter[Pattern]:
    """Pack the remaining pieces with best-fit decreasing, updating identical sequences in bulk."""
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: Pattern, n: int) -> None:
        free_space = capacity - sum(length * copies for length, copies in pattern)
        if n:
            insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, n))

    for pattern, n in [*plan.items(), ((), remaining.total())]:
        add_bins(pattern, n)
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, n = bins_by_free_space[free_space].pop()
            copies = min(free_space // length, n_remaining)
            n_filled = min(n, n_remaining // copies)
            add_bins(
                _to_pattern(Counter(dict(pattern)) + Counter({length: copies})),
                n_filled,
            )
            add_bins(pattern, n - n_filled)
            n_remaining -= n_filled * copies
    packed: Counter[Pattern] = Counter()
    for free_space in set(free_spaces) - {capacity}:
        for pattern, n in bins_by_free_space[free_space]:
            packed[pattern] += n
    return packed
