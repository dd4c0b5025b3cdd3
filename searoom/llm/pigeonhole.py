"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into m partitions, with thresholds of at least -1 that sum to
``max_distance - m + 1``. Two fingerprints within ``max_distance`` must then be within the threshold
in at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any
partitioning with valid thresholds finds all neighbours; the statistics only affect performance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.llm.arrays import chunk_slices
from searoom.llm.groups import BLOCK_ROWS, Pairs, compare_in_tiles, with_tiles
from searoom.operators.kernels import label_components

N_BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 50

_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 19


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning the connected components of similar fingerprints.

    Fingerprints are similar if they differ in at most ``max_distance`` bits. ``fingerprints`` must
    have distinct ``fingerprint`` values and is scanned several times. Verified pairs are reduced
    locally to a spanning forest, so dense clusters produce few edges.
    """
    index = PigeonholeIndex.fit(fingerprints, max_distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from index.entries(batch["fingerprint"].to_numpy())

    def verify_candidates(table: pa.Table, pairs: Pairs) -> pa.RecordBatch:
        values = table["member"].to_numpy()
        rows = roots = np.arange(len(values))
        for probe, candidate in pairs:
            distances = np.bitwise_count(
                (values[probe] ^ values[candidate]).view(np.uint64)
            )
            is_new = (distances <= max_distance) & (roots[probe] != roots[candidate])
            roots = label_components(
                roots[probe[is_new]], roots[candidate[is_new]], len(rows)
            )[roots]
        non_root = roots != rows
        return pa.record_batch(
            {"src": values[non_root], "dst": values[roots[non_root]]}
        )

    schema = "key long, member long, indexed boolean, probing boolean"
    entries = with_tiles(
        fingerprints.select("fingerprint").mapInArrow(generate_entries, schema),
        block_rows,
    )
    return compare_in_tiles(entries, verify_candidates, "src long, dst long")


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a Hamming distance distribution per chunk and chunk value."""

    bits: np.ndarray
    shares_around: list[np.ndarray]

    def share_within(self, values: np.ndarray) -> np.ndarray:
        """Estimate the fraction of the data matched per fingerprint and threshold (from 0)."""
        chunks = zip(self.shares_around, _chunk_bits(self.bits), strict=True)
        total, *others = (
            shares[_project_bits(values, bits)] for shares, bits in chunks
        )
        for other in others:
            convolved = [
                (total[:, : d + 1] * other[:, d::-1]).sum(1)
                for d in range(total.shape[1])
            ]
            total = np.column_stack(convolved)
        return total.cumsum(axis=1)


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions fitted to a set of fingerprints. Size is independent of the row count."""

    partitions: list[BitPartition]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "PigeonholeIndex":
        """Choose partitions from bit co-occurrence counts, then build a histogram per chunk."""
        n = max(fingerprints.count(), 1)
        cooccurrence = (
            _aggregate_counts(fingerprints, _bit_pair_counts, (N_BITS, N_BITS)) / n
        )
        groups = group_correlated_bits(
            cooccurrence, _cheapest_partition_count(n, max_distance)
        )
        chunks = [chunk for bits in groups for chunk in _chunk_bits(bits)]
        n_bins = 1 << _HISTOGRAM_BITS

        def build_histograms(values: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(_project_bits(values, c), minlength=n_bins)
                    for c in chunks
                ]
            )

        shares = (
            _aggregate_counts(fingerprints, build_histograms, (len(chunks), n_bins)) / n
        )
        distributions = iter(
            [_distance_distribution(histogram, max_distance) for histogram in shares]
        )
        partitions = [
            BitPartition(bits, [next(distributions) for _ in _chunk_bits(bits)])
            for bits in groups
        ]
        return cls(partitions, n, max_distance)

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the thresholds per fingerprint and partition that minimise the estimated cost."""
        costs = []
        for partition in self.partitions:
            n_probes = [
                _hamming_ball_size(len(partition.bits), t)
                for t in range(self.max_distance + 1)
            ]
            n_candidates = self.n_fingerprints * partition.share_within(values)
            costs.append(n_candidates + PROBE_COST * np.array(n_probes, float))
        return allocate_thresholds(costs)

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and probe entries for every bit partition."""
        for partition_idx, thresholds in enumerate(self.thresholds(values).T):
            bits = self.partitions[partition_idx].bits
            keys = _project_bits(values, bits) | partition_idx << (N_BITS // 2)
            yield _build_index_entries(
                keys, values, indexed=True, probing=thresholds >= 0
            )
            for distance in range(1, thresholds.max(initial=0) + 1):
                bit_masks = [1 << bit for bit in range(len(bits))]
                flip_masks = np.array(
                    [sum(subset) for subset in combinations(bit_masks, distance)]
                )
                rows = np.flatnonzero(thresholds >= distance)
                for batch_slice in chunk_slices(
                    np.full(len(rows), len(flip_masks)), _PROBES_PER_BATCH
                ):
                    probe_keys = (keys[rows[batch_slice], None] ^ flip_masks).ravel()
                    members = np.repeat(values[rows[batch_slice]], len(flip_masks))
                    yield _build_index_entries(
                        probe_keys, members, indexed=False, probing=True
                    )


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds per query by dynamic programming over the partitions.

    ``costs[p][q, t]`` is the cost of threshold ``t`` in partition ``p`` for query ``q``, with ``t``
    from 0 to the search distance. A threshold of -1 skips the partition at no cost. Threshold ``t``
    uses ``t + 1`` units, and the units must sum to the search distance plus one.
    """
    n_queries, n_units = costs[0].shape
    min_cost = np.full((n_queries, n_units + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        cost_by_units = np.column_stack([np.zeros(n_queries), cost])
        options = [
            cost_by_units[:, : used + 1] + min_cost[:, used::-1]
            for used in range(n_units + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])
    remaining_units = np.full(n_queries, n_units)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(n_queries), remaining_units]
        remaining_units -= units
        thresholds.append(units - 1)
    return np.column_stack(thresholds[::-1])


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Build evenly sized partitions by greedily adding the most correlated unassigned bit.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Grouping correlated
    bits concentrates skew in a few partitions, to which a query can then assign low thresholds.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(N_BITS))
    groups = []
    for size in map(len, np.array_split(range(N_BITS), n_partitions)):
        group: list[int] = []
        while len(group) < size:
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(scores.argmax()))
        groups.append(np.array(group))
    return groups


def _cheapest_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose 2 or 3 partitions by cost. More would make keys too short for a large corpus."""

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        allocations = np.array_split(range(max_distance + 1), n_partitions)
        n_probes = sum(
            _hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min((2, 3), key=estimate_cost)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _chunk_bits(bits: np.ndarray) -> list[np.ndarray]:
    return [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]


def _project_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> bits & 1) << np.arange(len(bits))).sum(axis=1)


def _bit_pair_counts(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(N_BITS) & 1).astype(float)
    return bits.T @ bits


def _distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each value."""
    shares = np.zeros((len(histogram), max_distance + 1))
    shares[:, 0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        shares[:, 1:] += shares[np.arange(len(histogram)) ^ 1 << bit, :-1]
    return shares


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the fixed-shape count arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (count_fn(batch["fingerprint"].to_numpy()) for batch in batches)
        total = sum(batch_counts, np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "n": total[cells]})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_partition, "cell long, n double"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _build_index_entries(
    keys: np.ndarray, members: np.ndarray, indexed: bool, probing: np.ndarray | bool
) -> pa.RecordBatch:
    flags = {
        "indexed": np.full(len(keys), indexed),
        "probing": np.full(len(keys), probing),
    }
    return pa.record_batch({"key": keys, "member": members, **flags})
