"""Tests for the executor-side steps of the edit-distance join. All lines and edits are synthetic."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from searoom.llm import edit_distance, edit_join, segments
from searoom.llm.arrays import sizes_to_offsets
from searoom.llm.segments import LineMatchRule, select_segments
from tests.llm import brute_force
from tests.llm.test_line_dedup import apply_random_edits, deterministic_settings


def random_string(rng, length):
    return "".join(rng.choices("abcdefghijklmnopé😀", k=length))


def count_non_overlapping(starts, size):
    count, prev_end = 0, 0
    for start in sorted(starts):
        if start >= prev_end:
            count, prev_end = count + 1, start + size
    return count


@pytest.mark.parametrize("length", [4, 39, 40, 100, 700])
def test_large_batch_selects_enough_segments_without_bisection(monkeypatch, length):
    monkeypatch.delattr(segments, "_hold_apart")
    rng, rule = random.Random(length), LineMatchRule()
    *_, length_class = rule.length_classes(length)
    lengths = [rng.randint(length, length_class.longest) for _ in range(30)]
    lines = [random_string(rng, n) for n in lengths]
    line_no, _, starts = select_segments(lines, rule, length_class)
    for i, line in enumerate(lines):
        max_match_length = min(rule.longest_partner(len(line)), length_class.longest)
        assert count_non_overlapping(
            starts[line_no == i], length_class.segment_chars
        ) > rule.max_edits(max_match_length)
        assert starts[line_no == i].max() + length_class.segment_chars <= len(line)


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=40), st.integers(1, 5)), min_size=1
    ),
    st.integers(2, 6),
)
def test_sweep_finds_lowest_rank_threshold_with_enough_segments(lines, size):
    def find_threshold(ranks, min_segments):
        valid_ranks = ranks[: max(len(ranks) - size + 1, 0)]
        starts = {
            cutoff: [i for i, rank in enumerate(valid_ranks) if rank <= cutoff]
            for cutoff in valid_ranks
        }
        return min(
            (
                cutoff
                for cutoff in starts
                if count_non_overlapping(starts[cutoff], size) >= min_segments
            ),
            default=255,
        )

    ranks, min_segments = zip(*lines)
    flat_ranks = np.frombuffer(b"".join(ranks), np.uint8)
    offsets = sizes_to_offsets([*map(len, ranks)])
    thresholds = segments._rank_thresholds_by_sweep(
        flat_ranks, size, offsets, np.array(min_segments)
    )
    assert thresholds.tolist() == [find_threshold(*line) for line in lines]


@pytest.mark.parametrize("n_shards", [1, 127, 128])
@pytest.mark.parametrize("step", [1, 300, 70_001, (1 << 40) + 1])
def test_near_duplicates_share_a_hub_regardless_of_ids_and_shard_count(n_shards, step):
    rng, rule = random.Random(1), LineMatchRule()
    originals = [random_string(rng, n) for n in (30, 90, 400, 70_000)] + [
        random_string(rng, 40) * 5
    ]
    lines = [
        *originals,
        *(apply_random_edits(rng, line, len(line) // 20) for line in originals),
        "Alone here.",
    ]
    ids = [i * step for i in range(len(lines))]
    batch = pa.record_batch({"id": ids, "chars": [*map(len, lines)], "line": lines})
    length_classes = list(rule.length_classes(80_000))
    no_frequent_segments = SimpleNamespace(value=None)
    packed = edit_join._pack_segment_entries(
        rule, length_classes, no_frequent_segments, n_shards, [batch[:2], batch[2:]]
    )
    shuffled = pa.Table.from_batches(packed).sort_by("shard").to_batches(7)
    hubs = {
        row["id"]: row["hub"]
        for b in edit_join._emit_hub_assignments(rule, shuffled)
        for row in b.to_pylist()
    }
    assert hubs == dict(zip(ids, ids[: len(originals)] * 2))


def test_batched_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(edit_distance, "_MAX_POOLED_CHARS", 40)
    rng, searches, expected = random.Random(2), [], {}
    for i in range(300):
        line = "".join(rng.choices("ab 😀", k=rng.randint(0, 45)))
        candidates = [
            apply_random_edits(rng, line, rng.randint(3, 14))
            for _ in range(rng.choice([0, 1, 3, 30]))
        ]
        limits = [rng.randint(0, 2) for _ in candidates]
        searches.append((line, candidates, limits))
        is_match = [
            brute_force.edit_distance(line, candidate) <= k
            for candidate, k in zip(candidates, limits)
        ]
        expected |= {i: is_match.index(True)} if any(is_match) else {}
    assert edit_distance.batch_first_within_edits(searches) == expected
    assert len(expected) > 50 and max(expected.values()) > 16


def test_batched_search_rejects_near_misses_without_per_pair_distance_calls(
    monkeypatch,
):
    monkeypatch.delattr(edit_distance, "within_edits")
    rng = random.Random(3)
    lines = [random_string(rng, rng.randint(260, 500)) for _ in range(40)]
    searches = [
        (line, [line[:99] + "#" * 14 + line[99:], f"#{line}"], [13, 13])
        for line in lines
    ]
    assert edit_distance.batch_first_within_edits(searches) == dict.fromkeys(
        range(len(lines)), 1
    )
