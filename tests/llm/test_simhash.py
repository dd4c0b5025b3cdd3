import random
from itertools import combinations, product

import numpy as np
import pytest

from searoom.llm.pigeonhole import (
    PigeonholeIndex,
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from searoom.llm.simhash import drop_near_duplicates, group_near_duplicates
from searoom.sources.tables import create_local_df
from tests.brute_force import connected_components
from tests.building import collect_sorted_rows
from tests.llm.brute_force import simhash
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def create_fingerprints_df(spark, fingerprints):
    return create_local_df(
        spark, [(to_signed_int64(v),) for v in fingerprints], "fingerprint long"
    ).coalesce(2)


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def test_threshold_allocation_minimises_cost_for_required_sum():
    costs = list(np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query_idx, actual in enumerate(allocate_thresholds(costs)):
        total_costs = [
            sum(c[query_idx, t] for c, t in zip(costs, allocation) if t >= 0)
            for allocation in valid_allocations
        ]
        assert tuple(actual) == valid_allocations[np.argmin(total_costs)]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(0, 2, (2_000, 64))
    bits[:, [5, 30, 63]] = bits[:, [17]]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert any({5, 17, 30, 63} <= set(group) for group in groups)


def test_low_cardinality_bit_partition_is_not_probed(spark):
    rng = random.Random(2)
    fingerprints = [
        rng.getrandbits(41) << 22 | rng.choice([0, 2**22 - 1]) for _ in range(20_000)
    ]
    index = PigeonholeIndex.fit(
        create_fingerprints_df(spark, fingerprints), max_distance=3
    )
    assert sorted(index.partitions[0].bits) == list(range(22))
    assert index.thresholds(np.array(fingerprints[:3])).tolist() == [[-1, 1, 1]] * 3


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(4, 1_000), (4, 7), (1, 1_000)]
)
def test_spanning_edges_preserve_connected_components(spark, max_distance, block_rows):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        parent, flipped_bits = rng.choice(fingerprints), rng.sample(
            range(64), rng.randint(1, 6)
        )
        fingerprints.append(parent ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(
        {*fingerprints, *(1 << a | 1 << b for a, b in combinations(range(0, 64, 3), 2))}
    )
    edges = find_spanning_edges(
        create_fingerprints_df(spark, fingerprints), max_distance, block_rows
    ).collect()
    pairs = close_pairs(fingerprints, max_distance)
    assert connected_components(
        (a % 2**64, b % 2**64) for a, b in edges
    ) == connected_components(pairs)


def test_deduplicates_exact_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 400) for _ in range(3)] + [
        "few WORDS",
        "Few\twords",
        generate_text(rng, 30_000),
    ]
    for _ in range(40):
        words = rng.choice(texts[:3] + texts[6:]).split()
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    docs = [*enumerate(texts + texts[:1] * 30), *EDGE_CASE_ROWS, (None, texts[1])]
    fingerprints = [simhash(text) for _, text in docs]
    groups = connected_components(close_pairs(2 * list(set(fingerprints)), 4))
    rows_with_id = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
        if doc_id is not None
    ]
    canonical_ids = {
        member: min(
            (doc_id for doc_id, fingerprint in rows_with_id if fingerprint in group),
            default=None,
        )
        for group in groups
        for member in group
    }
    assert max(map(len, groups)) > 3

    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    assert collect_sorted_rows(group_near_duplicates(docs_df), "*") == sort_rows(
        (doc_id, to_signed_int64(fingerprint), canonical_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (canonical_ids[min(group)],) for group in groups
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
