"""Test the iterative operators with lowered size limits to exercise the distributed code paths."""

import logging
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.functions.clock import DAY
from searoom.operators import graphs, kernels, stabilise
from searoom.operators.simplify import simplify
from searoom.operators.untangle import summarise_session_slices, separate_tracks
from searoom.sources.tables import create_local_df
from tests import brute_force
from tests.building import (
    T0,
    A,
    B,
    C,
    make_ping,
    create_pings_df,
    offset_to_lat_lon,
    collect_sorted_rows,
    create_tracks_df,
)
from tests.measuring import measure_shuffle_rows

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(st.lists(st.sampled_from([0, 0.7, 1.4, 20, 40]), min_size=1, max_size=25))
def test_spike_removal_kernel_matches_brute_force(east_km):
    fixes = [(10 * n, *offset_to_lat_lon(east)) for n, east in enumerate(east_km)]
    spikes = kernels.peel_spikes([(*fix, True) for fix in fixes], 1, 1.0, 60.0)
    assert sorted(
        (row[0], *row[3:]) for row in spikes
    ) == brute_force.spikes_until_stable(fixes)


@deterministic_settings
@given(st.integers(1, 80), st.integers(0, 1000))
def test_douglas_peucker_kernel_matches_brute_force(n_fixes, seed):
    random_walk = (
        np.random.default_rng(seed).normal(0, 0.04, (n_fixes, 2)).cumsum(axis=0)
    )
    fixes = [
        (n * n, *offset_to_lat_lon(*offset)) for n, offset in enumerate(random_walk)
    ]
    keep_mask = kernels.douglas_peucker(*map(np.array, zip(*fixes)), 0.05)
    assert [fixes[n] for n in np.flatnonzero(keep_mask)] == brute_force.douglas_peucker(
        fixes, 0.05
    )


def test_spike_candidate_runs_over_max_run_use_distributed_passes(spark):
    tracks = {
        A: [20, 40, 60, 80, 0, 0],
        B: [0, 0, 20, 40, 60, 0, 0],
        C: [0, 0, 20, 40, 20, 0, 0],
    }
    pings = [
        make_ping(v, 10 * n, east)
        for v, track in tracks.items()
        for n, east in enumerate(track)
    ]
    spikes_df = stabilise.find_spikes_iteratively(
        create_pings_df(spark, pings), max_run=2
    )
    assert collect_sorted_rows(spikes_df, "mmsi", "t", "pass_no", "spike_kind") == [
        (vessel, *spike)
        for vessel in tracks
        for spike in brute_force.spikes_until_stable(
            [p[1:4] for p in pings if p[0] == vessel]
        )
    ]


def test_partitioned_track_separation_matches_single_pass(spark):
    rng = random.Random(3)
    random_fixes = [
        (rng.randrange(3000), *offset_to_lat_lon(rng.uniform(0, 25)))
        for _ in range(200)
    ]
    # Two tracks either side of longitude 0 (the eastern one starts first), then an equidistant fix.
    parallel_fixes = [
        (t, 0.0, lon) for t in range(0, 2400, 100) for lon in (0.03, -0.03)
    ]
    fixes = {A: random_fixes, B: [(-50, 0.0, 0.03), *parallel_fixes, (2450, 0.0, 0.0)]}
    pings = [(vessel, *fix) for vessel in fixes for fix in fixes[vessel]]
    pings_df = create_local_df(
        spark, pings, "mmsi string, t long, lat double, lon double"
    )
    assert collect_sorted_rows(
        separate_tracks(pings_df, fixes_per_task=20),
        "mmsi",
        "track_no",
        "end_t",
        "n_fixes",
    ) == [
        (vessel, track_no, track[-1][0], len(track))
        for vessel in fixes
        for track_no, track in enumerate(
            brute_force.split_into_tracks(fixes[vessel]), start=1
        )
    ]


def test_month_of_two_vessels_sharing_an_mmsi_converges_in_few_passes(spark, caplog):
    pings = [make_ping(A, t, 1.9 * (t // 120 % 2)) for t in range(0, 30 * DAY, 120)] + [
        make_ping(A, 0, 1.9)
    ]
    expected = [
        (len(track),)
        for track in brute_force.split_into_tracks([p[1:4] for p in pings])
    ]
    for fixes_per_task, n_passes in ((1_000_000, 0), (12_000, 2)):
        with caplog.at_level(logging.INFO, "searoom"):
            tracks_df = separate_tracks(
                create_pings_df(spark, pings), fixes_per_task=fixes_per_task
            )
        assert (
            collect_sorted_rows(tracks_df, "n_fixes") == sorted(expected)
            and len(expected) == 2
        )
        assert f"the seams of long spells took {n_passes} sweeps" in caplog.messages


def test_single_track_session_is_summarised_without_separation(spark):
    fixes_df = create_pings_df(
        spark, (make_ping(A, t, t / 200) for t in (0, 600, 1200, 1801, 1802))
    )
    slices_df = summarise_session_slices(
        fixes_df.select("mmsi", "t", "lat", "lon"), fixes_per_task=1
    )
    assert collect_sorted_rows(slices_df, "n_fixes", "is_tangled") == [
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize("points_per_task", [60, 10_000, 500_000])
def test_simplification_is_independent_of_task_size(spark, points_per_task):
    random_walk = np.random.default_rng(0).normal(0, 0.03, (150, 2)).cumsum(axis=0)
    winding_pings = [
        make_ping(B, 30 * n, *offset) for n, offset in enumerate(random_walk)
    ]
    straight_pings = [make_ping(A, 60 * n, n / 200) for n in range(10_001)]
    simplified_df = simplify(
        create_tracks_df(spark, straight_pings + winding_pings),
        points_per_task=points_per_task,
    )
    assert collect_sorted_rows(simplified_df, "mmsi", "t") == [
        (A, T0),
        (A, T0 + 600_000),
        *(
            (B, fix[0])
            for fix in brute_force.douglas_peucker(
                [p[1:4] for p in winding_pings], 0.05
            )
        ),
    ]


def test_splitting_long_voyage_does_not_reshuffle_other_points(spark):
    short_voyage_pings = [
        make_ping(str(vessel), 30 * n, n / 10)
        for vessel in range(30)
        for n in range(60)
    ]
    curved_pings = [make_ping(A, 30 * n, n / 10, (n / 100) ** 2) for n in range(200)]
    tracks_df = create_tracks_df(spark, short_voyage_pings + curved_pings)
    simplified_rows, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(simplify(tracks_df, points_per_task=60), "mmsi"),
    )
    assert len(simplified_rows) == 2 * 30 + len(
        brute_force.douglas_peucker([p[1:4] for p in curved_pings], 0.05)
    )
    assert n_shuffled < 3 * len(short_voyage_pings)


def test_connected_components_of_graphs_larger_than_an_arrow_batch(spark):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    rng = random.Random(4)
    edges = {
        0: [(n, n + 1) for n in range(60)],
        1: [(0, n) for n in range(30)],
        2: [(rng.randrange(80), rng.randrange(80)) for _ in range(45)],
    }
    edge_rows = [(graph, *edge) for graph in edges for edge in edges[graph]]
    edges_df = create_local_df(
        small_batch_session, edge_rows, "graph long, src long, dst long"
    )
    components = (
        graphs.connected_components(edges_df)
        .toPandas()
        .groupby(["graph", "component"])
        .node
    )
    assert {(graph, frozenset(nodes)) for (graph, _), nodes in components} == {
        (graph, nodes)
        for graph in edges
        for nodes in brute_force.connected_components(edges[graph])
    }


def test_page_rank_with_a_sharded_hub(spark):
    edges = [
        *((0, n) for n in range(1, 40)),
        *((n, n + 1) for n in range(39, 50)),
        (70, 71),
    ]
    ranks_df = graphs.page_rank(
        create_local_df(spark, edges, "src int, dst int"), links_per_shard=5
    )
    expected = brute_force.page_rank(edges)
    assert dict(collect_sorted_rows(ranks_df, "node", "rank")) == pytest.approx(
        expected, rel=0.01
    )
