import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from searoom import Settings
from searoom.functions import planning
from searoom.operators import blocking, pairing, spikes
from searoom.operators.blocking import Extent
from searoom.sources.scratch import materialize
from searoom.sources.tables import create_local_df
from tests import brute_force
from tests.building import (
    T0,
    A,
    B,
    C,
    D,
    make_ping,
    create_pings_df,
    collect_sorted_rows,
    create_tracks_df,
)
from tests.measuring import measure_shuffle_rows


@pytest.mark.parametrize(
    ("lat", "lon", "lon_spread"), [(55.2, 14.2, 0.1), (0, 180, 0.05), (89.96, 0, 180)]
)
def test_nearby_ping_pairs_match_brute_force_at_any_location(
    spark, lat, lon, lon_spread
):
    rng = random.Random(1)
    pings = [
        (
            n,
            f"v{rng.randrange(6)}",
            rng.randrange(-500, 500),
            lat + rng.uniform(-0.04, 0.04),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for n in range(700)
    ]
    expected = sorted(
        (a[0], b[0])
        for a, b in combinations(sorted(pings, key=lambda ping: ping[1]), 2)
        if a[1] != b[1]
        and abs(a[2] - b[2]) <= 90
        and brute_force.distance_km(a[2:], b[2:]) <= 0.5
    )
    pings_df = create_local_df(
        spark, pings, "n int, mmsi string, t long, lat double, lon double"
    )
    assert (
        expected
        and collect_sorted_rows(
            blocking.find_nearby_ping_pairs(pings_df, 0.5, 90), "n_a", "n_b"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_sharding_crowded_blocks_loses_and_repeats_nothing(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)
    dense_rows = [(rng.choice("aaaaabcdzzz"), rng.randrange(25)) for _ in range(150)]
    single_vessel_rows = [("m", 55)] * 30
    sparse_rows = [("b", 80), ("c", 81)]
    points = [
        (n, *point)
        for n, point in enumerate(dense_rows + single_vessel_rows + sparse_rows)
    ]
    points_df = create_local_df(spark, points, "n int, mmsi string, x int")
    extent = Extent(col("x"), col("x") + 2, block_size=10)
    pairs_df = blocking.generate_candidate_pairs(points_df, [extent], rows_per_shard=7)
    assert collect_sorted_rows(
        pairs_df.filter("abs(x_a - x_b) <= 2"), "n_a", "n_b"
    ) == sorted(
        (a[0], b[0])
        for a in points
        for b in points
        if a[1] < b[1] and abs(a[2] - b[2]) <= 2
    )


def test_unmatched_rows_are_not_shuffled_when_shared_blocks_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", 30)
    vessel_a_rows = [("a", 10 * block) for block in range(400) for _ in range(20)]
    vessel_b_rows = [("b", 100 * n) for n in range(40)]
    points_df = create_local_df(
        spark, vessel_a_rows + vessel_b_rows, "mmsi string, x int"
    )
    extent = Extent(col("x"), col("x") + 2, block_size=10)
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            blocking.generate_candidate_pairs(points_df, [extent]), "x_a", "x_b"
        ),
    )
    assert actual == [(x, x) for _, x in vessel_b_rows for _ in range(20)]
    assert n_shuffled < len(vessel_a_rows) / 2


def test_sharding_after_prefiltering_emits_each_pair_once(spark, monkeypatch):
    test_sharding_crowded_blocks_loses_and_repeats_nothing(
        spark, monkeypatch, broadcast_rows=1
    )


def test_skewed_block_does_not_double_shuffle_of_other_blocks(spark):
    uniform_rows = [
        (vessel, 10 * block) for block in range(1, 200) for vessel in "aaabbb"
    ]
    points_df = create_local_df(
        spark, uniform_rows + [("a", 0), ("b", 0)] * 4, "mmsi string, x int"
    )
    extent = Extent(col("x"), col("x") + 2, block_size=10)
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            blocking.generate_candidate_pairs(points_df, [extent], rows_per_shard=7),
            "*",
        ),
    )
    assert actual == [
        ("a", x, "b", x) for x in range(0, 2000, 10) for _ in range(9 if x else 16)
    ]
    assert n_shuffled < 1.5 * len(uniform_rows)


def test_high_volume_vessel_is_not_compared_with_itself(session):
    # Comparing this vessel with itself would take 160 billion comparisons and hang the test.
    skewed_df = session.range(400_000).selectExpr(
        "if(id = 0, 'visitor', 'flood') mmsi",
        "id % 60 AS t",
        "55 + id / 1e9 AS lat",
        "14D AS lon",
    )
    assert blocking.find_nearby_ping_pairs(skewed_df, 0.5, 90).count() == 399_999


def test_time_and_distance_thresholds_are_inclusive(spark):
    pings = [
        make_ping(A, 0),
        make_ping(B, 90),
        make_ping(B, -91),
        make_ping(C, 1000),
        make_ping(D, 1001, 0, 0.4999),
    ]
    pairs_df = pairing.close_pairs(
        create_tracks_df(spark, [*pings, make_ping(D, 1002, 0, 0.5001)])
    )
    assert collect_sorted_rows(
        pairs_df, "mmsi_a", f"collision_t - {T0}", "round(dist_km, 3)"
    ) == [
        (A, 45, 0.0),
        (C, 1001, 0.5),
    ]


@pytest.mark.parametrize(
    ("settings", "found"),
    [
        (Settings(time_shift=False), []),
        (Settings(), [A]),
        (Settings(time_shift=False, cell_rule="shifted"), [C]),
        (Settings(cell_rule="any"), [A, C]),
        (Settings(cell_rule="any", block_sec=2), [C]),
    ],
)
def test_pairing_across_block_and_cell_boundaries(spark, settings, found):
    cross_block_pings = [make_ping(A, 179), make_ping(B, 181)]
    cross_cell_pings = [
        make_ping(C, 9000, east_km=1.5),
        make_ping(D, 9000, east_km=1.7),
    ]
    pairs_df = pairing.close_pairs(
        create_tracks_df(spark, cross_block_pings + cross_cell_pings), settings
    )
    assert collect_sorted_rows(pairs_df, "mmsi_a") == [(mmsi,) for mmsi in found]


@pytest.mark.parametrize(
    ("exclude", "found"), [(True, (1000, True)), (False, (0, False))]
)
def test_passenger_filter_applies_per_ping(spark, exclude, found):
    pings = [
        make_ping(A, 0, name="FERRY"),
        make_ping(B, 0),
        make_ping(A, 1000),
        make_ping(B, 1000, 0.3, name="CAESAR"),
    ]
    encounters_df = pairing.find_encounters(
        create_tracks_df(spark, pings), Settings(exclude_passenger=exclude)
    )
    assert collect_sorted_rows(encounters_df, f"collision_t - {T0}", "is_tug_like") == [
        found
    ]


def test_same_second_deduplication_precedes_passenger_filter(spark):
    same_second_pings = [make_ping(A, 0, 0.1, name="FERRY"), make_ping(A, 0, 0.2)]
    tracks_df = spikes.denoise(
        create_pings_df(
            spark, [*same_second_pings, make_ping(A, 5, 0.3), make_ping(B, 0)]
        )
    )
    encounters_df = pairing.aggregate_vessel_pairs(pairing.find_near_pairs(tracks_df))
    assert collect_sorted_rows(encounters_df, "round(dist_km, 3)", "n_pairs") == [
        (0.3, 2)
    ]


def test_distributed_ranking_matches_top_k(spark):
    encounters_df = spark.range(300).selectExpr(
        "0 AS area",
        "string(219000000 + id * 1234567 % 500000000) AS mmsi_a",
        "'799000000' AS mmsi_b",
        "greatest(id % 7 - 2, 0) / 20000 AS dist_km",
        "id % 3 AS time_diff_sec",
    )
    top_k_df, ranked_df = (
        pairing.get_closest_encounters(encounters_df, 200, scope)
        for scope in ([], ["area"])
    )
    assert collect_sorted_rows(
        ranked_df, "closeness_rank", "mmsi_a"
    ) == collect_sorted_rows(top_k_df, "closeness_rank", "mmsi_a")


def test_small_cell_is_not_split_into_blocks_that_replicate_pings(spark):
    rng = random.Random(4)
    positions = [
        (t, rng.uniform(-1.4, 1.4), rng.uniform(-2.5, 2.5))
        for t in range(0, 60_000, 100)
    ]
    tracks_df = create_tracks_df(
        spark,
        (make_ping(vessel, *position) for position in positions for vessel in (A, B)),
    )
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            pairing.find_near_pairs(tracks_df), f"t_a - {T0}", f"t_b - {T0}"
        ),
    )
    assert actual == [(t, t) for t, *_ in positions]
    assert n_shuffled < 1.5 * 2 * len(positions)


def test_pairs_with_duplicate_timestamps_are_not_shuffled_individually(spark):
    same_second_pings = [
        make_ping(A, t, east_km) for t in range(60) for east_km in (0.1 + t / 1000, 0.3)
    ]
    tracks_df = spikes.denoise(
        create_pings_df(spark, same_second_pings + [make_ping(B, t) for t in range(60)])
    )
    tracks_df = materialize(tracks_df, "tracks")
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            pairing.find_encounters(tracks_df), "t_a", "t_b", "round(dist_km, 3)"
        ),
    )
    assert actual == [(T0, T0, 0.1)]
    assert n_shuffled < 2 * tracks_df.count()


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_encounters_match_full_pair_aggregation(spark, monkeypatch, broadcast_rows):
    rng = random.Random(5)
    mixed_pings = [
        make_ping(
            f"2190001{n % 9}0",
            rng.randrange(3),
            rng.random(),
            name=rng.choice(["FERRY", "X"]),
        )
        for n in range(45)
    ]
    ferry_conflict_pings = [
        make_ping(A, 900, 0.1, name="FERRY"),
        make_ping(A, 900, 0.2),
        make_ping(B, 900),
        make_ping(C, 811),
    ]
    pings_df = create_pings_df(
        spark, [*mixed_pings, *ferry_conflict_pings, make_ping(A, 905, 0.3)]
    )
    tracks_df = materialize(spikes.denoise(pings_df), "tracks")
    expected = collect_sorted_rows(
        pairing.filter_eligible_encounters(
            pairing.aggregate_vessel_pairs(pairing.find_near_pairs(tracks_df))
        ),
        "*",
    )
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", broadcast_rows)
    result_df = pairing.find_encounters(tracks_df)
    assert collect_sorted_rows(result_df, "*") == expected
    assert collect_sorted_rows(
        result_df.filter(col("mmsi_a") == A), "mmsi_b", "round(dist_km, 3)"
    ) == [(B, 0.3)]
