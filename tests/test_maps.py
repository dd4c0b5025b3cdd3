import random

from searoom.operators import maps, spikes
from searoom.sources.scratch import materialize
from searoom.sources.tables import create_local_df
from tests.building import (
    LAT,
    LON,
    T0,
    A,
    B,
    make_ping,
    create_pings_df,
    collect_sorted_rows,
    create_tracks_df,
)
from tests.measuring import measure_shuffle_rows, without_automatic_broadcasts


def test_map_tracks_are_numbered_through_crowded_seconds_and_repeats(spark):
    rng = random.Random(5)
    burst_pings = [
        make_ping(A, rng.randrange(-4, 5), rng.randrange(9) / 100) for _ in range(200)
    ]
    pings = {
        A: [make_ping(A, -300), *burst_pings],
        B: [make_ping(B, t) for t in (-60, 0, 0, 60)],
    }
    schema = "id int, mmsi_a string, mmsi_b string, collision_t long, name_a string, name_b string"
    encounters_df = create_local_df(spark, [(1, A, B, T0, None, None)], schema)
    tracks_df = spikes.denoise(create_pings_df(spark, pings[A] + pings[B]))
    map_tracks_df = maps.build_map_tracks(encounters_df, tracks_df, ids=["id"])
    assert collect_sorted_rows(
        map_tracks_df, "mmsi", "seq", "dt_sec", "lon", "is_start", "is_end"
    ) == [
        (vessel, seq, ping[1] - T0, ping[3], seq == 1, seq == len(track))
        for vessel, track in pings.items()
        for seq, ping in enumerate(sorted(track), start=1)
    ]


def test_skew_handling_preserves_track_numbering(spark, monkeypatch):
    monkeypatch.setattr(maps, "MAX_EXTRA_PINGS", 10)
    test_map_tracks_are_numbered_through_crowded_seconds_and_repeats(spark)


def test_pings_are_not_shuffled_per_encounter(spark):
    spark = without_automatic_broadcasts(spark)
    rng = random.Random(6)
    offsets_by_mmsi = {str(n): 20 * n - 300 for n in range(30)}
    pings = [make_ping(A, t, rng.random(), rng.random()) for t in range(-1000, 1000, 4)]
    tracks_df = create_tracks_df(
        spark, pings + [make_ping(mmsi, t) for mmsi, t in offsets_by_mmsi.items()]
    )
    encounter_rows = [
        (A, mmsi, T0 + t, LAT, LON, None, None) for mmsi, t in offsets_by_mmsi.items()
    ]
    schema = """mmsi_a string, mmsi_b string, collision_t long, collision_lat double,
        collision_lon double, name_a string, name_b string"""
    encounters_df = create_local_df(spark, encounter_rows, schema)
    key_columns = ["mmsi_a", "mmsi_b"]
    map_tracks_df, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: materialize(
            maps.build_map_tracks(encounters_df, tracks_df, ids=key_columns), "drawn"
        ),
    )
    assert n_shuffled < 2 * len(pings)
    assert collect_sorted_rows(
        map_tracks_df.filter("side = 'a'"), "mmsi_b", "seq", "dt_sec"
    ) == sorted(
        (mmsi, n + 1, 4 * n - 600) for mmsi in offsets_by_mmsi for n in range(301)
    )
    frames_df = maps.build_map_frames(encounters_df, tracks_df, drawn=map_tracks_df)
    assert collect_sorted_rows(frames_df, "*") == collect_sorted_rows(
        maps.build_map_frames(encounters_df, tracks_df), "*"
    )


def test_pings_outside_map_windows_are_not_shuffled(spark):
    spark = without_automatic_broadcasts(spark)
    tracks_df = create_tracks_df(
        spark, [make_ping(A, t) for t in range(0, 60_000, 30)] + [make_ping(B, 600)]
    )
    schema = (
        "mmsi_a string, mmsi_b string, collision_t long, name_a string, name_b string"
    )
    encounters_df = create_local_df(spark, [(A, B, T0 + 1200, None, None)], schema)
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            maps.build_map_tracks(encounters_df, tracks_df), "mmsi", "dt_sec"
        ),
    )
    assert actual == [*((A, dt) for dt in range(-600, 601, 30)), (B, -600)]
    assert n_shuffled < 200
