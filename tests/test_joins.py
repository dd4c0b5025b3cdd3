import pytest

from searoom.functions import planning
from searoom.operators.joins import join_time_range
from searoom.operators.windows import compute_window_sums
from searoom.sources.tables import create_local_df
from tests.building import T0, A, B, make_ping, collect_sorted_rows, create_tracks_df
from tests.measuring import measure_shuffle_rows, without_automatic_broadcasts


@pytest.mark.parametrize("broadcast_rows", [4, 1000])
def test_rows_far_from_all_events_are_not_shuffled(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", broadcast_rows)
    spark = without_automatic_broadcasts(spark)
    valid_events = [(0, -5), (1, 700), (1, 700)]
    events_df = create_local_df(
        spark, [*valid_events, (None, 9), (1, None)], "k long, event_t long"
    )
    time_series_df = spark.range(-2000, 2000).selectExpr("pmod(id, 2) AS k", "id AS t")
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            join_time_range(events_df, time_series_df, ["k"], "event_t", 10, 30),
            "k",
            "t",
        ),
    )
    assert actual == sorted(
        (k, t)
        for k, event_t in valid_events
        for t in range(event_t - 10, event_t + 31)
        if t % 2 == k
    )
    assert n_shuffled < 400


def test_mismatched_join_key_types_do_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", 1)
    events_df = create_local_df(spark, [(1, 50)], "k int, event_t long")
    time_series_df = spark.range(100).selectExpr("1L AS k", "id AS t")
    assert (
        join_time_range(events_df, time_series_df, ["k"], "event_t", 5, 5).count() == 11
    )


def test_window_sums_limit_encounter_replication_in_shuffle(spark):
    spark = without_automatic_broadcasts(spark)
    times = range(0, 7200, 24)
    encounter_rows = [(A, B, T0 + t) for t in times]
    encounters_df = create_local_df(
        spark, encounter_rows, "mmsi_a string, mmsi_b string, collision_t long"
    )
    tracks_df = create_tracks_df(spark, [make_ping(A, 3600)])
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            compute_window_sums(encounters_df, tracks_df), "dt_sec"
        ),
    )
    assert actual == [(dt,) for dt in range(-600, 601, 24)]
    assert n_shuffled < 3 * len(times)
