"""Test relative motion on synthetic straight tracks whose results can be verified by hand."""

import pytest

from searoom.operators import kinematics, pairing
from searoom.operators.tracks import resample
from tests.building import (
    LAT,
    LON,
    T0,
    A,
    B,
    C,
    make_ping,
    collect_sorted_rows,
    create_tracks_df,
)


@pytest.fixture
def crossing_tracks(spark):
    """Return two 5 m/s tracks crossing the origin: A eastbound at 0 s, B northbound at 40 s."""
    eastbound_pings = [make_ping(A, t, t / 200, 0) for t in range(-250, 251, 100)]
    northbound_pings = [
        make_ping(B, t, 0, (t - 40) / 200) for t in range(-230, 271, 100)
    ]
    return create_tracks_df(spark, eastbound_pings + northbound_pings)


def test_closest_approach_is_interpolated_between_reports(crossing_tracks):
    encounters_df = kinematics.with_closest_approach(
        pairing.find_encounters(crossing_tracks), crossing_tracks
    )
    (closest_approach,) = collect_sorted_rows(
        encounters_df, "n_seconds", f"closest_t - {T0}", "closest_km"
    )
    assert closest_approach == pytest.approx((481, 20, 0.1 * 2**0.5), rel=1e-4)


def test_crossing_point_and_lag(crossing_tracks):
    crossings_df = kinematics.find_crossings(crossing_tracks)
    (crossing,) = collect_sorted_rows(
        crossings_df, "lat", "lon", "fraction_a", "fraction_b", "lag_sec"
    )
    assert crossing == pytest.approx((LAT, LON, 0.5, 0.7, 40))


def test_collinear_tracks_have_no_crossings(spark):
    def make_collinear_ping(vessel, step):
        lat = round(55.1 + 0.000371 * step, 6)
        lon = round(14.3 + 0.000533 * step, 6)
        return vessel, T0 + 10 * step, lat, lon, 10.0, None, None

    steps = {A: range(0, 300, 3), B: range(1, 300, 7)}
    tracks_df = create_tracks_df(
        spark,
        (make_collinear_ping(vessel, n) for vessel in steps for n in steps[vessel]),
    )
    assert kinematics.find_crossings(tracks_df).isEmpty()


def test_close_approach_is_predicted_only_before_it_occurs(crossing_tracks):
    predictions_df = kinematics.predict_close_approaches(resample(crossing_tracks))
    assert collect_sorted_rows(
        predictions_df, f"minute_t - {T0}", "round(tcpa_sec)", "round(dcpa_km, 3)"
    ) == [
        (-120, 140, 0.141),
        (-60, 80, 0.141),
        (0, 20, 0.141),
    ]


def test_nearest_neighbour_ties_are_broken_by_lowest_mmsi(spark):
    resampled_df = resample(
        create_tracks_df(
            spark,
            [make_ping(A, 0, 1), make_ping(B, 0), make_ping(C, 0), make_ping(A, 6000)],
        )
    )
    neighbours_df = kinematics.find_nearest_neighbours(resampled_df)
    assert collect_sorted_rows(
        neighbours_df, "mmsi", "n_neighbors", "nearest_mmsi"
    ) == [
        (A, 0, None),
        (A, 2, B),
        (B, 2, C),
        (C, 2, B),
    ]
