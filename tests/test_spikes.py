import random
from unittest.mock import Mock

import pytest

from searoom.operators import sequences, spikes
from searoom.queries.inputs import Inputs
from searoom.sources import scratch
from tests.building import (
    T0,
    A,
    B,
    make_ping,
    create_pings_df,
    make_report,
    collect_sorted_rows,
    write_reports,
)
from tests.measuring import measure_shuffle_rows


@pytest.mark.parametrize("max_slice_rows", [50, 1000])
def test_denoise_returns_same_tracks_for_stored_pings(
    spark, monkeypatch, max_slice_rows
):
    rng = random.Random(3)
    dense_pings = [
        make_ping(A, 3590 + rng.randrange(20), name=rng.choice(["X", None]))
        for _ in range(300)
    ]
    noisy_pings = [
        make_ping(mmsi, 450 * n, rng.choice([0, 0, 0, 90]))
        for mmsi in (A, B)
        for n in range(60)
    ]
    signed_zero_pings = [
        ("0", T0, zero, 14.0, float("nan"), None, None) for zero in (-0.0, 0.0, -0.0)
    ]
    pings = create_pings_df(
        spark, dense_pings + noisy_pings + noisy_pings[::7] + signed_zero_pings
    )
    expected = collect_sorted_rows(spikes.denoise(pings), "string(struct(*))")
    monkeypatch.setattr(sequences, "MAX_SLICE_ROWS", max_slice_rows)
    assert (
        collect_sorted_rows(spikes.denoise(pings, stored=True), "string(struct(*))")
        == expected
    )


def test_building_tracks_shuffles_each_ping_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_SLICE_ROWS", 500)
    underway_reports = [make_report(A, t, t / 200) for t in range(0, 10_000, 10)]
    write_reports(
        tmp_path / "ais_reports.parquet", underway_reports + [make_report(B, 0)] * 2000
    )
    tracks, n_shuffled = measure_shuffle_rows(
        spark, lambda: Inputs(spark, tmp_path).tracks
    )
    assert collect_sorted_rows(tracks, "mmsi", "copies") == [(A, 1)] * 1000 + [
        (B, 2000)
    ]
    assert n_shuffled < 1.2 * len(underway_reports)


def test_building_tracks_writes_no_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_SLICE_ROWS", 50)
    monkeypatch.setattr(
        scratch, "_write_table", write_spy := Mock(wraps=scratch._write_table)
    )
    underway_reports = [
        make_report(A, t, 20 if t == 40 else t / 200) for t in range(0, 100, 10)
    ]
    write_reports(
        tmp_path / "ais_reports.parquet",
        underway_reports + [make_report(A, 5, sog="0")] * 60,
    )
    tracks = Inputs(spark, tmp_path).tracks
    assert collect_sorted_rows(tracks, f"t - {T0}") == [
        (t,) for t in range(0, 100, 10) if t != 40
    ]
    assert write_spy.call_count == 1
