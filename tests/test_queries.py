"""Check each query against a SQL or brute-force reference, on sample and edge-case data."""

import json
from collections import Counter, defaultdict
from itertools import pairwise
from math import floor

import numpy as np
import pandas as pd
import pytest

from searoom.queries import sql
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_query

pytestmark = pytest.mark.parametrize("data", ["sample", "awkward"])


def parametrize_query(name: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("query", [name])


def to_epoch_seconds(timestamps: pd.Series) -> list[int]:
    return timestamps.astype("datetime64[s]").astype("int64").tolist()


def group_fixes_by(table, *keys: str) -> dict[tuple, list[tuple]]:
    groups = table.to_pandas().groupby(list(keys))
    return {
        key: sorted(zip(to_epoch_seconds(rows.ts), rows.lat, rows.lon))
        for key, rows in groups
    }


def to_sorted_tuples(table) -> list[tuple]:
    return sorted(tuple(row.values()) for row in table.to_pylist())


@parametrize_query("denoise_until_stable")
def test_iterative_spike_removal_matches_brute_force(answer, data_dir):
    expected = [
        (mmsi, *removal)
        for (mmsi,), fixes in group_fixes_by(
            run_reference_query("clean_pings", data_dir), "mmsi"
        ).items()
        for removal in brute_force.spikes_until_stable(fixes)
    ]
    actual = answer.to_pandas()
    assert (
        sorted(
            zip(
                actual.mmsi,
                to_epoch_seconds(actual.ts),
                actual.pass_no,
                actual.spike_kind,
            )
        )
        == expected
    )
    assert actual.pass_no.max() > 1


@parametrize_query("split_shared_mmsi_tracks")
def test_shared_mmsi_is_split_into_separate_tracks(answer, data_dir):
    tracks = [
        (mmsi, track_no, track)
        for (mmsi,), fixes in group_fixes_by(
            run_reference_query("clean_pings", data_dir), "mmsi"
        ).items()
        for track_no, track in enumerate(brute_force.split_into_tracks(fixes), start=1)
    ]
    actual = answer.to_pandas().sort_values(["mmsi", "track_no"])
    spans = (to_epoch_seconds(actual.start_ts), to_epoch_seconds(actual.end_ts))
    assert list(zip(actual.mmsi, actual.track_no, *spans, actual.n_fixes)) == [
        (mmsi, track_no, track[0][0], track[-1][0], len(track))
        for mmsi, track_no, track in tracks
    ]
    lengths = [
        sum(brute_force.distance_km(*leg) for leg in pairwise(track))
        for _, _, track in tracks
    ]
    assert actual.length_km.tolist() == pytest.approx(lengths)


@parametrize_query("simplified_tracks")
def test_simplified_tracks_meet_error_and_point_count_limits(answer, data_dir):
    voyages = group_fixes_by(
        run_reference_query("track_points", data_dir), "mmsi", "voyage_no"
    )
    simplified = group_fixes_by(answer, "mmsi", "voyage_no")
    assert simplified.keys() == voyages.keys()
    for key, fixes in voyages.items():
        indices = [fixes.index(fix) for fix in simplified[key]]
        assert (indices[0], indices[-1], len(set(indices))) == (
            0,
            len(fixes) - 1,
            len(indices),
        )
        for start, end in pairwise(indices):
            for fix in fixes[start:end]:
                assert (
                    brute_force.interpolation_error(fix, fixes[start], fixes[end])
                    <= 0.05
                )
    n_reference_points = sum(
        len(brute_force.douglas_peucker(fixes, 0.05)) for fixes in voyages.values()
    )
    assert answer.num_rows <= 1.05 * n_reference_points


@parametrize_query("interpolated_closest_approach")
def test_closest_approach_is_minimum_per_second_separation(answer, data_dir):
    pair_keys = ["mmsi_a", "mmsi_b"]
    separations = run_reference_query("interpolated_separations", data_dir).to_pandas()
    expected = (
        run_reference_query("pair_encounters", data_dir)
        .to_pandas()
        .set_index(pair_keys)
        .sort_index()
    )
    expected = expected.join(
        separations.groupby(pair_keys).apart_km.agg(["size", "min"])
    )
    actual = answer.to_pandas().set_index(pair_keys).sort_index()
    assert actual.index.equals(expected.index)
    assert actual.n_seconds.tolist() == expected["size"].fillna(0).tolist()
    np.testing.assert_allclose(actual.reported_km, expected.dist_km, atol=1e-9)
    np.testing.assert_allclose(
        actual.closest_km, expected["min"] * (expected["min"] >= 1e-5), atol=1e-9
    )

    approaches = (
        actual.dropna()
        .assign(t=lambda df: to_epoch_seconds(df.closest_ts))
        .reset_index()
    )
    separation_at_closest_ts = approaches.merge(
        separations, on=[*pair_keys, "t"]
    ).apart_km
    np.testing.assert_allclose(
        separation_at_closest_ts, expected["min"].dropna(), atol=1e-6
    )


@parametrize_query("hotspot_regions")
def test_hotspots_are_connected_components_of_hot_cells(answer, data_dir):
    counts = Counter(
        (floor(row["collision_lon"] / 0.05), floor(row["collision_lat"] / 0.05))
        for row in run_reference_query("pair_encounters", data_dir).to_pylist()
    )
    hot_cells = [
        cell for cell, n in counts.items() if n >= counts.total() / len(counts)
    ]
    edges = [
        (a, b)
        for a in hot_cells
        for b in hot_cells
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1
    ]
    assert to_sorted_tuples(answer) == sorted(
        (*cell, counts[cell], *min(region), len(region), sum(map(counts.get, region)))
        for region in brute_force.connected_components(edges)
        for cell in region
    )


@parametrize_query("encounter_centrality")
def test_centrality_matches_page_rank(answer, data_dir):
    edges = to_sorted_tuples(
        run_reference_query("pair_encounters", data_dir).select(["mmsi_a", "mmsi_b"])
    )
    actual = answer.to_pandas().set_index("mmsi")
    assert actual.centrality.to_dict() == pytest.approx(
        brute_force.page_rank(edges), rel=0.01
    )
    assert actual.n_partners.to_dict() == {
        k: len(v) for k, v in brute_force.build_adjacency(edges).items()
    }


@parametrize_query("approx_distinct_vessels")
def test_distinct_vessel_estimates(answer, data_dir):
    mmsis_by_group = defaultdict(list)
    for ping in run_reference_query("clean_pings", data_dir).to_pylist():
        for label in (f"{ping['ts']:%Y-%m-%d}", "ALL"):
            mmsis_by_group[
                label, floor(ping["lon"] / 0.5), floor(ping["lat"] / 0.5)
            ].append(ping["mmsi"])
    assert to_sorted_tuples(answer) == [
        (*key, len(mmsis), pytest.approx(len(set(mmsis)), abs=2))
        for key, mmsis in sorted(mmsis_by_group.items())
    ]


@parametrize_query("approx_motion_quantiles")
def test_quantile_estimates(answer, data_dir):
    legs = (
        run_reference_query("judged_pings", data_dir).to_pandas().query("prev_sec > 0")
    )
    classes = (
        legs.ship_type.fillna("").str.strip(" ").str.lower().replace("", "undefined")
    )
    columns = {
        "reported_knots": "sog",
        "implied_knots": "prev_knots",
        "interval_sec": "prev_sec",
    }
    assert answer.num_rows == classes.nunique() * len(columns)
    for row in answer.to_pandas().fillna(np.inf).itertuples():
        values = legs.loc[classes == row.ship_class, columns[row.measure]].fillna(
            np.inf
        )
        assert row.n_values == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert np.isclose(values, estimate).any()
            assert (values < estimate - 1e-7).mean() <= quantile + 0.005
            assert (values <= estimate + 1e-7).mean() >= quantile - 0.005


@parametrize_query("encounter_geojson")
def test_geojson_contains_event_point_and_both_tracks(answer, data_dir):
    qualifying = (
        run_reference_query("encounter_tiers", data_dir)
        .to_pandas()
        .query("tier != 'rejected'")
    )
    tracks = group_fixes_by(
        run_reference_query("encounter_window_pings", data_dir),
        "mmsi_a",
        "mmsi_b",
        "side",
    )
    documents = {(a, b): json.loads(text) for a, b, text in to_sorted_tuples(answer)}
    assert len(documents) == len(qualifying)
    for row in qualifying.itertuples():
        *lines, point = documents[row.mmsi_a, row.mmsi_b]["features"]
        coordinates = [row.collision_lon, row.collision_lat]
        assert point["geometry"] == {
            "type": "Point",
            "coordinates": pytest.approx(coordinates),
        }
        assert (
            point["properties"]["collision_ts"]
            == f"{row.collision_ts.isoformat()}.000Z"
        )
        assert sorted(line["properties"]["side"] for line in lines) == ["a", "b"]
        for line in lines:
            fixes = tracks[row.mmsi_a, row.mmsi_b, line["properties"]["side"]]
            path = list({t: [lon, lat] for t, lat, lon in reversed(fixes)}.values())[
                ::-1
            ]
            assert line["geometry"]["coordinates"] == (
                path if len(path) > 1 else path * 2
            )


@parametrize_query("encounter_lane_context")
def test_each_encounter_has_one_lane_context(answer, data_dir):
    tiers = run_reference_query("encounter_tiers", data_dir)
    assert_same_rows(answer.select(tiers.column_names), tiers)
    actual = answer.to_pandas()
    assert (actual.element.isna() == (actual.setting == "off_route")).all()
