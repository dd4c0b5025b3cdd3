"""Model tests using held-out data and synthetic traffic with known ground truth."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from searoom.functions.clock import DAY
from searoom.learning import anomalies, collisions, common, forecast, routes, ship_types
from searoom.operators.tracks import resample, summarise_voyages
from searoom.queries import models
from searoom.sources.store import Store
from searoom.sources.tables import create_local_df
from tests import brute_force
from tests.building import (
    T0,
    A,
    timestamp_at,
    make_ping,
    offset_to_lat_lon,
    make_report,
    collect_sorted_rows,
    create_tracks_df,
    write_reports,
)
from tests.comparing import assert_same_rows, run_reference_query


def parametrize_large_query(name: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize(("query", "data"), [(name, "large")])


@parametrize_large_query("collision_classifier")
def test_collision_classifier_meets_auc_threshold_on_test_split(answer, data_dir):
    cases = run_reference_query("labelled_cases", data_dir)
    assert_same_rows(answer.select(cases.column_names), cases)
    scored = answer.to_pandas()
    split_by_date = np.where(scored.event_time < "2021-12-22", "train", "test")
    assert (
        scored.data_split
        == np.where(scored.is_collision.isna(), "unlabelled", split_by_date)
    ).all()
    assert scored.collision_probability.between(0, 1).all()
    test_scores = (
        scored.query("data_split == 'test'")
        .groupby("is_collision")
        .collision_probability
    )
    margins = np.subtract.outer(
        *(test_scores.get_group(label).to_numpy() for label in (True, False))
    )
    assert (margins > 0).mean() >= 0.85


@parametrize_large_query("ship_type_from_motion")
def test_ship_type_classifier_beats_majority_class_baseline(answer, data_dir):
    reported = run_reference_query("reported_ship_types", data_dir)
    assert_same_rows(answer.select(reported.column_names), reported)
    vessels = answer.to_pandas()
    train, test = (vessels[vessels.data_split == split] for split in ("train", "test"))
    assert set(vessels.predicted_type) <= set(train.reported_type)
    baseline = (test.reported_type == train.reported_type.mode()[0]).mean()
    assert (test.predicted_type == test.reported_type).mean() >= baseline + 0.15


@parametrize_large_query("position_forecast")
def test_forecast_error_is_at_most_a_fifth_of_persistence_baseline(answer, data_dir):
    resampled = run_reference_query("resampled_tracks", data_dir).to_pandas()
    join_keys = ["mmsi", "minute_ts"]

    def shift_tracks(minutes):
        return resampled.assign(
            minute_ts=resampled.minute_ts + np.timedelta64(minutes, "m")
        )

    cases = resampled.merge(shift_tracks(1)[join_keys]).merge(
        shift_tracks(-10), on=join_keys, suffixes=("", "_then")
    )
    actual = cases.query("minute_ts >= '2021-12-22'").merge(
        answer.to_pandas(), how="outer"
    )
    np.testing.assert_allclose(
        actual[["true_lat", "true_lon"]], actual[["lat_then", "lon_then"]]
    )
    baseline_errors = [
        brute_force.distance_km(
            (0, case.lat, case.lon), (0, case.true_lat, case.true_lon)
        )
        for case in actual.itertuples()
    ]
    assert actual.error_km.median(skipna=False) <= np.median(baseline_errors) / 5


@parametrize_large_query("route_clusters")
def test_route_clusters_are_compact_and_assign_voyages_to_nearest_centroid(
    answer, data_dir
):
    actual = answer.to_pandas().merge(
        run_reference_query("voyages", data_dir).to_pandas()
    )
    km_per_degree = 111.195 * np.array([np.cos(np.radians(55.225)), 1] * 2)
    points = actual[["start_lon", "start_lat", "end_lon", "end_lat"]] * km_per_degree
    centroids = points.groupby(actual.cluster_no).mean()
    offsets = np.linalg.norm(
        points.to_numpy() - centroids.loc[actual.cluster_no].to_numpy(), axis=1
    )
    min_offsets = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(actual.offset_km, offsets, atol=1e-6)
    assert np.isclose(offsets, min_offsets).mean() >= 0.95
    assert (offsets**2).mean() <= points.var(ddof=0).sum() / 5


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("collision_classifier", "collision_probability"),
        ("ship_type_from_motion", "predicted_type"),
        ("position_forecast", "error_km"),
        ("route_clusters", "offset_km"),
        ("track_anomaly_scores", "anomaly_score"),
    ],
)
def test_models_return_non_null_results_on_edge_case_data(answer, column):
    assert answer.num_rows > 0 and answer.to_pandas()[column].notna().all()


def test_classifier_ignores_test_labels_and_stored_model_reproduces_scores(
    spark, tmp_path
):
    encounters = [(f"2190001{n:02}", n * DAY, n % 2 == 0) for n in range(18)]
    tracks = create_tracks_df(
        spark,
        (
            make_ping(
                vessel,
                t + dt,
                dt / 200,
                sog=1.0 if is_collision and dt > 0 else float("nan"),
            )
            for vessel, t, is_collision in encounters
            for dt in range(-600, 601, 200)
        ),
    )
    verdicts = create_local_df(
        spark,
        [
            (A, vessel, timestamp_at(t), is_collision)
            for vessel, t, is_collision in encounters
        ],
        "mmsi_a string, mmsi_b string, event_time timestamp, crashed boolean",
    ).selectExpr("*", "event_time AS reviewed_at", "1 AS review_id")

    def train_and_collect_scores(label_expr, folder):
        labelled = verdicts.selectExpr(
            "*", f"if({label_expr}, 'collision', 'pass') AS verdict"
        )
        scored = collisions.train_and_score(
            labelled, tracks, Store(spark, tmp_path / folder)
        )
        return collect_sorted_rows(scored, "mmsi_b", "collision_probability")

    baseline = train_and_collect_scores("crashed", "honest")
    assert [probability > 0.5 for _, probability in baseline] == [
        is_collision for *_, is_collision in encounters
    ]
    assert (
        train_and_collect_scores("crashed = (day(event_time) < 22)", "swapped")
        == baseline
    )
    rescored = collisions.score_with_stored_model(
        verdicts, tracks, Store(spark, tmp_path / "honest")
    )
    assert collect_sorted_rows(rescored, "mmsi_b", "collision_probability") == baseline


def test_models_handle_empty_training_set(spark, store):
    tracks = create_tracks_df(
        spark, (make_ping(A, 20 * DAY + 60 * n, n / 100) for n in range(12))
    )
    assert collect_sorted_rows(
        ship_types.train_and_predict(tracks, store), "predicted_type"
    ) == [(None,)]
    forecasts = forecast.train_and_forecast(resample(tracks), store)
    assert collect_sorted_rows(forecasts, "round(error_km, 6)") == [(0.0,)]
    assert forecast.load_weights(store) == list(forecast.DEAD_RECKONING_WEIGHTS)
    assert routes.cluster_routes(summarise_voyages(tracks), store).isEmpty()


def test_ship_type_classifier_keeps_rare_classes(spark):
    vessels = spark.range(120).selectExpr(
        "id AS mmsi", "string(id % 60) AS reported_type", "'train' AS data_split"
    )
    features = common.build_feature_vector({"type": "mmsi % 60"})
    model = ship_types.fit(vessels.withColumn("features", features))
    assert model.stages[-1].numClasses == 60


def create_moves_df(spark, moves):
    """Create per-minute cargo ship moves from (id, minute, east, north, knots, course) rows."""
    rows = [
        (str(vessel), T0 + 60 * minute, *offset_to_lat_lon(x, y), *rest)
        for vessel, minute, x, y, *rest in moves
    ]
    schema = "mmsi string, t long, lat double, lon double, knots double, course double"
    return create_local_df(spark, rows, schema).withColumn("ship_type", lit("Cargo"))


def test_detects_course_and_speed_anomalies_despite_high_volume_vessel(spark):
    normal_moves = [(n, 0, 0, 0, 13, 80) for n in range(20)]
    wrong_way_moves = [("wrong way", minute, 0, 0, 13, 260) for minute in range(500)]
    other_moves = [("dawdler", 0, 0, 0, 1, 80), ("alone", 0, 50, 0, 30, 10)]
    observed = anomalies.add_behaviour_bins(
        create_moves_df(spark, normal_moves + wrong_way_moves + other_moves)
    )
    scored = anomalies.score_time_windows(
        observed, anomalies.compute_baselines(observed)
    )
    anomalous = scored.where("anomaly_score > 3")
    assert set(
        collect_sorted_rows(anomalous, "mmsi", "course_surprise > speed_surprise")
    ) == {
        ("wrong way", True),
        ("dawdler", False),
    }


def make_transit_reports(vessel, t, east_km, north_km, course, minutes):
    """Build reports of a 15-knot transit through a point, ``minutes`` before and after ``t``."""
    east_step, north_step = (
        0.46 * trig_fn(math.radians(course)) for trig_fn in (math.sin, math.cos)
    )
    return [
        make_report(
            str(219_100_000 + vessel),
            t + 60 * m,
            east_km + east_step * m,
            north_km + north_step * m,
        )
        for m in range(-minutes, minutes + 1, 2)
    ]


def test_detects_noisy_lanes_and_junction_and_classifies_encounters(session, tmp_path):
    rng = random.Random(5)
    transits = [(rng.uniform(-15, 15), rng.gauss(0, 1.2), 90, 60) for _ in range(30)]
    transits += [(rng.gauss(0, 1.2) + 0.58 * y, y, 30, 60) for y in range(-12, 12)]
    noise_transits = [
        (rng.uniform(-55, 55), rng.uniform(-55, 55), rng.uniform(0, 180))
        for _ in range(150)
    ]
    transits += [(*transit, 14) for transit in noise_transits]
    traffic = [
        make_transit_reports(
            n, 8000 * n, x, y, axis + rng.gauss(0, 2) + 180 * (n % 2), minutes
        )
        for n, (x, y, axis, minutes) in enumerate(transits)
    ]
    encounters = {
        "lane_pass": (20, 0, 85, 275),
        "in_lane": (20, 0, 90, 0),
        "junction": (0, 0, 90, 30),
        "off_route": (-30, 30, 90, 270),
    }
    for n, (x, y, *courses) in enumerate(encounters.values()):
        traffic += [
            make_transit_reports(900 + 2 * n + m, -DAY * (n + 1), x, y, courses[m], 10)
            for m in (0, 1)
        ]
    write_reports(
        tmp_path / "ais_reports.parquet", [row for track in traffic for row in track]
    )

    network = (
        models.shipping_lane_network(session, tmp_path)
        .orderBy("kind", "axis_deg")
        .collect()
    )
    junction, *lanes = network
    assert [element.kind for element in network] == ["junction", "lane", "lane"]
    assert junction.joins.split(",") == sorted(lane.element for lane in lanes)
    assert (
        brute_force.distance_km(
            (0, junction.lat, junction.lon), (0, *offset_to_lat_lon())
        )
        < 2
    )
    for lane, axis in zip(lanes, (30, 90)):
        endpoints = (0, lane.start_lat, lane.start_lon), (0, lane.end_lat, lane.end_lon)
        assert lane.axis_deg == pytest.approx(axis, abs=3) and 3 < lane.width_km < 9
        assert 60 < brute_force.distance_km(*endpoints) <= lane.length_km < 95
        assert lane.centre_line.startswith(
            f"LINESTRING ({lane.start_lon} {lane.start_lat}, "
        )

    lane_contexts = collect_sorted_rows(
        models.encounter_lane_context(session, tmp_path), "mmsi_a", "setting"
    )
    assert [setting for _, setting in lane_contexts] == list(encounters)
