from unittest.mock import Mock

import pytest

from searoom import Settings
from searoom.operators import validation, windows
from searoom.queries import encounters
from searoom.sources.tables import create_local_df
from tests.building import (
    T0,
    A,
    B,
    make_collision_reports,
    make_ping,
    collect_sorted_rows,
    create_tracks_df,
    write_reports,
)

# Baseline features of a typical collision. Each test case overrides a subset.
COLLISION_FEATURES = {
    "dist_km": 0.02,
    "pre_dist_km": 2.0,
    "near_dist_km": 0.1,
    "post_dist_km": 1.0,
    "approach_rate_knots": 10,
    "diverge_rate_knots": 5,
    "time_diff_sec": 0,
    "is_tug_like": 0,
} | {
    f"{side}_{name}": value
    for side in "ab"
    for name, value in {
        "n": 20,
        "pre_n": 7,
        "near_n": 3,
        "post_n": 7,
        "sog": 8,
        "post_sog": 2,
        "span_km": 4,
        "to_near_km": 0.05,
    }.items()
}
STILL_UNDERWAY_FEATURES = {"a_post_sog": 5, "b_post_sog": 4.9999999999, "a_post_n": 3}
CASES = [
    ({}, "strict", 0),
    (
        {"post_dist_km": None, "b_post_n": 0, "b_post_sog": None, "a_post_sog": 12},
        "strict",
        0,
    ),
    ({"dist_km": 0.15, "post_dist_km": 0.15}, "strict", 0),
    ({"dist_km": 0.2, "pre_dist_km": 0.22, "near_dist_km": 0.3}, "relaxed", 0),
    ({"dist_km": 0.3, "pre_dist_km": 0.305, "near_dist_km": 0.4}, "fallback", 0),
    ({"is_tug_like": 1}, "rejected", 100),
    ({"pre_dist_km": 0.1, "post_dist_km": 0.1}, "rejected", 30),
    ({"a_span_km": 0.04, "a_sog": 0.4}, "rejected", 30),
    ({"b_pre_n": 0, "pre_dist_km": None}, "rejected", 30),
    ({"pre_dist_km": 31, "approach_rate_knots": 152}, "rejected", 100),
    ({"near_dist_km": 0.91}, "rejected", 100),
    ({"near_dist_km": None, "a_to_near_km": None, "a_near_n": 0}, "rejected", 130),
    (STILL_UNDERWAY_FEATURES, "rejected", 80),
]


def assess_encounters(spark, overrides, settings=Settings()):
    rows = [
        (n, *(COLLISION_FEATURES | override).values())
        for n, override in enumerate(overrides)
    ]
    schema = ", ".join(f"{name} double" for name in ("mmsi_a", *COLLISION_FEATURES))
    features = create_local_df(spark, rows, schema).selectExpr(
        "* EXCEPT (is_tug_like)",
        "is_tug_like = 1 AS is_tug_like",
        "99 AS mmsi_b",
        "pre_dist_km - dist_km AS approach_km",
        "post_dist_km - dist_km AS diverge_km",
    )
    return validation.score_encounters(features, settings)


def test_assigns_tiers_and_flag_costs(spark):
    actual = collect_sorted_rows(
        assess_encounters(spark, [override for override, *_ in CASES]),
        "mmsi_a",
        "tier",
        "flag_cost",
    )
    assert actual == [(n, tier, cost) for n, (_, tier, cost) in enumerate(CASES)]


def test_score_caps_approach_contribution(spark):
    (score,) = (
        assess_encounters(spark, [{"pre_dist_km": 9.0}])
        .select("validation_score")
        .first()
    )
    assert score == pytest.approx(
        2 * 3 + 1.2 * 0.98 + 0.1 * 8 - 25 * 0.02 - 10 * 0.1 - 3 * 0.1
    )


def test_anomaly_rule_can_be_disabled(spark):
    scored_df = assess_encounters(
        spark, [STILL_UNDERWAY_FEATURES], Settings(require_anomaly=False)
    )
    assert collect_sorted_rows(scored_df, "tier", "both_sailed_on") == [
        ("strict", True)
    ]


def test_ranks_by_tier_then_score_then_mmsi(spark):
    high_scoring_relaxed = {"dist_km": 0.06, "pre_dist_km": 0.08, "a_span_km": 900}
    overrides = [{"is_tug_like": 1}, high_scoring_relaxed, {"dist_km": 0.4}, {}, {}]
    scored_df = assess_encounters(spark, overrides)
    assert collect_sorted_rows(validation.select_best(scored_df), "mmsi_a") == [(3,)]
    outcomes_df = validation.outcomes(scored_df)
    assert collect_sorted_rows(
        outcomes_df, "mmsi_a", "n_validated", "n_strict", "n_relaxed"
    ) == [(3, 5, 3, 1)]


def test_phase_boundaries_are_inclusive(spark):
    phases = {
        -600: "pre",
        -180: "pre",
        -179: None,
        -61: None,
        -60: "near",
        60: "near",
        61: None,
        179: None,
        180: "post",
        600: "post",
    }
    tracks = create_tracks_df(
        spark, (make_ping(A, 77 + dt) for dt in (*phases, -601, 601))
    )
    encounters_df = create_local_df(
        spark, [(A, B, T0 + 77)], "mmsi_a string, mmsi_b string, collision_t long"
    )
    assert collect_sorted_rows(
        windows.get_window_pings(encounters_df, tracks), "dt_sec", "phase"
    ) == list(phases.items())


@pytest.fixture
def on_a_collision(spark, tmp_path, monkeypatch):
    """Provide a function that runs a query on a single-collision dataset.

    It returns the query result and the ping detail columns passed to validation.
    """
    write_reports(tmp_path / "ais_reports.parquet", make_collision_reports(1000))
    monkeypatch.setattr(
        validation, "validate", validate_spy := Mock(wraps=validation.validate)
    )
    detail_cols = {"name_a", "name_b", "ship_type_a", "ship_type_b", "t_a", "t_b"}
    return lambda query: (
        query(spark, tmp_path),
        detail_cols & {*validate_spy.call_args.args[0].columns},
    )


def test_encounter_flags_prunes_ping_detail_columns(on_a_collision):
    result_df, retained_cols = on_a_collision(encounters.encounter_flags)
    assert collect_sorted_rows(result_df, "mmsi_a", "very_close", "always_close") == [
        (A, True, False)
    ]
    assert not retained_cols


def test_encounter_geometry_prunes_ping_detail_columns(on_a_collision):
    result_df, retained_cols = on_a_collision(encounters.encounter_geometry)
    assert collect_sorted_rows(result_df, "round(angle_deg)", "meeting_kind") == [
        (90, "crossing")
    ]
    assert not retained_cols


def test_validation_funnel_prunes_ping_detail_columns(on_a_collision):
    result_df, retained_cols = on_a_collision(encounters.validation_funnel)
    assert collect_sorted_rows(result_df.filter("n_pairs > 0"), "*") == [
        ("all", 1, 1),
        ("strict", 1, 1),
    ]
    assert not retained_cols


def test_shortlist_prunes_ping_detail_columns_except_names(on_a_collision):
    result_df, retained_cols = on_a_collision(encounters.daily_review_shortlist)
    assert collect_sorted_rows(result_df, "day_rank", "name_a", "name_b") == [
        (1, "VESSEL 01", "VESSEL 02")
    ]
    assert retained_cols == {"name_a", "name_b"}
