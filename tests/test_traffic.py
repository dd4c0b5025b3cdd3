import math

from searoom.functions.clock import DAY
from searoom.operators import feed_profile, traffic
from tests.building import (
    A,
    B,
    C,
    date_at,
    make_ping,
    create_pings_df,
    collect_sorted_rows,
)


def test_stored_sketches_estimate_distinct_vessels_for_date_range(spark, store):
    mmsis_by_day = {0: (A, B), 1: (B, B), 2: (B, C), 3: (A,)}
    pings = create_pings_df(
        spark,
        (
            make_ping(mmsi, day * DAY)
            for day in mmsis_by_day
            for mmsi in mmsis_by_day[day]
        ),
    )
    sketches = store.replace("sketches", traffic.build_vessel_sketches(pings))
    estimate = traffic.estimate_vessels_between(
        sketches, date_at(DAY), date_at(2 * DAY)
    )
    assert collect_sorted_rows(estimate, "n_pings", "approx_vessels") == [(4, 2)]


def test_quantiles_sort_infinity_and_nan_last(spark):
    speeds = [1.0] * 81 + [math.inf] * 15 + [math.nan] * 5
    pings = create_pings_df(
        spark, (make_ping(A, t, sog=sog) for t, sog in enumerate(speeds))
    )
    quantiles = traffic.estimate_motion_quantiles(pings).filter(
        "measure = 'reported_knots'"
    )
    assert collect_sorted_rows(quantiles, "n_values", "p50", "p90", "isnan(p99)") == [
        (100, 1.0, math.inf, True)
    ]


def test_finds_all_heavy_hitters_at_exact_min_share(spark):
    reports = spark.range(40).selectExpr("nullif(string(id % 5), '4') AS mmsi")
    heavy_hitters = feed_profile.find_heavy_transmitters(reports, min_share=0.25)
    assert collect_sorted_rows(heavy_hitters, "*") == [
        (str(n), 8, 32) for n in range(4)
    ]
