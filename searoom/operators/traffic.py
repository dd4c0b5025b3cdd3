"""Traffic statistics by location, day and ship type, exact or estimated from mergeable sketches."""

import sys
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from searoom.functions.clock import HOUR, MINUTE, time_bucket, utc_day
from searoom.functions.geo import grid_cell, grid_index
from searoom.functions.text import ship_class
from searoom.operators import legs
from searoom.operators.cleaning import PING_COLUMNS
from searoom.operators.copies import deduplicate_with_counts
from searoom.settings import DEFAULTS, Settings

CELL_KEY = ("grid_x", "grid_y")
SQUARE_KEY = ("square_x", "square_y")
SQUARE_DEG = 0.5
ALL = "ALL"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers give a standard error of 0.8%; quantile ranks are off by at most 1 / 2000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000


def compute_encounter_rates(
    tracks: DataFrame, validated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute traffic volume, encounter counts and encounters per vessel-hour for each grid cell."""
    # An hourly bitmap with one bit per minute counts distinct minutes without shuffling each one.
    minute_bit = f"shiftleft(1L, int(pmod(t, {HOUR}) DIV {MINUTE}))"
    presence = (
        tracks.withColumns(grid_cell("lat", "lon", settings.grid_deg))
        .groupBy(*CELL_KEY, "mmsi", time_bucket("t", HOUR))
        .agg(
            expr("sum(copies) AS pings"),
            expr(f"bit_count(bit_or({minute_bit})) AS minutes"),
        )
        .groupBy(*CELL_KEY, "mmsi")
        .agg(expr("sum(pings) AS pings"), expr("sum(minutes) AS minutes"))
    )
    encounters = validated.withColumns(
        grid_cell("collision_lat", "collision_lon", settings.grid_deg)
    )
    return (
        presence.unionByName(
            encounters.select(*CELL_KEY, "tier"), allowMissingColumns=True
        )
        .groupBy(*CELL_KEY)
        .agg(
            expr("coalesce(sum(pings), 0) AS n_pings"),
            expr("count(mmsi) AS n_vessels"),
            expr("coalesce(sum(minutes), 0) AS vessel_minutes"),
            expr("count(tier) AS n_encounters"),
            expr("count_if(tier = 'strict') AS n_strict"),
        )
        .selectExpr(
            "*",
            "try_divide(60 * n_encounters, vessel_minutes) encounters_per_vessel_hour",
        )
    )


def rollup(tracks: DataFrame) -> DataFrame:
    """Aggregate pings, vessels and mean speed by day and ship class, with "ALL" subtotals.

    Pings are pre-aggregated to one row per vessel, day and class before the cube.
    """
    return (
        tracks.groupBy(
            "mmsi", utc_day("t").alias("day"), ship_class("ship_type").alias("class")
        )
        .agg(expr("sum(copies) AS pings"), expr("sum(sog * copies) AS sum_sog"))
        .cube("day", "class")
        .agg(
            expr("sum(pings) AS n_pings"),
            expr("count(DISTINCT mmsi) AS n_vessels"),
            expr("sum(sum_sog) / sum(pings) AS mean_sog"),
        )
        .selectExpr(
            f"coalesce(string(day), '{ALL}') AS day_label",
            f"coalesce(class, '{ALL}') AS ship_class",
            "n_pings",
            "n_vessels",
            "mean_sog",
        )
    )


def build_vessel_sketches(pings: DataFrame) -> DataFrame:
    """Count pings and build a HyperLogLog sketch of vessel ids per day and grid square."""
    return pings.groupBy(
        utc_day("t").alias("day"),
        grid_index("lon", SQUARE_DEG).alias("square_x"),
        grid_index("lat", SQUARE_DEG).alias("square_y"),
    ).agg(
        expr("count(*) AS n_pings"),
        hll_sketch_agg("mmsi", _SKETCH_BITS).alias("vessels"),
    )


def estimate_vessels(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge daily sketches to estimate the distinct vessel count, grouped by ``group_cols``."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_pings").alias("n_pings"),
        hll_sketch_estimate(hll_union_agg("vessels")).alias("approx_vessels"),
    )


def estimate_vessels_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct vessels per square over an inclusive date range, without reading pings."""
    return estimate_vessels(
        sketches.filter(col("day").between(start_date, end_date)), *SQUARE_KEY
    )


def estimate_vessels_by_day_and_overall(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per square for each day and across all days (labelled "ALL")."""
    labelled = sketches.selectExpr(
        "*", f"explode(array(string(day), '{ALL}')) AS day_label"
    )
    return estimate_vessels(labelled, "day_label", *SQUARE_KEY)


def estimate_motion_quantiles(
    pings: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of reported speed, implied speed and reporting interval per ship class."""
    linked_pings = legs.with_adjacent_fixes(
        deduplicate_with_counts(pings, PING_COLUMNS)
    )
    measurements = (
        legs.with_legs(linked_pings)
        .filter("prev_sec > 0")
        .select(
            ship_class("ship_type").alias("ship_class"),
            expr(
                "stack(3, 'reported_knots', sog, 'implied_knots', prev_knots,"
                " 'interval_sec', double(prev_sec)) AS (measure, value)"
            ),
        )
    )
    # The sketch cannot order NaN, which should sort last. Encode NaN as inf and inf as max double.
    nan = "double('NaN')"
    inf = "double('infinity')"
    max_double = f"{sys.float_info.max}D"
    encode_sql = (
        f"CASE value WHEN {nan} THEN {inf} WHEN {inf} THEN {max_double} ELSE value END"
    )
    decode_sql = f"CASE q WHEN {inf} THEN {nan} WHEN {max_double} THEN {inf} ELSE q END"
    approx_quantiles = percentile_approx(
        expr(encode_sql), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        measurements.groupBy("ship_class", "measure")
        .agg(expr("count(*) AS n_values"), approx_quantiles.alias("found"))
        .withColumn("found", expr(f"transform(found, q -> {decode_sql})"))
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )
