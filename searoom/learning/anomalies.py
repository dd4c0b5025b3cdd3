"""Anomaly scoring against speed and course baselines per grid cell and ship class.

Baselines are histograms of distinct vessels: each vessel counts once per course sector and speed
band observed in a cell, so a vessel that reports very often cannot skew the baseline. Sparse
classes are smoothed towards the all-class baseline, and cells with little traffic fall back to a
prior that keeps anomaly scores low.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    struct,
    timestamp_seconds,
)

from searoom.functions.clock import time_bucket_start
from searoom.functions.geo import grid_cell
from searoom.functions.planning import broadcast_if_small
from searoom.functions.text import ship_class
from searoom.operators.traffic import ALL, CELL_KEY
from searoom.settings import DEFAULTS, Settings

SCORING_WINDOW_SEC = 600
COURSE_SECTORS = 12
SPEED_BAND_EDGES = (2, 5, 8, 12, 16, 21, 28)

_BINS = {"course": COURSE_SECTORS, "speed": len(SPEED_BAND_EDGES) + 1}
# Smoothing pseudo-count: the weight of the broader baseline, as a number of vessels.
_PRIOR_VESSELS = 3
_PRIOR_SHARE = 0.5


def add_behaviour_bins(moves_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the grid cell, ``ship_class``, ``course_bin`` and ``speed_bin`` to per-minute moves."""
    bin_cols = {
        **grid_cell("lat", "lon", settings.grid_deg),
        "ship_class": ship_class("ship_type"),
        "course_bin": expr(f"int(course * {COURSE_SECTORS} / 360)"),
        "speed_bin": expr(
            " + ".join(f"int(knots >= {edge})" for edge in SPEED_BAND_EDGES)
        ),
    }
    return moves_df.withColumns(bin_cols).select(
        "mmsi", "t", "lat", "lon", "knots", *bin_cols
    )


def compute_baselines(binned_df: DataFrame) -> DataFrame:
    """Count distinct vessels, in total and per bin, for each cell and class, including "ALL"."""
    bitmask_aggs = (
        expr(f"bit_or(shiftleft(1, {feature}_bin)) AS {feature}s") for feature in _BINS
    )
    histogram_aggs = []
    for feature, n_bins in _BINS.items():
        bin_counts = ", ".join(f"sum(bit_get({feature}s, {n}))" for n in range(n_bins))
        histogram_aggs.append(expr(f"array({bin_counts}) AS {feature}_votes"))
    return (
        binned_df.withColumn("ship_class", explode(array("ship_class", lit(ALL))))
        .groupBy(*CELL_KEY, "ship_class", "mmsi")
        .agg(*bitmask_aggs)
        .groupBy(*CELL_KEY, "ship_class")
        .agg(expr("count(*) AS n_vessels"), *histogram_aggs)
    )


def score_time_windows(
    binned_df: DataFrame, baselines_df: DataFrame, leave_one_out: bool = True
) -> DataFrame:
    """Compute the mean course and speed surprisal, in bits, per vessel and ten-minute window.

    One bit means that half of the cell's vessels share the bin; five bits means one in 32. Set
    ``leave_one_out`` if the baselines were computed from ``binned_df``, to exclude each vessel's
    own contribution.
    """
    self_count = int(leave_one_out)

    def build_probability_sql(level: str, feature: str, prior: str) -> str:
        bin_count = (
            f"greatest({level}.{feature}_votes[{feature}_bin] - {self_count}, 0)"
        )
        peer_count = f"greatest({level}.n_vessels - {self_count}, 0)"
        return f"({bin_count} + {_PRIOR_VESSELS} * {prior}) / ({peer_count} + {_PRIOR_VESSELS})"

    surprisal_aggs = []
    for feature in _BINS:
        probability = build_probability_sql(
            "of_class",
            feature,
            prior=build_probability_sql("of_all", feature, prior=f"{_PRIOR_SHARE}D"),
        )
        surprisal_aggs.append(expr(f"avg(-log2({probability})) AS {feature}_surprise"))
    baseline = struct("n_vessels", *(f"{feature}_votes" for feature in _BINS))
    class_baselines_df = baselines_df.select(
        *CELL_KEY, "ship_class", baseline.alias("of_class")
    )
    cell_baselines_df = baselines_df.filter(col("ship_class") == ALL).select(
        *CELL_KEY, baseline.alias("of_all")
    )
    return (
        binned_df.join(
            broadcast_if_small(class_baselines_df), [*CELL_KEY, "ship_class"], "left"
        )
        .join(broadcast_if_small(cell_baselines_df), list(CELL_KEY), "left")
        .groupBy(
            "mmsi",
            timestamp_seconds(time_bucket_start("t", SCORING_WINDOW_SEC)).alias(
                "stretch_start"
            ),
        )
        .agg(
            expr("count(*) AS n_minutes"),
            expr("avg(lat) AS lat"),
            expr("avg(lon) AS lon"),
            expr("avg(knots) AS mean_knots"),
            expr(f"min(greatest(of_all.n_vessels - {self_count}, 0)) AS n_peers"),
            *surprisal_aggs,
        )
        .withColumn("anomaly_score", expr("course_surprise + speed_surprise"))
    )
