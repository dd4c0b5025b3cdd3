"""Metrics for tuning the pair search settings and the keyword rules."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, expr, lit

from searoom.functions import text
from searoom.functions.clock import time_bucket
from searoom.functions.geo import grid_cell
from searoom.operators import pairing
from searoom.operators.blocking import find_nearby_ping_pairs
from searoom.operators.pairing import PAIR_KEY, VESSEL_PAIR
from searoom.settings import DEFAULTS, Settings

BLOCK_KEY = ("shift_sec", "time_bucket", "grid_x", "grid_y")


def with_blocks(pings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode each ping into one row per time block offset and add the ``BLOCK_KEY`` columns."""
    shifted = pings.withColumn(
        "shift_sec", explode(lit(pairing.get_time_block_offsets(settings)))
    )
    return shifted.withColumns(
        {
            "time_bucket": time_bucket("t + shift_sec", settings.time_block_sec),
            **grid_cell("lat", "lon", settings.grid_deg),
        }
    )


def profile_blocks(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile multi-vessel blocks, counting cross-vessel ping pairs without generating them."""
    # Squaring the ping count of a heavily skewed block would overflow a bigint.
    n = "CAST(n AS DECIMAL(14))"
    return (
        with_blocks(tracks, settings)
        .groupBy(*BLOCK_KEY, "mmsi")
        .agg(F.sum("copies").alias("n"))
        .groupBy(*BLOCK_KEY)
        .agg(
            expr("sum(n) AS n_pings"),
            expr("count(*) AS n_vessels"),
            expr(f"(sum({n}) * sum({n}) - sum({n} * {n})) DIV 2 AS n_comparisons"),
        )
        .filter("n_vessels > 1")
    )


def compute_blocking_recall(
    tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the recall of close pairs with and without shifted time blocks and grid cells.

    The exhaustive search runs once; each mode is then evaluated as a predicate on its pairs.
    """
    modes = list(product((False, True), repeat=2))
    match_flags = []
    for i, (time_shift, space_shift) in enumerate(modes):
        cell_rule = "shifted" if space_shift else "same"
        mode_settings = replace(settings, time_shift=time_shift, cell_rule=cell_rule)
        is_same_block = pairing.is_same_time_block(
            mode_settings
        ) & pairing.is_same_cell(mode_settings)
        match_flags.append(bool_or(is_same_block).alias(f"found_{i}"))
    structs_sql = ", ".join(
        f"struct({time_shift} AS time_shift, {space_shift} AS space_shift,"
        f" coalesce(sum(n_{i}), 0) AS n_ping_pairs, count_if(n_{i} > 0) AS n_vessel_pairs,"
        f" sum(n_{i}) / sum(n_all) AS recall)"
        for i, (time_shift, space_shift) in enumerate(modes)
    )
    return (
        find_nearby_ping_pairs(tracks, settings.close_km, settings.close_sec)
        .groupBy(*PAIR_KEY)
        .agg(*match_flags)
        .groupBy(*VESSEL_PAIR)
        .agg(
            expr("count(*) AS n_all"),
            *(expr(f"count_if(found_{i}) AS n_{i}") for i in range(len(modes))),
        )
        .selectExpr(f"array({structs_sql}) AS modes")
        .selectExpr("inline(modes)")
    )


def sweep_thresholds(
    tracks: DataFrame,
    thresholds_m: Sequence[int] = (50, 150, 500, 1000),
    thresholds_sec: Sequence[int] = (10, 30, 90, 180),
) -> DataFrame:
    """Count ping pairs, vessel pairs and vessels per distance and time threshold, using one join."""
    thresholds = {f"{m}_{s}": (m, s) for m, s in product(thresholds_m, thresholds_sec)}
    per_vessel = (
        find_nearby_ping_pairs(tracks, max(thresholds_m) / 1000, max(thresholds_sec))
        .groupBy(*PAIR_KEY, "time_diff_sec")
        .agg(F.min("dist_km").alias("dist_km"))
        .groupBy(*VESSEL_PAIR)
        .agg(
            *(
                expr(
                    f"count_if(dist_km <= {m / 1000}D AND time_diff_sec <= {s}) AS pings_{suffix}"
                )
                for suffix, (m, s) in thresholds.items()
            )
        )
        .withColumn("mmsi", explode(array(*VESSEL_PAIR)))
        .groupBy("mmsi")
        .agg(
            *(
                expr(f"count_if(pings_{suffix} > 0) AS partners_{suffix}")
                for suffix in thresholds
            ),
            *(expr(f"sum(pings_{suffix}) AS pings_{suffix}") for suffix in thresholds),
        )
    )
    # Each pair is counted once for each of its two vessels, so halve the pair totals.
    structs_sql = ", ".join(
        f"struct({m} AS max_dist_m, {s} AS max_sec,"
        f" coalesce(sum(pings_{suffix}), 0) DIV 2 AS n_ping_pairs,"
        f" coalesce(sum(partners_{suffix}), 0) DIV 2 AS n_vessel_pairs,"
        f" count_if(partners_{suffix} > 0) AS n_vessels)"
        for suffix, (m, s) in thresholds.items()
    )
    return per_vessel.selectExpr(f"array({structs_sql}) AS limits").selectExpr(
        "inline(limits)"
    )


def find_keyword_matches(tracks: DataFrame) -> DataFrame:
    """Find vessel names and types that match the ferry or tug rule, with the matched tug keywords."""
    vessel_text = col("vessel_text")
    tug_like = text.is_tug_like(vessel_text)
    passenger_like = text.is_passenger_like(vessel_text)
    return (
        tracks.groupBy(
            "mmsi", text.concat_lowercase("name", "ship_type").alias("vessel_text")
        )
        .agg(F.sum("copies").alias("n_pings"))
        .filter(tug_like | passenger_like)
        .select(
            "mmsi",
            "vessel_text",
            passenger_like.alias("is_passenger_like"),
            text.extract_tug_words(vessel_text).alias("tug_words"),
            (tug_like & ~text.has_tug_word_prefix(vessel_text)).alias("mid_word_only"),
            "n_pings",
        )
    )
