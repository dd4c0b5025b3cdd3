"""Human-readable reports: result records, diagnostics and shortlists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from searoom.functions.clock import select_with_timestamps, utc_day
from searoom.functions.text import to_display_label
from searoom.operators.pairing import PAIR_TEXT_COLUMNS, VESSEL_PAIR, rank_top_k
from searoom.operators.validation import QUALIFIES_SQL, ranking_key

VESSEL_COLUMNS = ("mmsi_a", "name_a", "ship_type_a", "mmsi_b", "name_b", "ship_type_b")
PLACE_COLUMNS = ("collision_ts", "collision_lat", "collision_lon")
TIER_COLUMNS = (*VESSEL_PAIR, "tier", "validation_score", "dist_km", *PLACE_COLUMNS)
DISTANCE_NAMES = (
    "dist",
    "pre_dist",
    "near_dist",
    "post_dist",
    "a_to_near",
    "b_to_near",
    "approach",
    "diverge",
)
RATE_COLUMNS = ("approach_rate_knots", "diverge_rate_knots")
FEATURE_COLUMNS = (*(f"{name}_km" for name in DISTANCE_NAMES), *RATE_COLUMNS)


def format_result_records(validated: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Format encounters for reporting, with clean names, distances in metres and rounded values."""
    decimals = {"collision_lat": 6, "collision_lon": 6, "validation_score": 3}
    decimals |= dict.fromkeys(RATE_COLUMNS, 1)
    distances_m = {
        f"{name}_m": expr(f"round({name}_km * 1000, 1)") for name in DISTANCE_NAMES
    }
    formatted = validated.withColumns(
        {
            **distances_m,
            **{name: to_display_label(name) for name in PAIR_TEXT_COLUMNS},
            **{name: F.round(name, scale) for name, scale in decimals.items()},
        }
    )
    validation_columns = (
        "near_consistent",
        "post_impact_anomaly",
        "is_tug_like",
        "validation_score",
        "tier",
    )
    return select_with_timestamps(
        formatted,
        *VESSEL_COLUMNS,
        *PLACE_COLUMNS,
        *distances_m,
        *RATE_COLUMNS,
        *validation_columns,
        *also,
    )


def build_diagnostics(
    validated: DataFrame, limit: int = 50, also: Sequence[str] = ()
) -> DataFrame:
    """Return the top-scoring encounters, including rejected ones, with their features and checks."""
    order = [desc("validation_score"), *VESSEL_PAIR]
    check_columns = (
        "both_moving",
        "is_tug_like",
        "always_close",
        "enough_track_context",
        "plausible_relative_motion",
        "near_consistent",
        "post_impact_anomaly",
    )
    return select_with_timestamps(
        rank_top_k(validated, order, limit, "score_rank"),
        *VESSEL_PAIR,
        "score_rank",
        *PAIR_TEXT_COLUMNS,
        *PLACE_COLUMNS,
        *FEATURE_COLUMNS,
        *check_columns,
        "validation_score",
        "tier",
        *also,
    )


def build_daily_shortlist(validated: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's most collision-like qualifying encounters.

    Spark applies the rank limit in every task before the shuffle, so a busy day shuffles few rows.
    """
    rank_window = Window.partitionBy("event_day").orderBy(ranking_key())
    shortlist = (
        validated.filter(QUALIFIES_SQL)
        .withColumn("event_day", utc_day("collision_t"))
        .withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= per_day)
        .withColumns({name: to_display_label(name) for name in ("name_a", "name_b")})
        .withColumn("day_rank", col("day_rank").cast("long"))
    )
    return select_with_timestamps(
        shortlist,
        "event_day",
        "day_rank",
        "mmsi_a",
        "name_a",
        "mmsi_b",
        "name_b",
        "collision_ts",
        "dist_km",
        "validation_score",
        "tier",
    )
