"""Vessel proximity queries: close pings, encounters, track crossings and predicted approaches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import select_with_timestamps
from searoom.operators import context, kinematics, networks, pairing, tuning
from searoom.operators.pairing import PAIR_TEXT_COLUMNS, VESSEL_PAIR
from searoom.operators.reports import PLACE_COLUMNS
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

_PAIR_COLUMNS = (*VESSEL_PAIR, "ts_a", "ts_b")
_MOTION_COLUMNS = ("lat_a", "lon_a", "sog_a", "lat_b", "lon_b", "sog_b")
_ENCOUNTER_COLUMNS = (*PAIR_TEXT_COLUMNS, "time_diff_sec", "dist_km", *PLACE_COLUMNS)


def close_ping_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair pings from different vessels that are close in time and space and share a grid cell."""
    pairs = pairing.close_pairs(Inputs(spark, data_dir, settings).tracks, settings)
    return select_with_timestamps(
        pairs, *_PAIR_COLUMNS, *_MOTION_COLUMNS, *_ENCOUNTER_COLUMNS
    )


def close_ping_pairs_complete(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all close ping pairs, including those that span grid cell boundaries."""
    return close_ping_pairs(spark, data_dir, replace(settings, cell_rule="any"))


def pair_encounters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each vessel pair's closest encounter, excluding ferries and flagging tug-like pairs."""
    encounters = pairing.find_encounters(
        Inputs(spark, data_dir, settings).tracks, settings
    )
    return select_with_timestamps(
        encounters, *_PAIR_COLUMNS, *_ENCOUNTER_COLUMNS, "is_tug_like"
    )


def closest_encounters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest vessel pairs, which the search selects for validation."""
    return select_with_timestamps(
        Inputs(spark, data_dir, settings).closest(),
        *VESSEL_PAIR,
        "closeness_rank",
        "dist_km",
        "time_diff_sec",
        "collision_ts",
        "is_tug_like",
    )


def encounter_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionise each vessel pair's close pings into episodes and compute their durations."""
    return select_with_timestamps(
        context.find_episodes(_find_all_close_pairs(spark, data_dir, settings)),
        *VESSEL_PAIR,
        "episode_no",
        "start_ts",
        "end_ts",
        "duration_sec",
        "n_ping_pairs",
        "min_dist_km",
    )


def multi_vessel_situations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find groups of three or more vessels connected by close passes within ten minutes."""
    return networks.find_vessel_groups(_find_all_close_pairs(spark, data_dir, settings))


def block_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct ping with its spatiotemporal blocking keys."""
    blocked = tuning.with_blocks(Inputs(spark, data_dir, settings).denoised(), settings)
    return select_with_timestamps(
        blocked, *tuning.BLOCK_KEY, "mmsi", "ts", "lat", "lon", "copies"
    )


def block_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ping comparisons in each spatiotemporal block shared by multiple vessels."""
    return tuning.profile_blocks(Inputs(spark, data_dir, settings).denoised(), settings)


def blocking_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute close-pair recall for each of the four blocking modes."""
    return tuning.compute_blocking_recall(
        Inputs(spark, data_dir, settings).tracks, settings
    )


def proximity_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count candidates across a range of distance and time thresholds."""
    return tuning.sweep_thresholds(Inputs(spark, data_dir, settings).tracks)


def text_rule_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List vessels matching the ferry and tug keywords, exposing partial-word matches."""
    return tuning.find_keyword_matches(Inputs(spark, data_dir, settings).denoised())


def track_crossings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find track intersections that two vessels pass within ten minutes of each other."""
    return select_with_timestamps(
        kinematics.find_crossings(
            Inputs(spark, data_dir, settings).denoised(), settings
        ),
        *VESSEL_PAIR,
        "leg_ts_a",
        "leg_ts_b",
        "lat",
        "lon",
        "fraction_a",
        "fraction_b",
        "lag_sec",
    )


def predicted_close_approaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the minutes at which a pair's predicted closest approach is dangerously close."""
    approaches = kinematics.predict_close_approaches(
        Inputs(spark, data_dir, settings).minutes(), settings
    )
    return select_with_timestamps(
        approaches, *VESSEL_PAIR, "minute_ts", "range_km", "tcpa_sec", "dcpa_km"
    )


def nearest_vessel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each moving vessel's nearest neighbour and neighbour count per minute."""
    positions = (
        Inputs(spark, data_dir, settings).minutes().select("mmsi", "t", "lat", "lon")
    )
    neighbours = kinematics.find_nearest_neighbours(materialize(positions, "minutes"))
    return select_with_timestamps(
        neighbours, "mmsi", "minute_ts", "n_neighbors", "nearest_mmsi", "nearest_km"
    )


def _find_all_close_pairs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    tracks = Inputs(spark, data_dir, settings).tracks
    return pairing.close_pairs(tracks, replace(settings, cell_rule="any"))
