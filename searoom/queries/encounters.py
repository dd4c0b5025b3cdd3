"""Queries for encounter features, validation, scoring and context."""

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import select_with_timestamps
from searoom.operators import (
    context,
    kinematics,
    maps,
    reports,
    tips,
    validation,
    windows,
)
from searoom.operators.copies import expand_duplicates
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.reports import FEATURE_COLUMNS, TIER_COLUMNS
from searoom.plans.search import store_map_tracks
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.store import Store


def encounter_window_pings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both vessels' pings in each encounter window, labelled by phase (pre, near, post)."""
    inputs = Inputs(spark, data_dir, settings)
    pings = expand_duplicates(
        windows.get_window_pings(inputs.encounters, inputs.tracks, settings)
    )
    return select_with_timestamps(
        pings, *VESSEL_PAIR, "side", "ts", "dt_sec", "phase", "lat", "lon", "sog"
    )


def encounter_phase_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each vessel's mean position and speed per encounter phase (pre, near, post)."""
    inputs = Inputs(spark, data_dir, settings)
    return windows.compute_phase_means(
        windows.compute_window_sums(inputs.encounters, inputs.tracks, settings)
    )


def encounter_movement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each vessel's distance and speed in the 20-minute window around each encounter."""
    inputs = Inputs(spark, data_dir, settings)
    return windows.summarise_movement(
        windows.compute_window_sums(inputs.encounters, inputs.tracks, settings)
    )


def encounter_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute vessel separation per encounter phase and its rate of change."""
    return (
        Inputs(spark, data_dir, settings)
        .validated()
        .select(*VESSEL_PAIR, *FEATURE_COLUMNS)
    )


def encounter_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validation flags for each encounter."""
    return (
        Inputs(spark, data_dir, settings)
        .validated(details=())
        .select(
            *VESSEL_PAIR,
            "both_moving",
            "always_close",
            "enough_track_context",
            "has_approach",
            "has_divergence",
            "very_close",
            "plausible_relative_motion",
            "near_consistent",
            "post_condition",
            "post_impact_anomaly",
        )
    )


def encounter_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each encounter's collision score and its components."""
    validated = Inputs(spark, data_dir, settings).validated(details=())
    return validated.select(
        *VESSEL_PAIR, *validation.SCORE_COMPONENTS, "validation_score"
    )


def encounter_tiers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each encounter's tier. The stored table also includes features, flags and scores."""
    validated = Inputs(spark, data_dir, settings).validated()
    timestamped = select_with_timestamps(validated, *validated.columns, "collision_ts")
    return (
        Store(spark, output_dir)
        .replace("validated_encounters", timestamped)
        .select(*TIER_COLUMNS)
    )


def validation_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count encounters per tier and per failed check, overall and among the closest pairs."""
    inputs = Inputs(spark, data_dir, settings)
    ranks = inputs.closest().select(*VESSEL_PAIR, "closeness_rank")
    ranked = inputs.validated(details=()).join(ranks, list(VESSEL_PAIR), "left")
    counts = validation.count_rejection_reasons(
        ranked, subset="closeness_rank IS NOT NULL"
    )
    return counts.withColumnRenamed("n_in_subset", "n_closest_pairs")


def encounter_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return metrics for the 50 top-scoring validated pairs, to help debug a suspect result."""
    inputs = Inputs(spark, data_dir, settings)
    return reports.build_diagnostics(
        validation.validate(inputs.closest(), inputs.tracks, settings)
    )


def daily_review_shortlist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each day's ten most collision-like encounters, partitioned by day."""
    validated = Inputs(spark, data_dir, settings).validated(
        details=("name_a", "name_b")
    )
    shortlist = reports.build_daily_shortlist(validated)
    return Store(spark, output_dir).replace("shortlist", shortlist, by="event_day")


def encounter_map_frames(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each encounter's map frame (markers and extent) and both projected tracks."""
    inputs = Inputs(spark, data_dir, settings)
    store = Store(spark, output_dir)
    with store.transaction():
        map_tracks = store_map_tracks(
            store, inputs.encounters, inputs.tracks, settings, VESSEL_PAIR
        )
        frames = maps.build_map_frames(
            inputs.encounters, inputs.tracks, settings, map_tracks
        )
        return store.replace("frames", frames)


def encounter_geojson(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a GeoJSON document per qualifying encounter, with its result record and both tracks."""
    inputs = Inputs(spark, data_dir, settings)
    map_tracks = maps.build_map_tracks(
        inputs.qualifying, inputs.tracks, settings, VESSEL_PAIR
    )
    return maps.geojson(
        reports.format_result_records(inputs.qualifying), map_tracks, VESSEL_PAIR
    )


def encounter_geometry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each encounter as head-on, crossing or same-way from the approach courses."""
    validated = Inputs(spark, data_dir, settings).validated(details=())
    classified = context.with_geometry(validated, settings)
    return classified.select(
        *VESSEL_PAIR, "course_a", "course_b", "angle_deg", "meeting_kind"
    )


def interpolated_closest_approach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's closest point of approach, interpolating between reports."""
    inputs = Inputs(spark, data_dir, settings)
    approaches = kinematics.with_closest_approach(
        inputs.encounters, inputs.tracks, settings
    )
    return select_with_timestamps(
        approaches.withColumnRenamed("dist_km", "reported_km"),
        *VESSEL_PAIR,
        "n_seconds",
        "closest_km",
        "closest_ts",
        "reported_km",
    )


def encounter_aftermath(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify vessels as silent, stopped, slowed or continuing after each qualifying encounter."""
    inputs = Inputs(spark, data_dir, settings)
    return select_with_timestamps(
        context.classify_aftermath(inputs.qualifying, inputs.typed(), settings),
        *VESSEL_PAIR,
        "side",
        "n_reports",
        "n_moving",
        "n_fast",
        "outcome",
        "next_heard_ts",
    )


def encounter_witnesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find other vessels within one nautical mile of each qualifying encounter."""
    inputs = Inputs(spark, data_dir, settings)
    return context.find_witnesses(inputs.qualifying, inputs.tracks, settings)


def verify_tips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the MMSIs and timestamps of external tips, then match to tracks and score them."""
    inputs = Inputs(spark, data_dir, settings)
    verified = tips.verify(inputs.table("encounter_tips"), inputs.tracks, settings)
    return select_with_timestamps(
        verified,
        "tip_id",
        "status",
        "collision_ts",
        "dist_km",
        "validation_score",
        "tier",
    )


def tip_trajectories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return 20-minute tracks for the vessels in each tip, regardless of its timestamp format."""
    inputs = Inputs(spark, data_dir, settings)
    pings = expand_duplicates(
        tips.get_tip_pings(inputs.table("encounter_tips"), inputs.tracks, settings)
    )
    return select_with_timestamps(
        pings, "tip_id", "mmsi", "ts", "dt_sec", "lat", "lon", "sog"
    )
