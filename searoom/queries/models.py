"""Queries that train, save and apply models."""

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import select_with_timestamps
from searoom.learning import anomalies, collisions, forecast, lanes, routes, ship_types
from searoom.operators.context import with_geometry
from searoom.operators.kinematics import compute_minute_velocities
from searoom.operators.reports import TIER_COLUMNS
from searoom.operators.tracks import resample, summarise_voyages
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.store import Store


def collision_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on earlier reviews and predict each labelled encounter's collision probability."""
    inputs = Inputs(spark, data_dir, settings)
    reviews = inputs.table("encounter_reviews")
    return collisions.train_and_score(
        reviews, inputs.denoised(), Store(spark, output_dir)
    )


def tier_verdict_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate how well the rule-based tiers identify encounters labelled as collisions."""
    inputs = Inputs(spark, data_dir, settings)
    cases = collisions.labelled_cases(inputs.table("encounter_reviews"))
    return collisions.compute_tier_agreement(
        cases, inputs.validated(details=()), settings
    )


def ship_type_from_motion(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict ship type from motion features, including for vessels that do not report a type."""
    tracks = Inputs(spark, data_dir, settings).tracks
    return ship_types.train_and_predict(tracks, Store(spark, output_dir))


def position_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each vessel's predicted and actual positions at a ten-minute forecast horizon."""
    resampled = Inputs(spark, data_dir, settings).minutes()
    return forecast.train_and_forecast(resampled, Store(spark, output_dir))


def route_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster voyages into routes by endpoints and compute each voyage's offset from its route."""
    voyages = summarise_voyages(Inputs(spark, data_dir, settings).denoised(), settings)
    return routes.cluster_routes(voyages, Store(spark, output_dir), settings=settings)


def track_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each ten-minute track window against the baseline for its location and ship type."""
    velocities = compute_minute_velocities(Inputs(spark, data_dir, settings).minutes())
    observations = materialize(
        anomalies.add_behaviour_bins(velocities, settings), "behaviour"
    )
    baselines = Store(spark, output_dir).replace(
        "norms", anomalies.compute_baselines(observations)
    )
    return anomalies.score_time_windows(observations, baselines)


def shipping_lane_network(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer shipping lanes and junctions from tracks and write their cells and links."""
    velocities = compute_minute_velocities(Inputs(spark, data_dir, settings).minutes())
    return lanes.learn_network(velocities, Store(spark, output_dir), settings=settings)


def encounter_lane_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each encounter as a routine lane pass, in a lane, at a junction or off route."""
    inputs = Inputs(spark, data_dir, settings)
    cells = lanes.build_network_cells(
        compute_minute_velocities(resample(inputs.tracks, settings)), settings=settings
    )
    classified = lanes.classify_encounter_setting(
        with_geometry(inputs.validated(), settings), cells, settings=settings
    )
    return select_with_timestamps(
        classified, *TIER_COLUMNS, "meeting_kind", "element", "setting"
    )
