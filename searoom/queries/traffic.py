"""Aggregate queries for traffic statistics, vessel risk and encounter hotspots."""

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import select_with_timestamps
from searoom.operators import areas, networks, pairing, traffic, vessels
from searoom.operators.tracks import with_sailed_km
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.store import Store


def traffic_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate moving traffic by day and ship type, with subtotals and a grand total."""
    return traffic.rollup(Inputs(spark, data_dir, settings).denoised())


def watch_area_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each vessel's visits to each watch area (a circular geofence)."""
    inputs = Inputs(spark, data_dir, settings)
    visits = areas.find_area_visits(inputs.denoised(), inputs.table("watch_areas"))
    return select_with_timestamps(
        visits, "area_id", "mmsi", "start_ts", "end_ts", "n_pings", "mean_sog"
    )


def vessel_risk_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank vessels by collision-like encounters, relative to distance sailed."""
    inputs = Inputs(spark, data_dir, settings)
    return vessels.rank_vessels_by_risk(
        with_sailed_km(inputs.tracks, settings), inputs.validated()
    )


def encounter_rate_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalise encounter counts by traffic per cell to distinguish risky areas from busy ones."""
    inputs = Inputs(spark, data_dir, settings)
    return traffic.compute_encounter_rates(
        inputs.tracks, inputs.validated(details=()), settings
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge adjacent cells with high encounter counts into hotspot regions."""
    tracks = Inputs(spark, data_dir, settings).tracks
    return networks.find_hotspots(pairing.find_encounters(tracks, settings), settings)


def encounter_centrality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each vessel's PageRank in the encounter graph."""
    tracks = Inputs(spark, data_dir, settings).tracks
    return networks.centrality(pairing.find_encounters(tracks, settings))


def approx_distinct_vessels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct vessels per grid square, by day and overall, from stored daily sketches."""
    sketches = traffic.build_vessel_sketches(Inputs(spark, data_dir, settings).pings())
    stored_sketches = Store(spark, output_dir).replace("sketches", sketches)
    return traffic.estimate_vessels_by_day_and_overall(stored_sketches)


def approx_motion_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate speed and reporting interval quantiles per ship type, for tuning thresholds."""
    return traffic.estimate_motion_quantiles(Inputs(spark, data_dir, settings).pings())
