"""Per-vessel track queries: legs, spikes, voyages, gaps, stops, simplification and resampling."""

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import select_with_timestamps
from searoom.operators import areas, legs, spikes, stabilise, tracks
from searoom.operators.simplify import simplify
from searoom.operators.untangle import separate_tracks
from searoom.plans.pings import store_denoised, store_pings
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.store import Store
from searoom.sources.tables import read_reports

_SPAN_COLUMNS = ("start_ts", "end_ts")
_POSITION_COLUMNS = ("lat", "lon")


def neighbor_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute distance, time and speed from each ping to its two neighbours, and between them."""
    reports = legs.compute_report_legs(Inputs(spark, data_dir, settings).pings())
    metric_columns = (
        f"{leg}_{unit}" for unit in ("km", "sec", "knots") for leg in legs.LEG_PREFIXES
    )
    return select_with_timestamps(
        reports, "mmsi", "seq", "ts", *_POSITION_COLUMNS, *metric_columns
    )


def gps_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect GPS spikes with the two-sided spike rule and label each with its spike kind."""
    pings = Inputs(spark, data_dir, settings).pings()
    numbered = legs.with_sequence_numbers(pings, only=spikes.has_no_valid_leg(settings))
    spike_pings = spikes.with_spike_kind(numbered, settings).filter(
        "spike_kind IS NOT NULL"
    )
    return select_with_timestamps(
        legs.with_legs(spike_pings),
        "mmsi",
        "seq",
        "ts",
        *_POSITION_COLUMNS,
        "prev_km",
        "next_km",
        "spike_kind",
    )


def denoised_pings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned pings with spikes removed, partitioned by day."""
    return store_denoised(
        read_reports(spark, data_dir), Store(spark, output_dir), settings
    )


def denoise_until_stable(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove spikes iteratively, write the remaining pings and return those removed per pass."""
    pings = materialize(Inputs(spark, data_dir, settings).pings(), "pings")
    store = Store(spark, output_dir)
    with store.transaction():
        removed = store.replace(
            "removed", stabilise.find_spikes_iteratively(pings, settings)
        )
        store_pings(store, "stable_pings", stabilise.remove_spikes(pings, removed))
    return select_with_timestamps(
        removed, "mmsi", "ts", *_POSITION_COLUMNS, "pass_no", "spike_kind"
    )


def displaced_position_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find short runs of displaced fixes, which pass the spike rule and cause false encounters."""
    runs = spikes.find_displaced_runs(
        Inputs(spark, data_dir, settings).pings(), settings
    )
    return select_with_timestamps(
        runs, "mmsi", "first_seq", *_SPAN_COLUMNS, "n_pings", "jump_km"
    )


def split_shared_mmsi_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split reports into physically plausible tracks to separate vessels that share an MMSI."""
    split_tracks = separate_tracks(Inputs(spark, data_dir, settings).pings(), settings)
    return select_with_timestamps(
        split_tracks, "mmsi", "track_no", *_SPAN_COLUMNS, "n_fixes", "length_km"
    )


def voyages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split tracks into voyages at long gaps and summarise endpoints, distance and mean speed."""
    return select_with_timestamps(
        tracks.summarise_voyages(
            Inputs(spark, data_dir, settings).denoised(), settings
        ),
        "mmsi",
        "voyage_no",
        *_SPAN_COLUMNS,
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "n_pings",
        "mean_sog",
        "sailed_km",
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in each track, distinguishing missing reports from those removed by cleaning."""
    inputs = Inputs(spark, data_dir, settings)
    return tracks.find_reporting_gaps(inputs.denoised(), inputs.typed(), settings)


def resampled_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample all tracks to aligned one-minute intervals."""
    resampled = (
        Inputs(spark, data_dir, settings).minutes().withColumnRenamed("t", "minute_t")
    )
    return select_with_timestamps(
        resampled, "mmsi", "minute_ts", *_POSITION_COLUMNS, "is_observed"
    )


def simplified_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simplify tracks for storage and maps, with at most 50 metres of error at any report."""
    simplified = simplify(Inputs(spark, data_dir, settings).tracks)
    return select_with_timestamps(
        simplified, "mmsi", "ts", "voyage_no", *_POSITION_COLUMNS
    )


def vessel_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group moored, anchored and slow reports into stops, matched to a harbour or anchorage."""
    inputs = Inputs(spark, data_dir, settings)
    stops = materialize(tracks.find_stops(inputs.typed(), settings), "stops")
    stops_with_area = areas.with_berth(stops, inputs.table("watch_areas"))
    return select_with_timestamps(
        stops_with_area,
        "mmsi",
        *_SPAN_COLUMNS,
        "n_reports",
        *_POSITION_COLUMNS,
        "area_id",
    )


def sudden_slowdowns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect sharp speed drops on any track, even if the other vessel involved sent no reports."""
    slowdowns = tracks.find_slowdowns(
        Inputs(spark, data_dir, settings).denoised(), settings
    )
    return select_with_timestamps(
        slowdowns,
        "mmsi",
        *_SPAN_COLUMNS,
        "n_points",
        *_POSITION_COLUMNS,
        "sog_before",
        "sog_after",
    )
