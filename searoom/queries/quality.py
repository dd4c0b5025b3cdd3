"""Data quality queries: parsing and cleaning raw reports, and profiling transmitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searoom.functions.clock import select_with_timestamps
from searoom.operators import cleaning, feed_profile, screening, spikes, vessels
from searoom.plans.pings import store_pings
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.store import Store
from searoom.sources.tables import read_reports

# Default substrings for the vessel name search, including transliterations of a Danish letter.
NAME_FRAGMENTS = ("scot", "karin", "høj", "hoej", "hoj")


def typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw reports into typed columns; unparseable values become null."""
    return select_with_timestamps(
        Inputs(spark, data_dir).typed(),
        "mmsi",
        "ts",
        "lat",
        "lon",
        "sog",
        "type_of_mobile",
        "navigational_status",
        "name",
        "ship_type",
        "file_day",
    )


def clean_pings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid reports from moving vessels in the search period and area, partitioned by day."""
    pings = Inputs(spark, data_dir, settings).pings()
    return store_pings(Store(spark, output_dir), "clean_pings", pings)


def rejection_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows removed by each cleaning rule and the spike rule in a single pass."""
    return screening.build_rejection_funnel(
        screening.screen_reports(read_reports(spark, data_dir), settings)
    )


def rejected_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine rejected reports with all their rule violations, partitioned by reason."""
    rejected = cleaning.get_rejected_reports(read_reports(spark, data_dir), settings)
    return (
        Store(spark, output_dir)
        .replace("quarantine", rejected, by="reason")
        .select(
            "file_day",
            "mmsi",
            "timestamp",
            "latitude",
            "longitude",
            "sog",
            "type_of_mobile",
            "navigational_status",
            "reason",
            "all_reasons",
        )
    )


def transmitter_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed by transmitter class, derived from MMSI ranges."""
    return feed_profile.count_by_transmitter_class(Inputs(spark, data_dir).typed())


def approx_heavy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: MMSIs that account for at least 0.1% of the raw feed."""
    heavy_hitters = feed_profile.find_heavy_transmitters(
        Inputs(spark, data_dir).typed()
    )
    return heavy_hitters.withColumnRenamed("n_rows", "approx_rows")


def name_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    fragments: Sequence[str] = NAME_FRAGMENTS,
) -> DataFrame:
    """Search cleaned pings by vessel name; return MMSIs, ping counts, time ranges and extents."""
    return vessels.search_names(Inputs(spark, data_dir, settings).pings(), fragments)


def same_second_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find seconds with multiple reports from one vessel, at duplicate or conflicting positions."""
    seconds = vessels.find_multi_report_seconds(
        Inputs(spark, data_dir, settings).pings()
    )
    return select_with_timestamps(
        seconds, "mmsi", "ts", "n_pings", "n_positions", "spread_km"
    )


def vessel_name_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each MMSI's reported names with their validity intervals (SCD Type 2)."""
    history = vessels.build_name_history(
        Inputs(spark, data_dir, settings).pings()
    ).selectExpr(
        "mmsi",
        "version_no",
        "name",
        "timestamp_seconds(start_t) AS valid_from",
        "timestamp_seconds(next_start_t) AS valid_to",
        "n_seconds",
    )
    return Store(spark, output_dir).replace("name_history", history)


def vessel_data_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quality metrics per vessel: rejected rows, spikes, jumps and typical interval."""
    typed = Inputs(spark, data_dir).typed()
    flagged = cleaning.with_rejection_reason(
        typed, cleaning.build_rejection_rules(settings)
    )
    flagged = materialize(flagged.select(*cleaning.PING_COLUMNS, "reason"), "judged")
    tracks = spikes.denoise(flagged.filter("reason IS NULL"), settings)
    return vessels.compute_data_quality(flagged, tracks, settings)
