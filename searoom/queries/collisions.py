"""Variants of the search for the strongest collision-like encounter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searoom.functions.clock import (
    collect_distinct_dates,
    split_into_batches,
    select_with_timestamps,
)
from searoom.operators import reports
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.reports import PLACE_COLUMNS, VESSEL_COLUMNS
from searoom.plans import file_sync, variants
from searoom.plans.ledger import EncounterLedger
from searoom.plans.search import run_search, store_map_tracks
from searoom.plans.staged import StagedSearch
from searoom.plans.variants import PROFILE_SETTINGS, TIER_COUNTS
from searoom.queries.inputs import Inputs
from searoom.settings import DEFAULTS, Settings
from searoom.sources.store import Store
from searoom.sources.tables import read_deliveries, read_reports

_SELECTED_COLUMNS = (
    *VESSEL_PAIR,
    *PLACE_COLUMNS,
    "dist_km",
    "validation_score",
    "tier",
)


def collision_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the result record of the most collision-like encounter; empty if none qualifies."""
    return run_search(
        read_reports(spark, data_dir), Store(spark, output_dir), settings
    ).result


def selected_trajectory(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return both vessels' map tracks for ten minutes before and after the selected encounter."""
    store = Store(spark, output_dir)
    run_search(read_reports(spark, data_dir), store, settings)
    return store.read("tracks")


def collision_report_from_csv(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the search on the current deliveries, read as a folder of raw daily CSV files."""
    store = Store(spark, output_dir)
    csv_folder = file_sync.load_current_deliveries(
        store, *read_deliveries(spark, data_dir)
    )
    outcome = run_search(csv_folder.reports, store, settings)
    return outcome.result.select(
        *VESSEL_COLUMNS,
        *PLACE_COLUMNS,
        "dist_m",
        "validation_score",
        "tier",
        lit(outcome.counts["read"]).cast("long").alias("n_raw_rows"),
        lit(outcome.counts["pings"]).cast("long").alias("n_pings"),
    )


def collision_report_wide_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run two wider searches to follow up on a low-confidence result.

    The first searches across cell boundaries with more pairs; the second uses looser thresholds.
    """
    tracks = Inputs(spark, data_dir, settings).tracks
    results = variants.wide_search(tracks, settings)
    store = Store(spark, output_dir)
    with store.transaction():
        outcomes, selected = _store_outcomes(store, results, "search_mode")
        store_map_tracks(store, selected, tracks, settings, ("search_mode",))
    return select_with_timestamps(
        outcomes, "search_mode", *TIER_COUNTS, *_SELECTED_COLUMNS
    )


def collision_report_by_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the search for each set of flags and thresholds in ``run_profiles``."""
    inputs = Inputs(spark, data_dir, settings)
    results = variants.search_by_profile(
        inputs.tracks, inputs.table("run_profiles"), settings
    )
    profile_columns = ("profile_id", "profile_name")
    outcomes, _ = _store_outcomes(
        Store(spark, output_dir), results, *profile_columns, *PROFILE_SETTINGS
    )
    return select_with_timestamps(
        outcomes, *profile_columns, *TIER_COUNTS, *_SELECTED_COLUMNS
    )


def collision_report_by_area(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the search for all circular areas and periods in ``watch_areas`` at once."""
    inputs = Inputs(spark, data_dir, settings)
    results = variants.search_by_area(inputs.raw, inputs.table("watch_areas"), settings)
    outcomes, _ = _store_outcomes(Store(spark, output_dir), results, "area_id")
    return select_with_timestamps(
        outcomes, "area_id", "n_pings", "n_encounters", *_SELECTED_COLUMNS
    )


def staged_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stop a staged search after spike removal, resume it, and return the row count per stage."""
    return _stop_and_resume(
        read_reports(spark, data_dir), Store(spark, output_dir), settings
    )


def staged_run_from_csv(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Like ``staged_run_with_restart``, but read the current deliveries as CSV files."""
    store = Store(spark, output_dir)
    csv_folder = file_sync.load_current_deliveries(
        store, *read_deliveries(spark, data_dir)
    )
    return _stop_and_resume(csv_folder.reports, store, settings)


def merge_daily_encounters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    n_loads: int = 3,
) -> DataFrame:
    """Incrementally load daily files in batches and return each vessel pair's closest encounter."""
    raw = read_reports(spark, data_dir)
    ledger = EncounterLedger(Store(spark, output_dir), settings)
    for days in split_into_batches(collect_distinct_dates(raw, "file_day"), n_loads):
        ledger.load_days(raw, days)
    return select_with_timestamps(
        ledger.encounters(),
        *VESSEL_PAIR,
        *PLACE_COLUMNS,
        "dist_km",
        "time_diff_sec",
        "is_tug_like",
    )


def _stop_and_resume(raw: DataFrame, store: Store, settings: Settings) -> DataFrame:
    StagedSearch(raw, store, settings).run(until="denoised")
    resumed = StagedSearch(raw, Store(store.spark, store.root.path), settings)
    resumed.run()
    return resumed.summary()


def _store_outcomes(
    store: Store, results: DataFrame, *label_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``outcomes`` and ``result``, and return all outcomes and those with a selected pair."""
    with store.transaction():
        outcomes = store.replace("outcomes", results)
        selected = outcomes.filter("tier IS NOT NULL")
        store.replace(
            "result", reports.format_result_records(selected, also=label_columns)
        )
    return outcomes, selected
