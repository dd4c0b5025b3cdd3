"""Ping tables for downstream consumers: one row per report, partitioned by day."""

import logging

from pyspark.sql import DataFrame

from searoom.functions.clock import select_with_timestamps, utc_day
from searoom.operators import screening
from searoom.operators.copies import expand_duplicates
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize, scratch_scope
from searoom.sources.store import Store

log = logging.getLogger(__name__)

STORED_PING_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "name", "ship_type")


def store_pings(store: Store, name: str, pings: DataFrame) -> DataFrame:
    """Overwrite a table with ``pings``, partitioned by UTC day, and return it."""
    with_day = select_with_timestamps(
        pings.withColumn("day", utc_day("t")), *STORED_PING_COLUMNS, "day"
    )
    return store.replace(name, with_day, by="day").drop("day")


def store_denoised(
    raw: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write non-spike pings to ``denoised_pings`` and record the ``spikes_removed`` count."""
    with scratch_scope(), store.transaction():
        screened = materialize(screening.screen_reports(raw, settings), "screened")
        stored = store_pings(
            store,
            "denoised_pings",
            expand_duplicates(screening.extract_tracks(screened)),
        )
        store.notes["spikes_removed"] = screened.filter("reason = 'spike'").count()
    log.info("%(spikes_removed)d spikes removed", store.notes)
    return stored
