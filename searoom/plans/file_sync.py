"""Incrementally sync a store of daily files from a log of delivery attempts.

The store holds at most one delivery per day. An unforced attempt is skipped if its day already has
a delivery. Otherwise a complete attempt overwrites the day, and an incomplete one leaves it empty.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from searoom.functions.clock import build_date_range, collect_distinct_dates
from searoom.functions.planning import broadcast_if_small
from searoom.settings import DEFAULTS, Settings
from searoom.sources.csv_files import CsvFolder, read_csv_folder, write_csv_folder
from searoom.sources.store import Store

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("delivered_at", "delivery_id")


def with_outcome(
    deliveries: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Add each attempt's ``outcome`` (stored, skipped or failed) and the current flag ``is_held``.

    A forced attempt resets its day and starts a new segment (``era``) of that day's history. In
    each segment the first complete attempt is stored, earlier ones fail and later ones are skipped.
    """
    day_window = Window.partitionBy("file_day").orderBy(*order)
    segment_window = Window.partitionBy("file_day", "era").orderBy(*order)
    already_stored = (
        count_if("complete").over(
            segment_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    is_latest_segment = col("era") == F.max("era").over(Window.partitionBy("file_day"))
    outcome = (
        when(already_stored, "skipped")
        .when(col("complete"), "stored")
        .otherwise("failed")
    )
    return (
        deliveries.withColumn("era", count_if("forced").over(day_window))
        .withColumn("outcome", outcome)
        .withColumn("is_held", is_latest_segment & (col("outcome") == "stored"))
        .drop("era")
    )


def load_current_deliveries(
    store: Store, deliveries: DataFrame, lines: DataFrame
) -> CsvFolder:
    """Write each day's current delivery as a CSV file and read the folder back.

    Text is read verbatim, so exactly the files that pass ``audit_headers`` are loaded.
    """
    with store.new_folder("csv") as folder:
        write_csv_folder(with_outcome(deliveries).filter("is_held"), lines, folder)
    return read_csv_folder(store.spark, folder, verbatim=True)


def sync(store: Store, deliveries: DataFrame, lines: DataFrame) -> None:
    """Apply the attempts not yet recorded in ``journal`` to the store's ``lines`` table.

    Only changed day partitions are overwritten, and only with their final contents.
    """
    sync_no = store.notes.get("syncs", 0) + 1
    attempts = deliveries.withColumn("sync_no", lit(sync_no))
    if "journal" in store:
        applied = store.read("journal").select(*attempts.columns)
        attempts = attempts.join(applied, "delivery_id", "anti")
        if attempts.isEmpty():
            log.info("no new deliveries")
            return
        attempts = attempts.unionByName(applied)

    with store.transaction():
        journal = store.replace(
            "journal", with_outcome(attempts, ["sync_no", *ARRIVAL_ORDER])
        )
        changes = journal.filter(f"sync_no = {sync_no} AND outcome <> 'skipped'")
        changed_days = collect_distinct_dates(changes, "file_day")
        current = broadcast_if_small(
            changes.filter("is_held").select("delivery_id", "file_day")
        )
        store.replace(
            "lines",
            lines.join(current, "delivery_id"),
            by="file_day",
            only=changed_days,
        )
        store.notes["syncs"] = sync_no
    log.info("%d days changed", len(changed_days))


def get_day_status(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each day's current delivery, line count and attempt counts by outcome.

    Covers every day in the configured period and any other day with a delivery attempt.
    """
    attempt_stats = (
        store.read("journal")
        .groupBy("file_day")
        .agg(
            expr("max(delivery_id) FILTER (WHERE is_held) AS held_delivery_id"),
            *(
                expr(f"count_if(outcome = '{o}') AS n_{o}")
                for o in ("stored", "skipped", "failed")
            ),
        )
    )
    line_counts = (
        store.read("lines").groupBy("file_day").agg(expr("count(*) AS n_lines"))
    )
    count_columns = ["n_lines", "n_stored", "n_skipped", "n_failed"]
    return (
        build_date_range(store.spark, settings.first_day, settings.last_day, "file_day")
        .join(attempt_stats.join(line_counts, "file_day", "left"), "file_day", "full")
        .fillna(0, count_columns)
        .selectExpr(
            "file_day",
            "held_delivery_id",
            "held_delivery_id IS NULL is_missing",
            *count_columns,
        )
    )
