"""Queries for daily file ingestion, header validation and profiling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import cleaning, feed_profile
from searoom.plans import file_sync
from searoom.settings import DEFAULTS, Settings
from searoom.sources.csv_files import audit_headers
from searoom.sources.store import Store
from searoom.sources.tables import read_deliveries, read_reports

log = logging.getLogger(__name__)


def sync_daily_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply all delivery attempts to the daily file store and return each day's status."""
    store = Store(spark, output_dir)
    file_sync.sync(store, *read_deliveries(spark, data_dir))
    return file_sync.get_day_status(store, settings)


def load_csv_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load current CSV files as strings with normalised column names, partitioned by day."""
    store = Store(spark, output_dir)
    files = file_sync.load_current_deliveries(store, *read_deliveries(spark, data_dir))
    with store.transaction():
        raw = store.replace("raw", files.reports, by="file_day")
        store.notes |= {
            "files": len(files.loaded),
            "rows": raw.count(),
            "refused": files.refused,
        }
    log.info("%(rows)d rows loaded from %(files)d files", store.notes)
    return raw


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's normalised column names and whether it can be loaded."""
    deliveries, lines = read_deliveries(spark, data_dir)
    return (
        audit_headers(deliveries)
        .join(lines.groupBy("delivery_id").count(), "delivery_id", "left")
        .selectExpr(
            "delivery_id",
            "array_join(names, ',') AS column_names",
            "missing_required",
            "missing_optional",
            "has_clash",
            "is_usable",
            "coalesce(count, 0) AS n_lines",
        )
    )


def day_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each day's file is present and how many hours of the day have reports."""
    return feed_profile.compute_day_coverage(
        cleaning.parse_reports(read_reports(spark, data_dir)), settings
    )


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, exact duplicates, unparseable timestamps and late or early rows per file."""
    return feed_profile.profile_files(read_reports(spark, data_dir))
