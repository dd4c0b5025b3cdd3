"""Profile the raw feed by file, day and transmitter."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from searoom.functions.clock import (
    HOUR,
    time_bucket,
    build_date_range,
    parse_report_time,
    utc_day,
)
from searoom.functions.ids import classify_mmsi
from searoom.operators.copies import deduplicate_with_counts
from searoom.settings import DEFAULTS, Settings


def profile_files(raw_df: DataFrame) -> DataFrame:
    """Compute row counts, distinct row counts and report timeliness per ``file_day``."""
    return (
        deduplicate_with_counts(raw_df, raw_df.columns)
        .withColumn("t", parse_report_time("`timestamp`"))
        .withColumn("report_day", utc_day("t"))
        .groupBy("file_day")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("count(*) AS n_distinct_rows"),
            expr("sum(if(t IS NULL, copies, 0)) AS n_no_time"),
            expr("sum(if(report_day < file_day, copies, 0)) AS n_late"),
            expr("sum(if(report_day = file_day, copies, 0)) AS n_same_day"),
            expr("sum(if(report_day > file_day, copies, 0)) AS n_early"),
            expr("timestamp_seconds(min(t)) AS first_ts"),
            expr("timestamp_seconds(max(t)) AS last_ts"),
        )
    )


def compute_day_coverage(
    parsed_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each day in the period, count rows by file date, rows by event date and hours covered."""
    hourly_counts = parsed_df.groupBy(
        "file_day", time_bucket("t", HOUR).alias("hour")
    ).count()
    daily_counts = (
        hourly_counts.withColumn("dated", utc_day(f"hour * {HOUR}"))
        .selectExpr(
            "stack(2, file_day, count, 0L, NULL, dated, 0L, count, hour)"
            " AS (report_day, n_file_rows, n_dated_rows, hour)"
        )
        .groupBy("report_day")
        .agg(
            expr("sum(n_file_rows) AS n_file_rows"),
            expr("sum(n_dated_rows) AS n_dated_rows"),
            expr("count(DISTINCT hour) AS n_hours"),
        )
    )
    days = build_date_range(
        parsed_df.sparkSession, settings.first_day, settings.last_day, "report_day"
    )
    return (
        days.join(daily_counts, "report_day", "left")
        .fillna(0)
        .selectExpr(
            "report_day",
            "n_file_rows",
            "n_file_rows = 0 AS is_missing",
            "n_dated_rows",
            "n_hours",
        )
    )


def count_by_transmitter_class(parsed_df: DataFrame) -> DataFrame:
    """Count rows and distinct ids per MMSI class. Classification runs once per id, not per row."""
    class_counts = (
        parsed_df.groupBy("mmsi")
        .count()
        .groupBy(classify_mmsi("mmsi").alias("id_class"))
        .agg(F.sum("count").alias("n_rows"), count("mmsi").alias("n_ids"))
    )
    # There are only eleven classes, so a single-partition window is safe.
    global_window = Window.partitionBy()
    return class_counts.withColumn(
        "row_share", col("n_rows") / F.sum("n_rows").over(global_window)
    )


def find_heavy_transmitters(
    parsed_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the ids, valid or not, that account for at least ``min_share`` of rows with an id.

    Partial aggregation before the shuffle makes exact counting as cheap as a sketch. At most
    1 / ``min_share`` ids can qualify, so only that many rows plus the grand total are moved to a
    single partition.
    """
    top_counts = (
        parsed_df.filter("mmsi IS NOT NULL")
        .rollup("mmsi")
        .agg(expr("count(*) AS n_rows"))
        .orderBy(desc("n_rows"), "mmsi")
        .limit(math.ceil(1 / min_share) + 1)
    )
    return top_counts.withColumn(
        "total_rows", F.max("n_rows").over(Window.partitionBy())
    ).filter(f"mmsi IS NOT NULL AND n_rows >= {min_share} * total_rows")
