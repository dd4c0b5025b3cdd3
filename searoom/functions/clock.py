"""Date and time helpers that use epoch seconds to stay independent of the session time zone."""

import re
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = date(1970, 1, 1)
_TS_IN_NAME = re.compile(r"(?<![a-z])ts(?![a-z])")
_ISO_FORM = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"


def day_start_epoch(day: date, days_later: int = 0) -> int:
    """Return the start of a UTC day in epoch seconds, offset by ``days_later`` days."""
    return ((day - _EPOCH).days + days_later) * DAY


def expand_dates(days: set[date], days_before: int, days_after: int) -> set[date]:
    """Expand ``days`` to include the given number of days before and after each date."""
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-days_before, days_after + 1)
    }


def split_into_batches(days: set, n_batches: int) -> list[list]:
    """Sort ``days`` and split them into at most ``n_batches`` batches of roughly equal size."""
    sorted_days = sorted(days)
    boundaries = sorted(
        {len(sorted_days) * i // n_batches for i in range(n_batches + 1)}
    )
    return [sorted_days[start:end] for start, end in pairwise(boundaries)] or [[]]


def collect_distinct_dates(df: DataFrame, col_name: str) -> set[date]:
    """Collect a date column's distinct values. Low cardinality makes this safe on large inputs."""
    return {row[0] for row in df.select(col_name).distinct().collect()}


def build_date_range(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Return one row per date in the inclusive range, in a column named ``col_name``."""
    epoch_days_df = spark.range(
        (start_date - _EPOCH).days, (end_date - _EPOCH).days + 1, numPartitions=1
    )
    return epoch_days_df.selectExpr(f"date_from_unix_date(int(id)) AS {col_name}")


def time_bucket(t: str, bucket_sec: int) -> Column:
    """Return the index of the fixed-width time bucket containing epoch second ``t``."""
    return expr(f"floor(({t}) / {bucket_sec})")


def time_bucket_start(t: str, bucket_sec: int) -> Column:
    """Return the start of the fixed-width time bucket containing ``t``, in epoch seconds."""
    return expr(f"floor(({t}) / {bucket_sec}) * {bucket_sec}")


def utc_day(t: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(int(floor(({t}) / {DAY})))")


def parse_report_time(text: str) -> Column:
    """Parse a strict dd/MM/yyyy HH:mm:ss UTC string to epoch seconds, or null if invalid."""
    parsed = f"try_to_timestamp(concat({text}, 'Z'), 'dd/MM/yyyy HH:mm:ssX')"
    # The format pattern alone would accept signed years and year 0.
    has_valid_year = f"octet_length({text}) = 19 AND NOT contains({text}, '/0000')"
    return expr(f"if({has_valid_year}, unix_seconds({parsed}), NULL)")


def parse_iso_time(text: str) -> Column:
    """Parse an ISO timestamp (UTC unless it has an offset) to epoch seconds, or null if invalid."""
    with_timezone = (
        f"concat(replace({text}, 'T', ' '), if(length({text}) = 19, 'Z', ''))"
    )
    parsed = expr(
        f"unix_seconds(try_to_timestamp({with_timezone}, 'yyyy-MM-dd HH:mm:ssXXX'))"
    )
    return when(col(text).rlike(_ISO_FORM), parsed)


def select_with_timestamps(df: DataFrame, *col_names: str) -> DataFrame:
    """Select columns, deriving each missing timestamp from the matching epoch-seconds column.

    ``ts`` comes from ``t``, ``ts_a`` from ``t_a``, ``start_ts`` from ``start_t`` and so on.
    """
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            (
                name
                if name in existing_cols
                else f"timestamp_seconds({_TS_IN_NAME.sub('t', name)}) {name}"
            )
            for name in col_names
        )
    )
