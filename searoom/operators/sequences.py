"""Skew-resistant operators on ordered rows that avoid sending a whole key to one task.

A single transmitter can produce a third of the feed, so ``Window.partitionBy("mmsi")`` over pings
would stall a cluster. These operators partition each key's rows into time slices, process each
slice, and correct the slice boundaries using one or two rows per slice. Only those rows enter a
per-key window, so its size is bounded by the time range rather than by a vessel's report volume.
The results are identical to those of an unsliced window.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.functions.clock import HOUR, time_bucket, time_bucket_start
from searoom.operators.copies import deduplicate_with_counts

SLICE_SEC = HOUR
MAX_SLICE_ROWS = 1_000_000
# For DataFrames with at most one row per vessel and second, where longer slices are still small.
OVERLAPPING_SLICE_SEC = 6 * HOUR

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class AggregationSpec:
    """The columns to aggregate with sum, min and max when rows are merged."""

    sums: Sequence[str] = ()
    least: Sequence[str] = ()
    greatest: Sequence[str] = ()

    def aggregates(self) -> list[Column]:
        columns = {
            "sum": self.sums,
            "min": ("start_t", *self.least),
            "max": ("end_t", *self.greatest),
        }
        return [
            F.expr(f"{agg_func}({name}) AS {name}")
            for agg_func in columns
            for name in columns[agg_func]
        ]


def with_slices(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``slice``: ``t`` truncated to the hour, or ``t`` itself if that hour is skewed for the key.

    Intended for data where a key may have any number of rows per second. There is at most one
    skewed hour per ``MAX_SLICE_ROWS`` rows, which bounds the size of the broadcast.
    """
    skewed_hours, join_condition = _find_skewed_hours(rows, keys)
    slice_start = when(
        col("_flooded").isNull(), time_bucket_start("t", SLICE_SEC)
    ).otherwise(col("t"))
    flagged = rows.join(skewed_hours, join_condition, "left")
    return flagged.withColumn("slice", coalesce(slice_start, lit(0))).drop("_flooded")


def _find_skewed_hours(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the hashes of skewed (key, hour) groups and the condition that joins them to rows."""
    key_hour_hash = xxhash64(*keys, time_bucket_start("t", SLICE_SEC))
    # Summing ``copies`` lets this second read reuse the deduplication shuffle.
    row_count = F.sum("copies" if "copies" in rows.columns else lit(1)).alias("size")
    hourly_counts = rows.groupBy(key_hour_hash.alias("_flooded")).agg(row_count)
    skewed_hours = broadcast(
        hourly_counts.where(f"size > {MAX_SLICE_ROWS}").drop("size")
    )
    return skewed_hours, key_hour_hash == col("_flooded")


def deduplicate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order``, returning those columns with ``copies`` and ``slice``.

    Deduplication reuses the shuffle and sort that a window over the slices needs anyway. Only
    skewed hours are pre-aggregated. ``rows`` is read once to detect skewed hours, once for the
    other hours, and a third time if any are skewed. If ``rows`` is selected from a ``source`` whose
    keys and ``t`` are cheaper to read, the first read uses that instead.
    """
    columns = [*keys, *order]
    skewed_hours, join_condition = _find_skewed_hours(
        (rows if source is None else source)[[*keys, "t"]], keys
    )
    unskewed_rows, skewed_rows = (
        rows[columns].join(skewed_hours, join_condition, how)
        for how in ("anti", "semi")
    )
    hour_slice, second_slice = (
        coalesce(start, lit(0)) for start in (time_bucket_start("t", SLICE_SEC), "t")
    )
    sliced = unskewed_rows.withColumns(
        {"copies": lit(1).cast("long"), "slice": hour_slice}
    ).unionByName(
        deduplicate_with_counts(skewed_rows, columns).withColumn("slice", second_slice)
    )
    return merge_duplicate_rows(sliced, [*keys, "slice"], order)


def merge_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows on ``keys`` and ``order``, summing their ``copies``.

    Unlike ``groupBy``, this leaves the rows sorted for a window with the same keys and order.
    """
    # -0.0 equals 0.0, so add zero to normalize the sign regardless of which duplicate is kept.
    normalized = {
        name: col(name) + 0
        for name, dtype in rows[list(order)].dtypes
        if dtype == "double"
    }
    window = Window.partitionBy(*keys).orderBy(*order)
    dedup_columns = {
        "copies": F.sum("copies").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "_stays": rank().over(window) == row_number().over(window),
    }
    return (
        rows.withColumns(normalized)
        .withColumns(dedup_columns)
        .where("_stays")
        .drop("_stays")
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
    slices: Column | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Add ``prev_*`` (lag) and ``next_*`` (lead) columns per key, regardless of the time gap.

    ``order`` must be a total order within a key and begin with a column of epoch seconds. That
    column and ``values`` are taken from the adjacent rows. ``slices``, hourly by default, must be
    non-decreasing in ``order``. If ``needed``, a selective predicate on the new columns, is given,
    only matching rows and slice boundary rows are returned, and slices are sorted once, not twice.
    """
    t = order[0]
    offset_exprs = {
        (direction, name): offset_func(name)
        for direction, offset_func in (("prev", lag), ("next", lead))
        for name in (t, *values)
    }
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    slices = time_bucket(t, SLICE_SEC) if slices is None else slices
    sliced = rows.withColumn("_slice", slices).withColumns(
        {
            f"{direction}_{name}": expr.over(slice_window)
            for (direction, name), expr in offset_exprs.items()
        }
    )

    is_boundary = F.expr(f"prev_{t} IS NULL OR next_{t} IS NULL")
    has_neighbour = {
        direction: F.expr(f"{direction}_{t} IS NOT NULL")
        for direction in ("prev", "next")
    }
    interior_keys = [] if needed is None else [when(~is_boundary, col("_slice"))]
    boundary_window = Window.partitionBy(*keys, *interior_keys).orderBy(*order)
    corrected_columns = {
        f"{direction}_{name}": when(
            has_neighbour[direction], col(f"{direction}_{name}")
        ).otherwise(expr.over(boundary_window))
        for (direction, name), expr in offset_exprs.items()
    }
    if needed is not None:
        return (
            sliced.where(is_boundary | needed)
            .withColumns(corrected_columns)
            .drop("_slice")
        )
    boundary_rows = sliced.where(is_boundary).withColumns(corrected_columns)
    return sliced.where(~is_boundary).unionByName(boundary_rows).drop("_slice")


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amount: Column,
    name: str,
    slices: Column | None = None,
) -> DataFrame:
    """Add column ``name``: the running total of ``amount`` per key, including the current row.

    ``slices`` must be non-decreasing in ``order``. By default, slices come from the first order
    column, which must be epoch seconds. Keys must not be null. ``rows`` is read twice.
    """
    if slices is None:
        # A nullable join key would add a null filter to one of the two reads, preventing them
        # from reusing the same upstream computation.
        slices = coalesce(time_bucket(order[0], SLICE_SEC), lit(0))
    sliced = rows.withColumn("_slice", slices)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    slice_running_total = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(
            compute_slice_offsets(sliced, keys, "_slice", amount), [*keys, "_slice"]
        )
        .withColumn(name, slice_running_total + col("before"))
        .drop("_slice", "before")
    )


def compute_slice_offsets(
    rows: DataFrame, keys: Sequence[str], slices: str, amount: Column
) -> DataFrame:
    """Compute ``before`` per key and slice: the sum of ``amount`` over the key's earlier slices."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(slices)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.groupBy(*keys, slices)
        .agg(F.sum(amount).alias("before"))
        .withColumn("before", coalesce(F.sum("before").over(preceding_window), lit(0)))
        .hint("merge")
    )


def with_local_windows(
    points: DataFrame, before_sec: int, after_sec: int, columns: Mapping[str, str]
) -> DataFrame:
    """Add window expressions that look at most ``before_sec`` back and ``after_sec`` ahead.

    ``points`` has at most one row per ``mmsi`` and ``t``. In each SQL expression, ``{track}`` is a
    placeholder for the window's partitioning and ordering. Points near a slice boundary are
    replicated to the adjacent slice, so one shuffle is enough.
    """
    slice_sec = OVERLAPPING_SLICE_SEC
    target_slices = sequence(
        time_bucket(f"t - {after_sec}", slice_sec),
        time_bucket(f"t + {before_sec}", slice_sec),
    )
    window_sql = "PARTITION BY mmsi, _slice ORDER BY t"
    return (
        points.withColumn("_slice", explode(target_slices))
        .withColumns(
            {
                name: F.expr(sql.format(track=window_sql))
                for name, sql in columns.items()
            }
        )
        .where(col("_slice") == time_bucket("t", slice_sec))
        .drop("_slice")
    )


def to_spans(rows: DataFrame, t: str = "t") -> DataFrame:
    """Add ``start_t`` and ``end_t``, both set to ``t``, for ``sessionize`` and ``merge_state_runs``."""
    return rows.selectExpr("*", f"{t} AS start_t", f"{t} AS end_t")


def sessionize(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_sec: int,
    agg_spec: AggregationSpec = AggregationSpec(),
) -> DataFrame:
    """Merge each key's spans into sessions wherever the gap is at most ``max_gap_sec``.

    Returns the keys, a 1-based ``session_no``, ``start_t``, ``end_t`` and the aggregates. Spans
    that start in the same ``max_gap_sec`` bucket always share a session, so they are aggregated
    before the shuffle and the window processes one row per bucket.
    """
    aggregates = agg_spec.aggregates()
    buckets = spans.groupBy(*keys, time_bucket("start_t", max_gap_sec)).agg(*aggregates)
    window = Window.partitionBy(*keys).orderBy("start_t")
    max_prev_end = F.max("end_t").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_goes_on", col("start_t") - max_prev_end <= max_gap_sec)
        .withColumn("session_no", F.expr("count_if(_goes_on IS NOT TRUE)").over(window))
        .groupBy(*keys, "session_no")
        .agg(*aggregates)
    )


def merge_state_runs(
    spans: DataFrame,
    keys: Sequence[str],
    state: str,
    agg_spec: AggregationSpec = AggregationSpec(),
    max_gap_sec: int | None = None,
) -> DataFrame:
    """Merge each key's consecutive spans with equal ``state``, unless a gap exceeds ``max_gap_sec``.

    The spans of a key must not overlap. Returns the keys, ``state``, ``start_t``, ``end_t`` and the
    aggregates. Only the first and last run of a slice can extend into another slice.
    """
    aggregates = agg_spec.aggregates()

    def merge_consecutive(
        df: DataFrame, partition_column: str, can_extend_run: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_column).orderBy("start_t")
        extends_run = can_extend_run & (col(state) == lag(state).over(window))
        if max_gap_sec is not None:
            extends_run &= col("start_t") - lag("end_t").over(window) <= max_gap_sec
        return (
            df.withColumn("_goes_on", extends_run)
            .withColumn("_run", F.expr("count_if(_goes_on IS NOT TRUE)").over(window))
            .groupBy(*keys, partition_column, "_run", state)
            .agg(*aggregates)
        )

    slice_runs = merge_consecutive(
        spans.withColumn("_slice", time_bucket("start_t", SLICE_SEC)),
        "_slice",
        lit(True),
    )
    is_first_run = col("_run") == 1
    is_last_run = col("_run") == F.max("_run").over(Window.partitionBy(*keys, "_slice"))
    slice_runs = slice_runs.withColumn(
        "_inside", when(~(is_first_run | is_last_run), col("_slice"))
    )
    return merge_consecutive(slice_runs, "_inside", is_first_run).drop(
        "_inside", "_run"
    )


def flat_map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each group's ``values``, in order, through a Python function for sequential logic.

    The result has the keys and the columns of the tuples that ``func`` yields. Groups share Arrow
    batches, so small groups are cheap and large ones never have to fit in memory.
    """
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(output_schema)]
    )
    arrow_schema = to_arrow_schema(schema)
    n_keys = len(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def unpack_batch(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
            column_values = [
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ]
            return zip(zip(*column_values[:n_keys]), zip(*column_values[n_keys:]))

        groups = groupby(
            chain.from_iterable(map(unpack_batch, batches)), key=lambda row: row[0]
        )
        output_rows = (
            key + result
            for key, group in groups
            for result in func(row[1] for row in group)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.select(*keys, *values).mapInArrow(process_partition, schema)
