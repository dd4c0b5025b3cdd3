"""Check time-sliced operators against plain Python loops over each key's full sequence."""

from itertools import accumulate, groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from searoom.operators import legs, sequences
from searoom.operators.copies import deduplicate_with_counts, expand_duplicates
from searoom.operators.sequences import (
    OVERLAPPING_SLICE_SEC,
    SLICE_SEC,
    AggregationSpec,
    to_spans,
)
from searoom.sources.tables import create_local_df
from tests.building import A, B, make_ping, create_pings_df, collect_sorted_rows

GAP_SEC = 600
near_slice_edges = st.builds(
    lambda edge, offset: edge + offset,
    st.sampled_from([-SLICE_SEC, 0, SLICE_SEC, OVERLAPPING_SLICE_SEC, 100 * SLICE_SEC]),
    st.sampled_from(
        [-1800, -GAP_SEC - 1, -GAP_SEC, -300, -1, 0, 1, 300, GAP_SEC, GAP_SEC + 1, 1200]
    ),
)
# One dict per key, mapping timestamps in seconds to small integer values.
timelines = st.lists(
    st.dictionaries(near_slice_edges, st.integers(1, 2), max_size=40),
    min_size=20,
    max_size=20,
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def create_timelines_df(spark, timelines_by_key):
    rows = [
        (key, t, v)
        for key, timeline in enumerate(timelines_by_key)
        for t, v in timeline.items()
    ]
    return create_local_df(spark, rows, "mmsi long, t long, v long")


def split_timeline(timeline, is_boundary):
    """Split the sorted timestamps wherever ``is_boundary`` is true for a consecutive pair."""
    times = sorted(timeline)
    run_ids = accumulate(
        (is_boundary(a, b) for a, b in zip(times, times[1:])), initial=0
    )
    return [
        [t for _, t in run]
        for _, run in groupby(zip(run_ids, times), key=lambda x: x[0])
    ]


@few_examples
@given(timelines)
def test_neighbours(spark, timelines_by_key):
    actual = sequences.with_neighbours(
        create_timelines_df(spark, timelines_by_key), ["mmsi"], ["t"], ["v"]
    )
    assert collect_sorted_rows(
        actual, "mmsi", "t", "prev_t", "next_t", "prev_v", "next_v"
    ) == [
        (key, t, prev_t, next_t, timeline.get(prev_t), timeline.get(next_t))
        for key, timeline in enumerate(timelines_by_key)
        for prev_t, t, next_t in zip(
            [None, *sorted(timeline)], sorted(timeline), [*sorted(timeline)[1:], None]
        )
    ]


def test_skewed_hour_is_sliced_per_second_without_changing_results(spark, monkeypatch):
    burst_pings = [make_ping(A, 3_600 + n // 4, n / 1_000) for n in range(400)]
    regular_pings = [
        make_ping(vessel, 100 * n + 50, 9) for vessel in (A, B) for n in range(400)
    ]
    pings = create_pings_df(spark, burst_pings + regular_pings)
    expected = collect_sorted_rows(legs.with_sequence_numbers(pings), "*")
    monkeypatch.setattr(sequences, "MAX_SLICE_ROWS", 50)
    slice_sizes = (
        sequences.with_slices(pings, ["mmsi"]).groupBy("mmsi", "slice").count()
    )
    assert collect_sorted_rows(slice_sizes, "max(count)") == [(36,)]
    assert collect_sorted_rows(legs.with_sequence_numbers(pings), "*") == expected


@few_examples
@given(timelines)
def test_running_totals(spark, timelines_by_key):
    actual = sequences.with_running_total(
        create_timelines_df(spark, timelines_by_key), ["mmsi"], ["t"], col("v"), "sum"
    )
    assert collect_sorted_rows(actual, "mmsi", "t", "sum") == [
        (key, t, sum(v for other_t, v in timeline.items() if other_t <= t))
        for key, timeline in enumerate(timelines_by_key)
        for t in sorted(timeline)
    ]


@few_examples
@given(timelines)
def test_local_windows(spark, timelines_by_key):
    window_exprs = {
        "sum": f"sum(v) OVER ({{track}} RANGE BETWEEN {GAP_SEC} PRECEDING AND 300 FOLLOWING)"
    }
    actual = sequences.with_local_windows(
        create_timelines_df(spark, timelines_by_key), GAP_SEC, 300, window_exprs
    )
    assert collect_sorted_rows(actual, "mmsi", "t", "sum") == [
        (
            key,
            t,
            sum(v for other_t, v in timeline.items() if -GAP_SEC <= other_t - t <= 300),
        )
        for key, timeline in enumerate(timelines_by_key)
        for t in sorted(timeline)
    ]


@few_examples
@given(timelines)
def test_sessionize(spark, timelines_by_key):
    actual = sequences.sessionize(
        to_spans(create_timelines_df(spark, timelines_by_key)),
        ["mmsi"],
        GAP_SEC,
        AggregationSpec(["v"]),
    )
    assert collect_sorted_rows(
        actual, "mmsi", "session_no", "start_t", "end_t", "v"
    ) == [
        (key, session_no, times[0], times[-1], sum(map(timeline.get, times)))
        for key, timeline in enumerate(timelines_by_key)
        for session_no, times in enumerate(
            split_timeline(timeline, lambda a, b: b - a > GAP_SEC), start=1
        )
    ]


@few_examples
@given(timelines)
def test_merge_state_runs(spark, timelines_by_key):
    spans = to_spans(create_timelines_df(spark, timelines_by_key)).withColumn(
        "n", lit(1)
    )
    actual = sequences.merge_state_runs(
        spans, ["mmsi"], "v", AggregationSpec(["n"]), SLICE_SEC
    )
    assert collect_sorted_rows(actual, "mmsi", "start_t", "end_t", "v", "n") == [
        (key, times[0], times[-1], timeline[times[0]], len(times))
        for key, timeline in enumerate(timelines_by_key)
        for times in split_timeline(
            timeline, lambda a, b: timeline[a] != timeline[b] or b - a > SLICE_SEC
        )
    ]


def test_session_gap_is_measured_from_latest_span_end(spark):
    spans = [(1, 0, 9000), (1, 2000, 2000), (1, 9600, 9600), (1, 10201, 10201)]
    df = create_local_df(spark, spans, "k int, start_t int, end_t int")
    sessions = sequences.sessionize(df, ["k"], GAP_SEC)
    assert collect_sorted_rows(sessions, "start_t", "end_t") == [
        (0, 9600),
        (10201, 10201),
    ]


def test_sorted_group_can_span_multiple_batches(spark):
    def count_in_order(rows):
        yield (sum(index == n for index, (n,) in enumerate(rows)),)

    df = spark.range(50_000).selectExpr("id % 2 AS k", "id DIV 2 AS n")
    counts = sequences.flat_map_sorted_groups(
        df, ["k"], ["n"], ["n"], count_in_order, "in_place long"
    )
    assert collect_sorted_rows(counts, "*") == [(0, 25_000), (1, 25_000)]


def test_expand_duplicates_restores_all_rows_across_partitions(spark):
    duplicates_df = spark.range(1000).selectExpr("least(id, 2) AS v")
    restored_df = expand_duplicates(
        deduplicate_with_counts(duplicates_df, ["v"]), lot_size=7
    )
    assert collect_sorted_rows(restored_df, "v", "copy_no") == [
        (0, 1),
        (1, 1),
        *((2, n) for n in range(1, 999)),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(restored_df.filter("v = 2"), "spark_partition_id()")
            )
        )
        > 1
    )
