"""Tests for jobs that persist results: reported metrics, idempotency and failure recovery."""

import os

import pytest

from searoom import Settings
from searoom.functions.clock import DAY
from searoom.plans import file_sync
from searoom.plans.ledger import EncounterLedger
from searoom.plans.search import (
    COUNT_NAMES,
    NoEncounterError,
    SearchOutcome,
    run_search,
)
from searoom.plans.staged import STAGES, StagedSearch
from searoom.sources.store import Store
from searoom.sources.tables import create_local_df
from tests.building import (
    T0,
    A,
    B,
    C,
    D,
    make_collision_reports,
    date_at,
    make_report,
    create_reports_df,
    collect_sorted_rows,
    write_reports,
)
from tests.measuring import measure_shuffle_rows, without_automatic_broadcasts


def fail_before_commit(monkeypatch, store, table):
    """Patch the store to raise after ``table`` is written but before it is committed."""
    original_replace = store.replace

    def replace_then_fail(name, *args, **kwargs):
        result = original_replace(name, *args, **kwargs)
        if name == table:
            raise InterruptedError
        return result

    monkeypatch.setattr(store, "replace", replace_then_fail)


def test_search_reports_row_counts_per_step_and_stores_result_and_tracks(spark, store):
    noise = [
        make_report(A, -295, 30),
        make_report(C, 0, sog="0"),
        make_report("0", 0),
        make_report(A, 0),
    ]
    outcome = run_search(
        create_reports_df(spark, make_collision_reports(0) + noise), store
    )
    assert {step: n for step, n in outcome.counts.items() if n} == {
        "read": 67,
        "bad_mmsi": 1,
        "slow": 1,
        "spike": 1,
        "pings": 64,
        "close_pairs": 25,
        "encounters": 1,
        "validated": 1,
        "strict": 1,
    }
    reopened_store = Store(spark, store.root.path)
    assert collect_sorted_rows(
        reopened_store.read("result"), "mmsi_a", "mmsi_b", "dist_m"
    ) == [(A, B, 20.0)]
    written_order = [
        (row.mmsi, row.seq) for row in reopened_store.read("tracks").collect()
    ]
    assert written_order == [(A, n) for n in range(1, 43)] + [
        (B, n) for n in range(1, 23)
    ]
    assert "diagnostics" not in reopened_store


@pytest.mark.parametrize(
    ("empty_from", "hint"),
    [
        ("read", "no reports"),
        ("pings", "cleaning"),
        ("close_pairs", "close_km"),
        ("encounters", "exclude_passenger"),
        ("strict", "rejects all 5 pairs"),
    ],
)
def test_no_encounter_error_identifies_first_empty_step(empty_from, hint):
    counts = {
        step: 5 * (index < COUNT_NAMES.index(empty_from))
        for index, step in enumerate(COUNT_NAMES)
    }
    with pytest.raises(NoEncounterError, match=hint):
        SearchOutcome(None, counts).require_result()


def test_only_finished_stages_of_the_same_search_are_reused(
    spark, store, tmp_path, monkeypatch
):
    def reopen_search(settings=Settings()):
        return StagedSearch(
            spark.read.parquet(str(path)), Store(spark, store.root.path), settings
        )

    path = write_reports(tmp_path / "reports.parquet", make_collision_reports(0))
    fail_before_commit(monkeypatch, store, "close_pairs")
    with pytest.raises(InterruptedError):
        StagedSearch(spark.read.parquet(str(path)), store).run()

    assert reopen_search().run() == list(STAGES[3:])
    assert reopen_search().run() == []
    assert [row.n_rows for row in reopen_search().summary().collect()] == [
        63,
        63,
        63,
        25,
        1,
        1,
        1,
        1,
    ]
    assert not reopen_search(Settings(close_km=0.4)).is_finished("clean")
    write_reports(path, make_collision_reports(0)[1:])
    assert not reopen_search().is_finished("clean")


def test_incremental_sync_applies_each_delivery_once(spark, store):
    # Rows are (id, day offset, forced, complete); attempts 4 to 7 arrive in the second run.
    attempts = [
        (1, 0, False, True),
        (2, 1, False, True),
        (3, 2, False, True),
        (4, 0, False, True),
        (5, 1, True, True),
        (6, 2, True, False),
        (7, 3, False, False),
    ]
    deliveries = create_local_df(
        spark,
        [
            (delivery_id, date_at(offset * DAY), *flags)
            for delivery_id, offset, *flags in attempts
        ],
        "delivery_id long, file_day date, forced boolean, complete boolean",
    ).selectExpr("*", "timestamp_seconds(delivery_id) AS delivered_at")
    lines = deliveries.selectExpr(
        "delivery_id AS line_id", "delivery_id", "'text' AS line"
    )

    file_sync.sync(store, deliveries.filter("delivery_id <= 3"), lines)
    first_day_folder = store.folders("lines")[0]
    for _ in range(2):
        file_sync.sync(store, deliveries, lines)
    assert collect_sorted_rows(store.read("lines"), "delivery_id") == [(1,), (5,)]
    assert first_day_folder in store.folders("lines")
    status = file_sync.get_day_status(store).filter("day(file_day) BETWEEN 10 AND 14")
    assert collect_sorted_rows(
        status, "day(file_day)", "is_missing", "n_stored", "n_skipped", "n_failed"
    ) == [
        (10, False, 1, 1, 0),
        (11, False, 2, 0, 0),
        (12, True, 1, 0, 1),
        (13, True, 0, 0, 1),
        (14, True, 0, 0, 0),
    ]


def test_ledger_reprocesses_earlier_days_and_recovers_from_failure(
    spark, store, monkeypatch
):
    # A's ping next to B counts as a spike while it is the last of its track. A ping five days later
    # clears the flag, then a late-arriving ping makes it a spike again.
    raw = create_reports_df(
        spark,
        [
            *(
                make_report(A, t, east)
                for t, east in ((0, 0), (10, 0), (20, 30), (5 * DAY, 30))
            ),
            make_report(B, 20, 30),
            make_report(A, 30, 0, file_day=date_at(9 * DAY)),
        ],
    )

    def load_day(day_offset, target_store):
        ledger = EncounterLedger(target_store)
        ledger.load_days(raw, [date_at(day_offset * DAY)])
        return collect_sorted_rows(ledger.encounters(), "mmsi_b", f"collision_t - {T0}")

    assert load_day(0, store) == []
    fail_before_commit(monkeypatch, store, "marks")
    with pytest.raises(InterruptedError):
        load_day(5, store)

    reopened_store = Store(spark, store.root.path)
    assert load_day(5, reopened_store) == load_day(5, reopened_store) == [(B, 20)]
    assert load_day(9, reopened_store) == []
    assert collect_sorted_rows(reopened_store.read("pings"), "sum(copies)") == [(6,)]
    with pytest.raises(ValueError, match="other settings"):
        EncounterLedger(reopened_store, Settings(close_km=0.1)).load_days(
            raw, [date_at(10 * DAY)]
        )


def test_late_report_reprocesses_only_its_partition_and_nearby_pings(spark, store):
    distant_reports = [
        make_report(f"21900010{n}", 1800 + t, 40 + n / 10)
        for n in range(3)
        for t in range(99)
    ]
    on_time_reports = distant_reports + [
        row for t in (1800, 30_000, DAY + 1800) for row in make_collision_reports(t)
    ]
    late_report = make_report(A, 1801, 0.019, file_day=date_at(8 * DAY))
    raw = create_reports_df(
        spark,
        [*on_time_reports, *make_collision_reports(DAY + 9000, C, D), late_report],
    )
    ledger = EncounterLedger(store)

    def get_partition_folders():
        tables = ("pings", "marks", "hourly", "encounters")
        return {folder for table in tables for folder in store.folders(table)}

    ledger.load_days(raw, [date_at(0), date_at(DAY)])
    folders_before = get_partition_folders()
    ledger.load_days(raw, [date_at(8 * DAY)])
    assert {
        folder.rpartition("=")[2] for folder in folders_before ^ get_partition_folders()
    } == {str(date_at(0))}
    assert not any(
        "/pings/" in folder for folder in folders_before - get_partition_folders()
    )
    assert store.notes["pings_paired"] == len(make_collision_reports(1800)) + 1
    assert collect_sorted_rows(ledger.encounters(), "mmsi_a", "round(dist_km, 3)")[
        :2
    ] == [(A, 0.001), (C, 0.02)]


def test_late_report_does_not_shuffle_all_stored_pings_for_its_day(spark, tmp_path):
    spark = without_automatic_broadcasts(spark)
    distant_reports = [make_report(C, t, 20) for t in range(0, 20_000, 10)]
    late_report = make_report(B, 1800, 0.001, file_day=date_at(8 * DAY))
    raw = create_reports_df(
        spark, [*make_collision_reports(1800), *distant_reports, late_report]
    )
    ledger = EncounterLedger(Store(spark, tmp_path))
    ledger.load_days(raw, [date_at(0)])
    _, n_shuffled = measure_shuffle_rows(
        spark, lambda: ledger.load_days(raw, [date_at(8 * DAY)])
    )
    assert collect_sorted_rows(ledger.encounters(), "mmsi_a", "round(dist_km, 3)") == [
        (A, 0.001)
    ]
    assert n_shuffled < len(distant_reports) / 2


def test_late_report_does_not_reprocess_nearby_pings_outside_time_window(spark, store):
    out_of_window_reports = [make_report(C, 3000 + t, t / 200) for t in range(50)]
    late_report = make_report(A, 1790, 0.1, file_day=date_at(8 * DAY))
    raw = create_reports_df(
        spark, [make_report(B, 1880), *out_of_window_reports, late_report]
    )
    ledger = EncounterLedger(store)
    ledger.load_days(raw, [date_at(0)])
    ledger.load_days(raw, [date_at(8 * DAY)])
    assert collect_sorted_rows(
        ledger.encounters(), "mmsi_a", "mmsi_b", "time_diff_sec"
    ) == [(A, B, 90)]
    assert store.notes["pings_paired"] == 2


def test_spike_removal_stage_shuffles_each_ping_once(spark, store, tmp_path):
    reports = [make_report(A, t, t / 200) for t in range(0, 10_000, 10)]
    path = write_reports(
        tmp_path / "reports.parquet", [*reports, reports[7], make_report(A, 55, 30)]
    )
    search = StagedSearch(spark.read.parquet(str(path)), store)
    _, n_shuffled = measure_shuffle_rows(spark, lambda: search.run("denoised"))
    assert collect_sorted_rows(search.summary(), "stage_no", "n_rows") == [
        (1, 1002),
        (2, 1002),
        (3, 1001),
    ]
    assert n_shuffled < 1.2 * len(reports)
