import pytest

from searoom import Settings
from searoom.operators import cleaning, legs, screening, spikes
from searoom.sources.tables import MissingColumnsError
from tests.building import (
    T0,
    A,
    B,
    C,
    D,
    make_ping,
    create_pings_df,
    make_report,
    create_reports_df,
    collect_sorted_rows,
)

# Field overrides for synthetic reports, with the expected rejection reasons (None if valid).
CLEANING_CASES = [
    ({}, None),
    ({"mmsi": f" {A} ", "sog": "0.5"}, None),
    ({"sog": "NaN", "timestamp": "31/12/2021 23:59:59"}, None),
    ({"mmsi": None, "sog": "0"}, "malformed"),
    *(
        ({"latitude": text}, "malformed")
        for text in ("55,2", "\t55.2", "55.2\n", "inf", "55d")
    ),
    ({"latitude": " +552e-1 ", "longitude": "14."}, None),
    ({"mmsi": "777777777"}, "bad_mmsi"),
    ({"mmsi": "", "sog": None}, "bad_mmsi,slow"),
    ({"latitude": "NaN"}, "bad_position"),
    ({"latitude": "0.0009", "longitude": "-0.0009"}, "bad_position"),
    ({"latitude": "0.001", "longitude": "0"}, "out_of_scope"),
    ({"type_of_mobile": " AtoN "}, "not_under_way"),
    ({"navigational_status": "MOORED", "sog": "0.49"}, "not_under_way,slow"),
    ({"timestamp": "01/01/2022 00:00:00"}, "out_of_scope"),
    ({"latitude": "56.057", "longitude": "14.245"}, None),
    ({"latitude": "56.058", "longitude": "14.245"}, "out_of_scope"),
]


def test_each_report_is_either_clean_or_rejected_with_its_reasons(spark):
    reports = (
        make_report(A, 0, name=str(n), **overrides)
        for n, (overrides, _) in enumerate(CLEANING_CASES)
    )
    raw_df = create_reports_df(spark, reports)
    rejected_rows = collect_sorted_rows(
        cleaning.get_rejected_reports(raw_df), "int(name)", "all_reasons"
    )
    clean_rows = collect_sorted_rows(
        cleaning.clean_reports(raw_df), "int(name)", "NULL"
    )
    assert sorted(rejected_rows + clean_rows) == [
        (n, reasons) for n, (_, reasons) in enumerate(CLEANING_CASES)
    ]


def test_error_lists_missing_required_columns(spark):
    raw_df = create_reports_df(spark, [make_report(A, 0)]).drop("mmsi", "longitude")
    with pytest.raises(MissingColumnsError, match="mmsi, longitude"):
        cleaning.clean_reports(raw_df)


def test_optional_columns_may_be_absent(spark):
    required_only_df = create_reports_df(spark, [make_report(A, 0)]).select(
        "timestamp", "mmsi", "latitude", "longitude"
    )
    assert cleaning.clean_reports(required_only_df).isEmpty()
    clean_df = cleaning.clean_reports(required_only_df, Settings(min_sog_knots=0.0))
    assert collect_sorted_rows(clean_df, "sog", "name", "ship_type") == [
        (0.0, None, None)
    ]


@pytest.mark.parametrize(
    ("east_km", "kinds"),
    [
        ([0, 0, 33, 0, 0], {2: "isolated"}),
        ([0, 33, 0, 0], {0: "first", 1: "isolated"}),
        ([0, 0, 33], {2: "last"}),
        ([0, 0, 33, 33, 0, 0], {}),
        ([0, 0, 33, 66, 66], {}),
        ([0, 0, 0.9, 0, 0], {}),
        ([33], {}),
    ],
)
def test_detects_spikes_across_time_slice_boundary(spark, east_km, kinds):
    pings_df = create_pings_df(
        spark, (make_ping(A, 10 * n - 15, east) for n, east in enumerate(east_km))
    )
    spikes_df = spikes.with_spike_kind(legs.with_sequence_numbers(pings_df)).filter(
        "spike_kind IS NOT NULL"
    )
    assert dict(collect_sorted_rows(spikes_df, "seq - 1", "spike_kind")) == kinds


def test_only_pings_with_unique_timestamp_per_vessel_can_be_spikes(spark):
    pings = [
        make_ping(v, t, 33 * (t == 20)) for v in (A, B, C) for t in (0, 10, 20, 30, 40)
    ]
    pings += [
        make_ping(B, 20, 33),
        make_ping(C, 20, 50),
        make_ping(D, 0),
        make_ping(D, 7200, 100),
    ]
    tracks_df = spikes.denoise(create_pings_df(spark, pings)).filter(
        f"t IN ({T0 + 20}, {T0 + 7200})"
    )
    assert collect_sorted_rows(tracks_df, "mmsi", "copies", "leads_second") == [
        (B, 2, True),
        (C, 1, False),
        (C, 1, True),
        (D, 1, True),
    ]


def test_funnel_includes_all_steps_for_empty_input(spark):
    funnel_df = screening.build_rejection_funnel(
        screening.screen_reports(create_reports_df(spark, []))
    )
    assert collect_sorted_rows(funnel_df, "step_no", "rows_in", "rows_left") == [
        (n, 0, 0) for n in range(1, 8)
    ]
