"""Test column expressions on synthetic values, including deliberately malformed input."""

import math

import pytest
from pyspark.sql.functions import struct

from searoom.functions import clock, geo, ids, text
from searoom.operators.cleaning import parse_number
from searoom.sources.tables import create_local_df


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression on each test case key, as column ``v``."""

    def evaluate_expression(expression, cases):
        df = create_local_df(spark, [(value,) for value in cases], "v string")
        return dict(df.select("v", expression).collect())

    return evaluate_expression


def test_distances(spark):
    result_df = spark.range(1).select(
        geo.distance_km(0, 0, 1, 0),
        geo.distance_km(0, 179.5, 0, -179.5),
        geo.distance_km(-12.3, 45.6, 12.3, -134.4),
        geo.distance_km(55, 14, 55, 14),
        geo.distance_km("double(NULL)", 14, 55, 14),
    )
    assert result_df.first() == pytest.approx(
        (111.19493, 111.19493, math.pi * 6371, 0, None)
    )


def test_bearings_and_angles(spark):
    result_df = spark.range(1).select(
        geo.bearing_deg(0, 14, 1, "14D - 2e-15"),
        geo.bearing_deg(0, 0, 0, -1),
        geo.angle_between(350, 20),
        geo.midpoint_lon("179.9D", "-179.7D"),
    )
    assert result_df.first() == pytest.approx((0, 270, 30, -179.9))


def test_web_mercator_is_square(spark):
    corner = (
        spark.range(1)
        .select(geo.mercator_x(180), geo.mercator_y(85.0511287798))
        .first()
    )
    assert corner == pytest.approx((20037508.34, 20037508.34))


def test_parse_report_time_accepts_only_one_format(evaluate):
    invalid_timestamps = (
        None,
        "",
        "31/11/2021 08:00:00",
        "01/12/2021 24:00:00",
        "01/12/2021 00:00:60",
        "1/12/2021 00:00:00",
        " 01/12/2021 00:00:00",
        "2021-12-01T00:00:00",
        "01/12/2021",
        "01/12/0000 00:00:00",
        "01/12/+12021 00:00:00",
    )
    cases = {"01/12/2021 00:00:01": 1638316801, "31/12/1969 23:59:59": -1}
    cases |= dict.fromkeys(invalid_timestamps)
    assert evaluate(clock.parse_report_time("v"), cases) == cases


def test_parse_iso_time(evaluate):
    cases = {
        "1970-01-01T01:00:00": 3600,
        "1970-01-01 01:00:00Z": 3600,
        "1970-01-01 01:00:00+01:00": 0,
        "1970-01-01T00:00:00-03:30": 12600,
    } | dict.fromkeys(
        (None, "noon", "1970-01-32 00:00:00", "1970-01-01", "1970-01-01 00:00:00+01")
    )
    assert evaluate(clock.parse_iso_time("v"), cases) == cases


def test_parse_number(evaluate):
    cases = {
        " 1.5 ": "1.5",
        "-1.2e1": "-12.0",
        "+.5": "0.5",
        "NaN": "NaN",
        "Infinity": "Infinity",
    }
    cases |= dict.fromkeys((None, "", "7,5", "n/a", "1d", "2F", "0x1p3"))
    assert evaluate(parse_number("v").cast("string"), cases) == cases


def test_mmsi_classification(evaluate):
    cases = {
        None: "missing",
        "": "missing",
        "21900000": "malformed",
        "２１９０００００１": "malformed",
        "219000001\n": "malformed",
        "111111111": "dummy",
        "222222222": "dummy",
        "219000001": "ship",
        "002190001": "coast_station",
        "111219001": "aircraft",
        "970000001": "rescue_transmitter",
        "972000001": "man_overboard",
        "974000001": "distress_beacon",
        "992190001": "navigation_aid",
        "819000001": "other",
    }
    assert evaluate(ids.classify_mmsi("v"), cases) == cases
    is_ship = evaluate(ids.is_ship_mmsi("v"), cases)
    assert [mmsi for mmsi in cases if is_ship[mmsi]] == ["219000001"]


def test_passenger_and_tug_keyword_matching(evaluate):
    lowercase_text = text.concat_lowercase("v")
    keyword_matches = struct(
        text.is_passenger_like(lowercase_text), text.extract_tug_words(lowercase_text)
    )
    cases = {
        "CAESAR": (False, "sar"),
        "SLÆB TUG": (False, "tug,slæb"),
        "HSC X": (True, ""),
        "HSCX": (False, ""),
        "ÆHSC": (False, ""),
        "HSC_1": (False, ""),
        "CarFerry": (True, ""),
        None: (False, ""),
    }
    assert evaluate(keyword_matches, cases) == cases


def test_to_display_label(evaluate):
    cases = {" A ": "A", "\tB\u00a0": "B"}
    cases |= dict.fromkeys((None, " ", "NaN", " none", "NULL"), "N/A")
    assert evaluate(text.to_display_label("v"), cases) == cases
