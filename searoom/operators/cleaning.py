"""Parse raw text reports, filter them to moving ships and record each rejection reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from searoom.functions.clock import parse_report_time
from searoom.functions.geo import within_km
from searoom.functions.ids import is_ship_mmsi
from searoom.functions.planning import prevent_pushdown
from searoom.settings import DEFAULTS, Settings
from searoom.sources.tables import conform_reports

# Sort a vessel's pings by every value, so the order is deterministic within the same second.
TRACK_ORDER = ("t", "lat", "lon", "sog", "name", "ship_type")
PING_COLUMNS = ("mmsi", *TRACK_ORDER)
RULE_NAMES = (
    "malformed",
    "bad_mmsi",
    "bad_position",
    "not_under_way",
    "slow",
    "out_of_scope",
)

# Transmitter types that are not vessels, and statuses of vessels that are not under way.
FIXED_STATIONS = (
    "base station",
    "base_station",
    "aton",
    "aid to navigation",
    "aid_to_navigation",
)
AT_REST_STATUSES = ("at anchor", "moored")
# Receivers without a fix report positions this close to latitude 0, longitude 0.
NO_FIX_DEG = 0.001


def parse_number(column: str) -> Column:
    """Parse a double, or null. A plain cast also accepts ``1d``, ``0x1p3``, ``inf`` and tabs."""
    trimmed = f"trim({column})"
    is_decimal = (
        f"left({trimmed}, 1) BETWEEN '+' AND '9' AND right({trimmed}, 1) BETWEEN '.' AND '9'"
        f" AND NOT contains({column}, 'x') AND NOT contains({column}, 'X')"
    )
    is_non_finite = f"{trimmed} IN ('NaN', 'Infinity', '+Infinity', '-Infinity')"
    return expr(
        f"if({is_decimal} OR {is_non_finite}, try_cast({column} AS DOUBLE), NULL)"
    )


def parse_reports(raw_df: DataFrame) -> DataFrame:
    """Add ``t``, ``lat`` and ``lon``, trim ``mmsi`` and parse ``sog`` (0 if unparseable)."""
    return conform_reports(raw_df).withColumns(
        {
            "mmsi": expr("trim(mmsi)"),
            "t": parse_report_time("`timestamp`"),
            "lat": parse_number("latitude"),
            "lon": parse_number("longitude"),
            "sog": coalesce(parse_number("sog"), lit(0.0)),
        }
    )


def is_fixed_station() -> Column:
    return expr(f"(lower(trim(type_of_mobile)) IN {FIXED_STATIONS}) IS TRUE")


def is_at_rest() -> Column:
    return expr(f"(lower(trim(navigational_status)) IN {AT_REST_STATUSES}) IS TRUE")


def is_in_period(settings: Settings) -> Column:
    return col("t").between(*settings.period)


def build_rejection_rules(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Map each rule name, in priority order, to the condition that rejects a parsed report."""
    valid_coords = "abs(lat) <= 90 AND abs(lon) <= 180"
    no_fix = f"abs(lat) < {NO_FIX_DEG}D AND abs(lon) < {NO_FIX_DEG}D"
    in_area = within_km(
        "lat", "lon", settings.center_lat, settings.center_lon, settings.radius_km
    )
    return {
        "malformed": expr("mmsi IS NULL OR t IS NULL OR lat IS NULL OR lon IS NULL"),
        "bad_mmsi": ~is_ship_mmsi("mmsi"),
        "bad_position": expr(f"NOT ({valid_coords}) OR ({no_fix})"),
        "not_under_way": is_fixed_station() | is_at_rest(),
        "slow": col("sog") < settings.min_sog_knots,
        "out_of_scope": ~(is_in_period(settings) & in_area),
    }


def with_rejection_reason(
    parsed_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``reason``: the first rule that a report fails, or null."""
    reason = coalesce(*(when(condition, name) for name, condition in rules.items()))
    return parsed_df.withColumn("reason", prevent_pushdown(reason))


def filter_valid_reports(
    parsed_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the parsed reports that pass all ``rules``."""
    # Filter null ids explicitly. Otherwise a later join would push that filter into only one of
    # the reads that share this scan.
    return (
        with_rejection_reason(parsed_df, rules)
        .filter("reason IS NULL AND mmsi IS NOT NULL")
        .drop("reason")
    )


def clean_reports(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return parsed reports of moving ships within the period and area. Supports streaming."""
    return filter_valid_reports(parse_reports(raw_df), build_rejection_rules(settings))


def get_rejected_reports(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw reports that cleaning drops, with the first ``reason`` and ``all_reasons``.

    Malformed reports skip the other rules, and invalid positions are not also flagged out of scope.
    """
    rules = build_rejection_rules(settings)
    audit_rules = {
        **rules,
        "out_of_scope": ~rules["bad_position"] & rules["out_of_scope"],
    }
    all_reasons = when(rules["malformed"], "malformed").otherwise(
        concat_ws(
            ",", *(when(condition, name) for name, condition in audit_rules.items())
        )
    )
    parsed_df = parse_reports(
        conform_reports(raw_df).selectExpr("*", "struct(*) AS as_received")
    )
    return (
        with_rejection_reason(parsed_df, rules)
        .filter("reason IS NOT NULL")
        .select("as_received.*", "reason", all_reasons.alias("all_reasons"))
    )
