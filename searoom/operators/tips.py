"""Verification of tips (third-party claims that two vessels met) against vessel tracks."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from searoom.functions.clock import time_bucket, parse_iso_time
from searoom.functions.ids import is_ship_mmsi
from searoom.operators import pairing, validation
from searoom.operators.joins import join_time_range
from searoom.operators.pairing import VESSEL_PAIR
from searoom.operators.windows import explode_sides
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

CLAIM_KEY = (*VESSEL_PAIR, "tip_t")


def normalise_tips(tips: DataFrame) -> DataFrame:
    """Return one row per tip with its trimmed, distinct, sorted ``ids`` and its time ``tip_t``."""
    return tips.select(
        "tip_id",
        expr("sort_array(array_distinct(array(trim(mmsi_a), trim(mmsi_b)))) AS ids"),
        coalesce("event_sec", "collision_t_sec", parse_iso_time("collision_ts")).alias(
            "tip_t"
        ),
    ).distinct()


def get_tip_pings(
    tips: DataFrame, tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct pings of each tip's vessels within ``window_sec`` of the tip time."""
    tip_vessels = normalise_tips(tips).selectExpr(
        "tip_id", "tip_t", "explode(ids) AS mmsi"
    )
    return join_time_range(
        tip_vessels, tracks, ["mmsi"], "tip_t", settings.window_sec, settings.window_sec
    )


def verify(
    tips: DataFrame, tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each tip with a ``status`` and the matching validated encounter, if any.

    Identical claims are deduplicated and checked once, and only pings near a claim's time are
    paired. Ferries are included, and pairs can cross grid cell boundaries.
    """
    tips = (
        normalise_tips(tips)
        .selectExpr("tip_id", "tip_t", "get(ids, 0) AS mmsi_a", "get(ids, 1) AS mmsi_b")
        .withColumn(
            "good_ids",
            (is_ship_mmsi("mmsi_a") & is_ship_mmsi("mmsi_b")).eqNullSafe(True),
        )
    )
    claims = materialize(
        tips.filter("good_ids AND tip_t IS NOT NULL").select(*CLAIM_KEY).distinct(),
        "claims",
    )
    window_sec = settings.window_sec
    claim_pings = materialize(
        _get_claim_pings(claims, tracks, window_sec + settings.close_sec), "claimed"
    )
    pairs = pairing.close_pairs(claim_pings, replace(settings, cell_rule="any"))
    matched_pairs = join_time_range(
        claims, pairs, VESSEL_PAIR, "tip_t", window_sec, window_sec, row_t="collision_t"
    )
    encounters = materialize(
        pairing.select_closest_pairs(matched_pairs, CLAIM_KEY), "meetings"
    )
    status = expr("""CASE
            WHEN NOT good_ids THEN 'bad_ids'
            WHEN tip_t IS NULL THEN 'no_time'
            WHEN tier IS NULL THEN 'not_found'
            ELSE 'found'
        END""")
    validated = validation.validate(encounters, tracks, settings)
    return tips.join(validated, list(CLAIM_KEY), "left").withColumn("status", status)


def _get_claim_pings(
    claims: DataFrame, tracks: DataFrame, window_sec: int
) -> DataFrame:
    """Return pings of each claim's vessels, covering at least ``window_sec`` before and after it."""
    required_buckets = (
        explode_sides(claims)
        .withColumn("claimed", time_bucket("tip_t", window_sec))
        .selectExpr("mmsi", "explode(sequence(claimed - 1, claimed + 1)) AS period")
        .distinct()
    )
    bucketed_tracks = tracks.withColumn("period", time_bucket("t", window_sec))
    return bucketed_tracks.join(required_buckets, ["period", "mmsi"], "left_semi").drop(
        "period"
    )
