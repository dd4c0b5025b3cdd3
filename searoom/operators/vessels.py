"""Per-vessel operators: name search and history, data quality metrics and risk ranking."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, lower

from searoom.functions.geo import distance_km
from searoom.functions.ids import is_ship_mmsi
from searoom.functions.planning import broadcast_if_small
from searoom.functions.text import NULL_PLACEHOLDERS, normalize_text
from searoom.operators import legs
from searoom.operators.sequences import (
    AggregationSpec,
    to_spans,
    merge_state_runs,
    with_neighbours,
    with_running_total,
)
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize


def search_names(
    pings: DataFrame, substrings: Sequence[str], limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` (MMSI, name) pairs by ping count whose name contains any substring.

    Matching is case-insensitive.
    """
    name = lower("name")
    return (
        pings.filter(
            reduce(
                or_, (name.contains(term.lower()) for term in substrings), lit(False)
            )
        )
        .groupBy("mmsi", "name")
        .agg(
            expr("count(*) AS n_pings"),
            expr("timestamp_seconds(min(t)) AS first_ts"),
            expr("timestamp_seconds(max(t)) AS last_ts"),
            *(
                expr(f"{agg}({axis}) {agg}_{axis}")
                for axis in ("lat", "lon")
                for agg in ("min", "max")
            ),
        )
        .orderBy(desc("n_pings"), "mmsi", "name")
        .limit(limit)
    )


def find_multi_report_seconds(pings: DataFrame) -> DataFrame:
    """Return the seconds in which a vessel has multiple pings, with their position spread."""
    return (
        pings.groupBy("mmsi", "t")
        .agg(
            expr("count(*) AS n_pings"),
            expr("count(DISTINCT lat, lon) AS n_positions"),
            distance_km("min(lat)", "min(lon)", "max(lat)", "max(lon)").alias(
                "spread_km"
            ),
        )
        .filter("n_pings > 1")
    )


def build_name_history(pings: DataFrame) -> DataFrame:
    """Build the name history of each MMSI as a type 2 slowly changing dimension.

    Each version is valid from ``start_t`` until ``next_start_t``, which is null for the latest.
    """
    names_per_second = (
        pings.withColumn("name", normalize_text("name"))
        .filter(~col("name").isin(*NULL_PLACEHOLDERS))
        .groupBy("mmsi", "t")
        .agg(F.min("name").alias("name"), lit(1).alias("n_seconds"))
    )
    periods = materialize(
        merge_state_runs(
            to_spans(names_per_second), ["mmsi"], "name", AggregationSpec(["n_seconds"])
        ),
        "names",
    )
    versions = with_running_total(periods, ["mmsi"], ["start_t"], lit(1), "version_no")
    return with_neighbours(versions, ["mmsi"], ["start_t"])


def compute_data_quality(
    flagged_reports: DataFrame, tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute report, spike and jump counts and the median ping interval per ship MMSI.

    ``flagged_reports`` holds the typed reports with their rejection ``reason``. The exact median
    keeps one counter per distinct interval. Intervals sum to at most the length of the period, so
    a month of data needs no more than 2,314 counters per vessel.
    """
    report_counts = (
        flagged_reports.groupBy("mmsi")
        .agg(expr("count(*) AS n_reports"), expr("count_if(reason IS NULL) AS n_clean"))
        .filter(is_ship_mmsi("mmsi"))
    )
    track_stats = (
        legs.with_adjacent_fixes(tracks)
        .groupBy("mmsi")
        .agg(
            F.sum("copies").alias("n_kept"),
            count_if(legs.is_jump("prev", settings)).alias("n_jumps"),
            expr("median(nullif(t - prev_t, 0)) AS median_interval_sec"),
        )
    )
    return report_counts.join(track_stats, "mmsi", "left").selectExpr(
        "mmsi",
        "n_reports",
        "n_clean",
        "n_clean - coalesce(n_kept, 0) AS n_spikes",
        "coalesce(n_jumps, 0) AS n_bad_legs_left",
        "median_interval_sec",
    )


def rank_vessels_by_risk(distances: DataFrame, validated: DataFrame) -> DataFrame:
    """Rank vessels by strict encounter count, then by total encounter count; ties share a rank.

    ``distances`` has any number of ``mmsi`` and ``sailed_km`` rows per vessel. Ranks are computed
    on the few distinct count combinations, which avoids a global sort of the vessels.
    """
    vessel_encounters = validated.selectExpr(
        "explode(array(mmsi_a, mmsi_b)) AS mmsi", "tier", "dist_km"
    )
    vessels = materialize(
        distances.select("mmsi", "sailed_km")
        .unionByName(vessel_encounters, allowMissingColumns=True)
        .groupBy("mmsi")
        .agg(
            expr("sum(sailed_km) AS sailed_km"),
            expr("count(tier) AS n_encounters"),
            expr("count_if(tier = 'strict') AS n_strict"),
            expr("min(dist_km) AS closest_km"),
        ),
        "vessels",
    )
    rank_columns = ["n_strict", "n_encounters"]
    ranks = with_running_total(
        vessels.groupBy(*rank_columns).count(),
        keys=[],
        order=[desc(name) for name in rank_columns],
        amount=col("count"),
        name="as_bad_or_worse",
        slices=-col("n_strict"),
    )
    return vessels.join(
        broadcast_if_small(materialize(ranks, "ranks")), rank_columns
    ).selectExpr(
        *vessels.columns,
        "if(sailed_km >= 1, 100 * n_encounters / sailed_km, NULL) AS encounters_per_100km",
        "as_bad_or_worse - count + 1 AS risk_rank",
    )
