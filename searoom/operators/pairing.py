"""Find close ping pairs in tracks and reduce them to one encounter per vessel pair."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct, when

from searoom.functions import text
from searoom.functions.clock import time_bucket
from searoom.functions.geo import KM_PER_DEGREE, grid_cell, grid_index, midpoint_lon
from searoom.functions.planning import prefilter_by_keys
from searoom.operators.blocking import find_nearby_ping_pairs
from searoom.operators.cleaning import PING_COLUMNS, TRACK_ORDER
from searoom.operators.sequences import with_running_total
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize

VESSEL_PAIR = ("mmsi_a", "mmsi_b")
PAIR_KEY = (*VESSEL_PAIR, "t_a", "t_b")
PAIR_TEXT_COLUMNS = ("name_a", "ship_type_a", "name_b", "ship_type_b")
PING_VALUE_COLUMNS = tuple(
    f"{name}_{side}" for side in "ab" for name in TRACK_ORDER[1:]
)
# The closest ping pair of two vessels sorts first in this order.
PAIR_ORDER = ("dist_km", "time_diff_sec", "collision_t", "t_a", "t_b")
ENCOUNTER_VALUE_COLUMNS = (
    *PAIR_ORDER,
    "collision_lat",
    "collision_lon",
    *PAIR_TEXT_COLUMNS,
)
CLOSENESS_ORDER = ("dist_km", "time_diff_sec", *VESSEL_PAIR)
# Maximum rows for a single-task top-k; larger limits use distributed ranking.
MAX_TOP_K = 100_000


def get_time_block_offsets(settings: Settings) -> list[int]:
    """Return the offset in seconds of each series of time blocks."""
    return [0, settings.time_block_sec // 2] if settings.time_shift else [0]


def is_same_time_block(settings: Settings) -> Column:
    """Check whether both pings of a pair are in the same time block."""
    block_sec = settings.time_block_sec
    offsets = get_time_block_offsets(settings)
    return reduce(
        or_,
        (
            time_bucket(f"t_a + {offset}", block_sec)
            == time_bucket(f"t_b + {offset}", block_sec)
            for offset in offsets
        ),
    )


def is_same_cell(settings: Settings) -> Column:
    """Check whether both pings of a pair are in the same grid cell according to ``cell_rule``."""
    if settings.cell_rule == "any":
        return lit(True)
    cell_deg = settings.grid_deg
    shifts = (0.0, 0.5) if settings.cell_rule == "shifted" else (0.0,)

    def is_same_grid_index(a: str, b: str) -> Column:
        return reduce(
            or_,
            (
                grid_index(a, cell_deg, shift) == grid_index(b, cell_deg, shift)
                for shift in shifts
            ),
        )

    return is_same_grid_index("lon_a", "lon_b") & is_same_grid_index("lat_a", "lat_b")


def find_near_pairs(
    tracks: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs of distinct close pings, with midpoints. ``tracks`` is read several times."""
    pings = tracks.selectExpr(*scope, *PING_COLUMNS, "shares_second")
    if settings.cell_rule == "same":
        cell = grid_cell("lat", "lon", settings.grid_deg)
        pings = pings.withColumns(cell)
        cell_km = KM_PER_DEGREE * settings.grid_deg
        near_pairs = find_nearby_ping_pairs(
            pings, settings.close_km, settings.close_sec, [*scope, *cell], cell_km
        )
    else:
        near_pairs = find_nearby_ping_pairs(
            pings, settings.close_km, settings.close_sec, scope
        )
        near_pairs = near_pairs.filter(is_same_cell(settings))
    blocks_cover_all_pairs = (
        settings.time_shift and settings.time_block_sec >= 2 * settings.close_sec
    )
    return with_midpoint(
        near_pairs
        if blocks_cover_all_pairs
        else near_pairs.filter(is_same_time_block(settings))
    )


def close_pairs(tracks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find close ping pairs with their midpoints, deduplicated by ``PAIR_KEY``.

    If a vessel has several pings in a second, keep the closest pair, breaking ties by ping values.
    """
    return (
        find_near_pairs(tracks, settings)
        .groupBy(*PAIR_KEY)
        .agg(expr(f"min(struct(dist_km, {', '.join(PING_VALUE_COLUMNS)})) AS closest"))
        .selectExpr(*PAIR_KEY, "closest.*")
        .transform(with_midpoint)
    )


def with_midpoint(pairs: DataFrame) -> DataFrame:
    """Add the time difference between two pings, and their midpoint in time and position."""
    return pairs.withColumns(
        {
            "time_diff_sec": expr("abs(t_a - t_b)"),
            "collision_t": time_bucket("t_a + t_b + 1", 2),
            "collision_lat": expr("(lat_a + lat_b) / 2"),
            "collision_lon": midpoint_lon("lon_a", "lon_b"),
        }
    )


def is_passenger_pair() -> Column:
    return text.is_passenger_like(text.concat_lowercase(*PAIR_TEXT_COLUMNS))


def is_eligible(settings: Settings) -> Column:
    """Check whether a pair can be an encounter, excluding passenger traffic if so configured."""
    return ~is_passenger_pair() if settings.exclude_passenger else lit(True)


def select_closest_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    eligible: Column | None = None,
    stands_for: str = "1",
) -> DataFrame:
    """Select the closest ``eligible`` pair per key, with ``is_tug_like`` and ``n_pairs``.

    ``n_pairs`` counts all pairs, eligible or not, weighting each row by the SQL expression
    ``stands_for``. A key without an eligible pair has a null ``dist_km``.
    """
    values = expr(f"struct({', '.join(ENCOUNTER_VALUE_COLUMNS)})")
    candidate = values if eligible is None else when(eligible, values)
    return (
        pairs.groupBy(*keys)
        .agg(F.min(candidate).alias("closest"), expr(f"sum({stands_for}) AS n_pairs"))
        .selectExpr(*keys, "closest.*", "n_pairs")
        .withColumn(
            "is_tug_like", text.is_tug_like(text.concat_lowercase(*PAIR_TEXT_COLUMNS))
        )
    )


def prefilter_closest_candidates(
    near_pairs: DataFrame, keys: Sequence[str], eligible: Column
) -> DataFrame:
    """Reduce ``near_pairs`` to each key's closest-pair candidates, without shuffling every row.

    A ``PAIR_KEY`` can have duplicates only if one of its pings shares a second, and those must be
    deduplicated before eligibility applies. The other pairs, nearly all, are reduced map-side to
    the closest eligible and closest ineligible pair. Each row represents ``n_pairs`` pairs.
    """
    may_have_duplicates = expr("shares_second_a OR shares_second_b")
    return (
        near_pairs.groupBy(
            *keys,
            when(may_have_duplicates, col("t_a")).alias("contested_t"),
            when(may_have_duplicates, col("t_b")),
            may_have_duplicates | eligible,
        )
        .agg(
            expr(
                f"min(struct({', '.join((*PAIR_ORDER, *PING_VALUE_COLUMNS))})) AS closest"
            ),
            expr("count(*) AS n_rows"),
        )
        .selectExpr(*keys, "closest.*", "if(contested_t IS NULL, n_rows, 1) AS n_pairs")
        .transform(with_midpoint)
    )


def aggregate_vessel_pairs(
    near_pairs: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Apply ``select_closest_pairs`` per vessel pair to the output of ``find_near_pairs``."""
    keys = [*VESSEL_PAIR, *scope]
    eligible = is_eligible(settings)
    return select_closest_pairs(
        prefilter_closest_candidates(near_pairs, keys, eligible),
        keys,
        eligible,
        stands_for="n_pairs",
    )


def filter_eligible_encounters(closest_pairs: DataFrame) -> DataFrame:
    """Keep the rows from ``select_closest_pairs`` that have an eligible pair."""
    return closest_pairs.filter("dist_km IS NOT NULL").drop("n_pairs")


def _select_closest_eligible(
    near_pairs: DataFrame, keys: Sequence[str], eligible: Column
) -> DataFrame:
    """Select the closest eligible pair per key.

    ``may_lose`` flags pairs that an ineligible pair with the same ``PAIR_KEY`` may supersede.
    """
    may_have_duplicates = expr("shares_second_a OR shares_second_b")
    pair = struct(
        *PAIR_ORDER, *PING_VALUE_COLUMNS, may_have_duplicates.alias("has_rival")
    )
    return (
        near_pairs.withColumn("_eligible", eligible)
        .groupBy(*keys)
        .agg(
            F.min(when(col("_eligible"), pair)).alias("closest"),
            F.min(when(may_have_duplicates & ~col("_eligible"), col("dist_km"))).alias(
                "rival_km"
            ),
        )
        .filter("closest IS NOT NULL")
        .selectExpr(*keys, "closest.*", "rival_km")
        .transform(with_midpoint)
        .select(
            *keys,
            *ENCOUNTER_VALUE_COLUMNS,
            text.is_tug_like(text.concat_lowercase(*PAIR_TEXT_COLUMNS)).alias(
                "is_tug_like"
            ),
            expr("has_rival AND rival_km <= dist_km AS may_lose"),
        )
    )


def find_encounters(
    tracks: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Find and materialize the closest encounter of each vessel pair that came close.

    Each task shuffles one row per vessel pair, however many ping pairs share a ``PAIR_KEY``. Those
    are deduplicated only where one may supersede the closest eligible pair: first at that pair's
    timestamps and then, if it is superseded, across all pings of both vessels.
    """
    keys = [*VESSEL_PAIR, *scope]
    near_pairs = find_near_pairs(tracks, settings, scope)
    candidates = materialize(
        _select_closest_eligible(near_pairs, keys, is_eligible(settings)), "encounters"
    )
    closest_pairs = candidates.drop("may_lose")
    unconfirmed = candidates.filter("may_lose").select(*PAIR_KEY, *scope)
    if unconfirmed.isEmpty():
        return closest_pairs

    def recompute_encounters(pairs: DataFrame, filter_keys: list[str]) -> DataFrame:
        ping_keys = pairs.selectExpr("stack(2, mmsi_a, t_a, mmsi_b, t_b) AS (mmsi, t)")
        pings = materialize(
            prefilter_by_keys(tracks, ping_keys[filter_keys], filter_keys), "rivals"
        )
        matching_pairs = prefilter_by_keys(
            find_near_pairs(pings, settings, scope),
            pairs.select(*VESSEL_PAIR),
            VESSEL_PAIR,
        )
        return filter_eligible_encounters(
            aggregate_vessel_pairs(matching_pairs, settings, scope)
        )

    confirmed = recompute_encounters(unconfirmed, ["mmsi", "t"])
    superseded = materialize(
        unconfirmed.join(confirmed, unconfirmed.columns, "anti"), "beaten"
    )
    if superseded.isEmpty():
        return closest_pairs
    replacements = recompute_encounters(superseded, ["mmsi"]).join(
        superseded, keys, "semi"
    )
    return materialize(
        closest_pairs.join(superseded, keys, "anti").unionByName(replacements),
        "encounters",
    )


def with_closeness_rank(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rank each scope's encounters, closest first, distributing the work over 10 cm slices."""
    # Any number of pairs may have distance 0, so slice those by the next sort keys to avoid skew.
    slices = expr(
        "struct(ceil(dist_km * 10000), if(dist_km = 0, time_diff_sec, 0),"
        " if(dist_km = 0, left(mmsi_a, 4), ''))"
    )
    return with_running_total(
        encounters, scope, CLOSENESS_ORDER, lit(1), "closeness_rank", slices
    )


def get_closest_encounters(
    encounters: DataFrame, limit: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``limit`` closest encounters of each scope, with their ``closeness_rank``."""
    if scope or limit > MAX_TOP_K:
        return with_closeness_rank(encounters, scope).filter(
            col("closeness_rank") <= limit
        )
    return rank_top_k(encounters, CLOSENESS_ORDER, limit, "closeness_rank")


def rank_top_k(
    df: DataFrame, order: Sequence[str | Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, ranked from 1. Only those enter the window."""
    rank = row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(max(limit, 0)).withColumn(rank_column, rank)
