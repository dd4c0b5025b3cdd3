"""The spatiotemporal self-join used by all vessel proximity searches.

Rows are assigned to the blocks of a grid over time and space, and only rows in the same block are
compared. This turns the search into one equi-join whose two sides share a single shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor

from searoom.functions import planning
from searoom.functions.geo import distance_km, to_ecef, within_km
from searoom.operators.joins import TOLERANCE_KM, add_column_suffix
from searoom.sources.scratch import materialize

# A block with more rows than this is hot, and is split into shards of about this size.
ROWS_PER_SHARD = 2_000
# Block width as a multiple of the search distance. Narrower blocks save few comparisons and
# replicate many more rows into adjacent blocks.
_BLOCK_WIDTHS = 5
# Splitting an area up to this many blocks wide duplicates about as much work as it saves.
_MAX_UNSPLIT_BLOCKS = 3
# Even sparse traffic has about one multi-vessel block per this many rows.
_ROWS_PER_SHARED_BLOCK = 30


@dataclass(frozen=True)
class Extent:
    """The interval a row covers on one axis, and the block size on that axis."""

    low: Column
    high: Column
    block_size: float

    @classmethod
    def of_point(cls, coordinate_km: Column, max_km: float) -> "Extent":
        """Build an extent that overlaps those of all points within ``max_km`` on the axis."""
        return cls(
            coordinate_km,
            coordinate_km + (max_km + TOLERANCE_KM),
            _BLOCK_WIDTHS * max_km,
        )


def generate_candidate_pairs(
    df: DataFrame,
    extents: Sequence[Extent],
    group_cols: Sequence[str] = (),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return row pairs with ``mmsi_a < mmsi_b`` that share a block and match on ``group_cols``.

    The result includes every pair whose extents overlap on all axes; the caller applies the exact
    predicate. To avoid duplicates, a pair is emitted only by the first block the two rows share.
    Columns outside ``group_cols`` are suffixed ``_a`` and ``_b``. ``df`` is read at least twice.
    """
    blocked_df = _assign_blocks(df, extents, group_cols)
    use_prefilter = df.count() <= _ROWS_PER_SHARED_BLOCK * planning.max_prefilter_keys()
    block_stats = materialize(
        _find_hot_blocks(blocked_df, rows_per_shard, use_prefilter), "blocks"
    )
    max_block_rows = block_stats.selectExpr("coalesce(max(n_rows), 0)").first()[0]
    if use_prefilter:
        # On the open sea most rows are alone in their block and can be dropped before the shuffle.
        blocked_df = planning.prefilter_by_keys(blocked_df, block_stats, ["_block"])
    join_keys = ["_block", *group_cols]
    value_cols = [name for name in df.columns if name not in group_cols]

    def self_join(input_df: DataFrame, shard_condition: str = "true") -> DataFrame:
        return (
            add_column_suffix(input_df, "a", join_keys)
            .join(add_column_suffix(input_df, "b", join_keys).hint("merge"), join_keys)
            .filter(
                f"_guest_a & _guest_b = 0 AND {shard_condition} AND mmsi_a < mmsi_b"
            )
            .selectExpr(
                *group_cols, *(f"{name}_{side}" for side in "ab" for name in value_cols)
            )
        )

    if max_block_rows <= rows_per_shard:
        return self_join(blocked_df)
    # The two sides of a sharded join cannot share a shuffle, so only hot blocks are sharded.
    hot_blocks = planning.broadcast_if_small(
        block_stats.filter(f"n_rows > {rows_per_shard}")
    )
    regular_df, hot_df = (
        blocked_df.join(hot_blocks, "_block", how) for how in ("anti", "semi")
    )
    sharded_df = _shard_hot_blocks(materialize(hot_df, "crowds"), rows_per_shard)
    return self_join(regular_df).unionByName(
        self_join(sharded_df, "_shard_a = _meets_b")
    )


def _assign_blocks(
    df: DataFrame, extents: Sequence[Extent], group_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per ``_block`` that it overlaps.

    ``_guest`` is a bitmask of the axes on which the row starts in an earlier block. Two rows with
    the same bit set are already paired in an earlier block.
    """
    axes = range(len(extents))
    bounds = {}
    for axis, extent in enumerate(extents):
        bounds[f"_first{axis}"] = floor(extent.low / extent.block_size)
        bounds[f"_last{axis}"] = floor(extent.high / extent.block_size)
    blocked_df = df.withColumns(bounds)
    for axis in axes:
        blocked_df = blocked_df.selectExpr(
            "*", f"explode(sequence(_first{axis}, _last{axis})) _at{axis}"
        )
    return blocked_df.selectExpr(
        *df.columns,
        f"xxhash64({', '.join([*group_cols, *(f'_at{axis}' for axis in axes)])}) AS _block",
        " + ".join(f"if(_at{axis} > _first{axis}, {1 << axis}, 0)" for axis in axes)
        + " AS _guest",
    )


def _find_hot_blocks(
    blocked_df: DataFrame, rows_per_shard: int, include_shared: bool
) -> DataFrame:
    """Return hot blocks with their ``n_rows``, plus all multi-vessel blocks if ``include_shared``.

    Multi-vessel blocks are only useful when there are few enough to serve as prefilter keys.
    """
    is_shared_sql = (
        "min(xxhash64(mmsi)) < max(xxhash64(mmsi))" if include_shared else "false"
    )
    return (
        blocked_df.groupBy("_block")
        .agg(expr("count(*) AS n_rows"), expr(f"{is_shared_sql} AS is_shared"))
        .filter(f"is_shared OR n_rows > {rows_per_shard}")
    )


def _shard_hot_blocks(blocked_df: DataFrame, rows_per_shard: int) -> DataFrame:
    """Reduce skew by salting each hot block into one block per pair of shards to compare.

    The vessel with the most rows in a block gets dedicated shards, which are paired with the other
    vessels' shards but not with each other. A vessel that dominates a block is thus never compared
    with itself, and the work stays within twice the number of cross-vessel comparisons.
    """
    shard_plans = (
        blocked_df.groupBy("_block", "mmsi")
        .count()
        .groupBy("_block")
        .agg(
            expr("max_by(mmsi, count) AS _busiest"),
            expr(f"ceil(max(count) / {rows_per_shard}) AS _n_own"),
            expr(f"ceil((sum(count) - max(count)) / {rows_per_shard}) AS _n_others"),
        )
    )
    row_hash = f"xxhash64({', '.join(blocked_df.columns)})"
    shard = f"""CASE
        WHEN mmsi = _busiest THEN _n_others + pmod({row_hash}, _n_own)
        ELSE pmod({row_hash}, _n_others)
    END"""
    n_target_shards = "_n_others + if(mmsi = _busiest, 0, _n_own)"
    return (
        blocked_df.join(
            planning.broadcast_if_small(materialize(shard_plans, "crowded")), "_block"
        )
        .filter("_n_others > 0")
        .selectExpr(
            "*",
            f"{shard} AS _shard",
            f"explode(sequence(0, {n_target_shards} - 1)) AS _meets",
        )
        .withColumn(
            "_block", expr("xxhash64(_block, least(_shard, _meets), _shard + _meets)")
        )
    )


def find_nearby_ping_pairs(
    pings: DataFrame,
    max_km: float,
    seconds: int,
    group_cols: Sequence[str] = (),
    area_width_km: float = inf,
) -> DataFrame:
    """Return all ping pairs of different vessels within ``max_km`` and ``seconds`` of each other.

    Adds ``dist_km`` and ``time_diff_sec``. Pass ``area_width_km`` if pings that match on
    ``group_cols`` are known to lie in an area of that width. Small areas are not split spatially,
    which avoids replicating rows across block boundaries.
    """
    ecef_cols = to_ecef("lat", "lon")
    spatial_axes = (
        ecef_cols
        if area_width_km > _MAX_UNSPLIT_BLOCKS * _BLOCK_WIDTHS * max_km
        else ()
    )
    extents = [Extent.of_point(col(axis), max_km) for axis in spatial_axes]
    extents.append(Extent(col("t"), col("t") + seconds, max(4 * seconds, 1)))
    coord_cols = ("lat_a", "lon_a", "lat_b", "lon_b")
    time_diff = expr("abs(t_a - t_b)")
    return (
        generate_candidate_pairs(pings.withColumns(ecef_cols), extents, group_cols)
        .filter((time_diff <= seconds) & within_km(*coord_cols, max_km))
        .withColumns({"dist_km": distance_km(*coord_cols), "time_diff_sec": time_diff})
    )
