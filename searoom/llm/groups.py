"""Operations on heavily skewed groups, where a single group may hold a third of the corpus."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
)

from searoom.functions.planning import broadcast_if_small
from searoom.llm.arrays import chunk_slices, concat_ranges
from searoom.sources.scratch import materialize

BLOCK_ROWS = 1_024
N_SALTS = 4_096
NULL_ID_SENTINEL = 2**63 - 1

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
TileKernel = Callable[[pa.Table, Pairs], pa.RecordBatch]


def document_key() -> tuple[Column, Column]:
    """Return the key that identifies and orders documents: the id (nulls last) and a text hash."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)), F.hash("text")


def with_group_minimum(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the minimum ``value`` among rows with the same ``keys`` as the column ``name``.

    The minimum is partially aggregated before the shuffle and joined back on a salted key to avoid
    skew in large groups.
    """
    salted = rows.withColumn("salt", pmod(F.hash(value), lit(N_SALTS)))
    salts = collect_set("salt").alias("salts")
    minima = (
        salted.groupBy(*keys)
        .agg(F.min(value).alias(name), count("*").alias("n"), salts)
        .filter("n > 1")
        .select(*keys, name, explode("salts").alias("salt"))
    )
    joined = salted.join(minima, [*keys, "salt"], "left")
    return joined.select(*rows.columns, coalesce(name, value).alias(name))


def with_tiles(
    entries: DataFrame, block_rows: int = BLOCK_ROWS, weight: str = "1"
) -> DataFrame:
    """Partition the comparisons within each index bucket into tiles of bounded size.

    An entry has a bucket ``key``, a ``member`` and the flags ``indexed`` and ``probing``. Each
    side of a hot bucket is split into blocks of about ``block_rows``, with an entry counting as
    ``weight`` rows. Every (probing, indexed) pair in a bucket then occurs in exactly one ``tile``.
    ``entries`` is read twice.
    """
    block_counts = [
        expr(
            f"greatest(ceil(sum(if({side}, {weight}, 0)) / {block_rows}), 1) AS {name}"
        )
        for side, name in (("indexed", "n_down"), ("probing", "n_across"))
    ]
    hot_keys = materialize(
        entries.groupBy("key").agg(*block_counts).filter("n_down * n_across > 1"), "hot"
    )
    if hot_keys.isEmpty():
        return entries.withColumn("tile", lit(0).cast("long"))
    tile_row, tile_col = (
        f"pmod(xxhash64(member), {name})" for name in ("n_down", "n_across")
    )
    tiles = f"""array_union(
        if(indexed, sequence({tile_row} * n_across, ({tile_row} + 1) * n_across - 1), array()),
        if(probing, sequence({tile_col}, n_down * n_across - 1, n_across), array()))"""
    return (
        entries.join(broadcast_if_small(hot_keys), "key", "left")
        .fillna(1, ["n_down", "n_across"])
        .withColumn(
            "tile", explode(expr(f"if(n_down * n_across = 1, array(0L), {tiles})"))
        )
        .withColumn("indexed", expr(f"indexed AND tile DIV n_across = {tile_row}"))
        .withColumn("probing", expr(f"probing AND tile % n_across = {tile_col}"))
        .drop("n_down", "n_across")
    )


def compare_in_tiles(entries: DataFrame, kernel: TileKernel, schema: str) -> DataFrame:
    """Run ``kernel`` on batches of complete tiles, with each tile sorted by ``member``.

    The kernel also receives the row indices of all (probing, indexed) pairs within each tile, in
    order and in chunks. It is responsible for returning far fewer rows than there are pairs.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            yield kernel(table, _iter_candidate_pairs(table))

    partitioned = entries.repartition("key", "tile").sortWithinPartitions(
        "key", "tile", "member"
    )
    return partitioned.mapInArrow(apply_kernel, schema)


def _tile_indices(table: pa.Table) -> np.ndarray:
    key = table["key"].to_numpy()
    tile = table["tile"].to_numpy()
    return np.cumsum(np.append(False, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])))


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        tile_indices = _tile_indices(table)
        last_tile_start = np.searchsorted(tile_indices, tile_indices[-1])
        pending_batches = table[last_tile_start:].to_batches()
        if last_tile_start:
            yield table[:last_tile_start]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _iter_candidate_pairs(table: pa.Table, chunk_size: int = 1 << 18) -> Pairs:
    tile_indices = _tile_indices(table)
    probing, indexed = (
        np.flatnonzero(table[side].to_numpy()) for side in ("probing", "indexed")
    )
    starts = np.searchsorted(tile_indices[indexed], tile_indices[probing], side="left")
    sizes = (
        np.searchsorted(tile_indices[indexed], tile_indices[probing], side="right")
        - starts
    )
    for chunk in chunk_slices(sizes, chunk_size):
        yield np.repeat(probing[chunk], sizes[chunk]), indexed[
            concat_ranges(starts[chunk], sizes[chunk])
        ]
