"""Hints for Spark's optimizer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000
# Target and maximum number of keys per 64-bit Bloom filter word. Each key sets three bits.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 16


def is_broadcastable(df: DataFrame) -> bool:
    """Count the rows to check whether ``df`` is small enough to broadcast. Assumes narrow rows."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a sort-merge join so Spark can handle skew."""
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


def max_prefilter_keys() -> int:
    """Return the key count above which ``prefilter_by_keys`` skips filtering."""
    return _MAX_KEYS_PER_WORD * MAX_BROADCAST_ROWS


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` appear in ``keys_df``, without shuffling ``rows``.

    If there are too many keys to broadcast, a bounded-size Bloom filter is used, so the result may
    include false positives. If the filter would be saturated, all rows are returned. Key types
    must match in both DataFrames. ``keys_df`` is evaluated twice.
    """
    n_keys = keys_df.count()
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(keys_df), list(keys), "semi")
    if n_keys > max_prefilter_keys():
        return rows
    key_hash = xxhash64(*keys)
    word_index = pmod(
        key_hash, lit(min(n_keys // _KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS))
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(shiftright(_hash, {n})))" for n in (40, 46, 52))
    )
    hash_cols = {"_hash": key_hash, "_word": word_index}
    bloom_df = (
        keys_df.withColumns(hash_cols)
        .groupBy("_word")
        .agg(bit_or(bitmask))
        .toDF("_at", "_bits")
    )
    might_contain = expr("_word = _at") & (bitmask.bitwiseAND(col("_bits")) == bitmask)
    return (
        rows.withColumns(hash_cols)
        .join(broadcast(bloom_df), might_contain, "semi")
        .drop(*hash_cols)
    )


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown without changing its result.

    Spark pushes a filter below the projections that compute its column, inlining their expressions
    at every reference. For a predicate built from layers of expensive columns, this multiplies both
    per-row cost and planning time. A filter on a generator's output is not pushed down.
    """
    return explode(array(value))
