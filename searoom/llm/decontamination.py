"""Detect benchmark contamination in a corpus with word-level Wu-Manber search.

The patterns are the word n-grams of all benchmark items. A cursor hashes the block of words ending
at its position, and a shift table gives how far it can advance without skipping the end of any
pattern. Where the shift is zero, the suffix and prefix block hashes select a bucket of candidate
patterns, which are verified by byte comparison. The corpus is read once and never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from searoom.llm.arrays import NOT_ALPHANUMERIC, Words, hash_columns
from searoom.llm.frames import unique_column_name, let, map_texts, with_struct_fields
from searoom.sources.scratch import materialize

BLOCK_WORDS = 3

_WORDS_PER_CURSOR = 256
_MAX_SHIFT_SLOTS = 1 << 25
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_hit_percent: int = 5,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Flag the words of each ``text`` that match an n-gram of a ``benchmark`` item (item_id, text).

    Matching ignores ASCII case. An item shorter than ``window_words`` words is a single n-gram.
    Adds or overwrites the columns ``n_words``, ``hit_words`` (zero-based positions), ``n_hit``,
    ``item_ids`` (as sorted strings) and ``contaminated``, which is true if there are hits and they
    cover at least ``max_hit_percent`` of the words.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null or empty
    text has no words, and texts are never truncated. Items without words match nothing, an item
    with a null id produces hits but is not listed, and an empty benchmark flags no rows.

    Each pass sends the search tables for about ``bytes_per_pass`` of item text to the tasks. A
    larger benchmark takes several passes over the corpus, with the same result.
    """
    docs_with_hits, hits_col = _with_hits(docs, benchmark, window_words, bytes_per_pass)
    result = let(
        col(hits_col), lambda hits: _build_contamination_result(hits, max_hit_percent)
    )
    return with_struct_fields(docs_with_hits, result).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_hit_percent: int = 5,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags as contaminated; leave the rest unchanged."""
    docs_with_hits, hits_col = _with_hits(docs, benchmark, window_words, bytes_per_pass)
    result = let(
        col(hits_col), lambda hits: _build_contamination_result(hits, max_hit_percent)
    )
    return docs_with_hits.filter(~result["contaminated"]).drop(hits_col)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, bytes_per_pass: int
) -> tuple[DataFrame, str]:
    """Add a struct column of the hits from all passes; return the DataFrame and the column name."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_passes = math.ceil(n_bytes / bytes_per_pass)
    assigned_pass = pmod(xxhash64("item_id", "text"), lit(n_passes))
    hits_col = unique_column_name(docs, "found")
    docs = docs.withColumn(
        hits_col,
        _search_benchmark_items(items.filter(assigned_pass == 0), window_words),
    )
    for pass_index in range(1, n_passes):
        new_hits = _search_benchmark_items(
            items.filter(assigned_pass == pass_index), window_words
        )
        docs = materialize(docs, "searched").withColumn(
            hits_col, _merge_hits(col(hits_col), new_hits)
        )
    return docs, hits_col


def _build_contamination_result(hits: Column, max_hit_percent: int) -> Column:
    n_hit = size(hits["hit_words"]).cast("long")
    return struct(
        hits["n_words"].alias("n_words"),
        hits["hit_words"].alias("hit_words"),
        n_hit.alias("n_hit"),
        sort_array(hits["item_ids"]).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= max_hit_percent * hits["n_words"])).alias(
            "contaminated"
        ),
    )


def _search_benchmark_items(items: DataFrame, window_words: int) -> Column:
    table = items.distinct().toArrow()
    words = Words.of(table["text"].combine_chunks(), NOT_ALPHANUMERIC)
    searcher = ItemSearcher(words, table["item_id"].to_pylist(), window_words)
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_texts("text", lambda: searcher.search, schema)


def _merge_hits(hits: Column, new_hits: Column) -> Column:
    merged_fields = (
        sort_array(array_union(hits[name], new_hits[name])).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return struct(hits["n_words"].alias("n_words"), *merged_fields)


class _BlockHasher:
    """Hashes blocks of words on demand, so that words skipped by a cursor are not hashed."""

    def __init__(self, words: Words) -> None:
        self._bounds = words.bounds
        padded = words.buffer + bytes(8)
        self._eight_bytes = np.ndarray(len(words.buffer), "<u8", padded, strides=(1,))

    def __call__(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        return hash_columns(
            *(self._word_hashes(starts + offset) for offset in range(n_words))
        )

    def _word_hashes(self, positions: np.ndarray) -> np.ndarray:
        byte_starts = self._bounds[positions] + 1
        sizes = self._bounds[positions + 1] - byte_starts
        prefixes = (
            self._eight_bytes[byte_starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        return prefixes ^ (sizes.astype(np.uint64) << np.uint64(58))


@dataclass(frozen=True)
class _PatternTable:
    """The shift table and hash buckets for all patterns of ``length`` words."""

    length: int
    block: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    pattern_starts: np.ndarray

    @classmethod
    def build(
        cls, hasher: _BlockHasher, starts: np.ndarray, length: int
    ) -> "_PatternTable":
        block_size = min(BLOCK_WORDS, (length + 1) // 2)
        max_shift = length - block_size + 1
        n_slots = min(64 * length * len(starts) + 1, _MAX_SHIFT_SLOTS)
        shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        # Later blocks have smaller shifts, so overwriting leaves the minimum shift in each slot.
        for offset in range(max_shift):
            shifts[hasher(starts + offset, block_size) % np.uint64(n_slots)] = (
                length - block_size - offset
            )
        keys = cls._bucket_key(hasher, starts, length, block_size)
        order = np.argsort(keys)
        return cls(length, block_size, shifts, keys[order], starts[order])

    @staticmethod
    def _bucket_key(
        hasher: _BlockHasher, starts: np.ndarray, length: int, block_size: int
    ) -> np.ndarray:
        """Pack the suffix hash into the high 32 bits and the prefix hash into the low 32 bits."""
        hash_bits = np.uint64(32)
        return (
            hasher(starts + length - block_size, block_size) << hash_bits
            | hasher(starts, block_size) >> hash_bits
        )

    def candidates(self, hasher: _BlockHasher, n_words: int) -> tuple[np.ndarray, ...]:
        """Return candidate match starts, and the lower and upper bounds of each one's bucket."""
        starts = self._stops(hasher, n_words) - self.length
        keys = self._bucket_key(hasher, starts, self.length, self.block)
        low, high = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        non_empty = low < high
        return starts[non_empty], low[non_empty], high[non_empty]

    def _stops(self, hasher: _BlockHasher, n_words: int) -> np.ndarray:
        """Return the end positions of zero-shift blocks. Vectorized with one cursor per chunk."""
        cursors = np.arange(self.length, n_words + 1, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_words + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            slots = hasher(cursors - self.block, self.block) % np.uint64(
                len(self.shifts)
            )
            shifts = self.shifts[slots]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


class ItemSearcher:
    """Searches texts for the word n-grams of benchmark items.

    Each pattern length has its own tables, so a short item does not reduce the shifts for the rest.
    """

    def __init__(
        self, items: Words, item_ids: list[str | None], window_words: int
    ) -> None:
        self._items = items
        self._item_ids = item_ids
        hasher = _BlockHasher(items)
        starts, lengths = items.windows(window_words)
        self._tables = [
            _PatternTable.build(hasher, starts[lengths == length], length)
            for length in np.unique(lengths).tolist()
        ]

    def search(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.ListArray, list[list[str]]]:
        """Return each text's word count, matched word positions and matched item ids."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        hasher = _BlockHasher(words)
        is_hit = np.zeros(len(words), bool)
        ids_by_text: list[set] = [set() for _ in range(len(texts))]
        ids_by_phrase: dict[bytes, set] = {}
        for table in self._tables:
            starts, bucket_starts, bucket_ends = table.candidates(hasher, len(words))
            phrases = words.phrases(starts, table.length)
            text_indices = words.text_of(starts)
            within_text = starts + table.length <= words.text_starts[text_indices + 1]
            for i in np.flatnonzero(within_text).tolist():
                phrase = phrases[i]
                if phrase not in ids_by_phrase:
                    bucket = table.pattern_starts[bucket_starts[i] : bucket_ends[i]]
                    ids_by_phrase[phrase] = self._confirm(phrase, bucket, table.length)
                if ids_by_phrase[phrase]:
                    is_hit[starts[i] : starts[i] + table.length] = True
                    ids_by_text[text_indices[i]] |= ids_by_phrase[phrase]
        hit_positions = np.flatnonzero(is_hit)
        hit_words = pa.ListArray.from_arrays(
            np.searchsorted(hit_positions, words.text_starts).astype(np.int32),
            (hit_positions - words.text_starts[words.text_of(hit_positions)]).astype(
                np.int32
            ),
        )
        return words.counts, hit_words, [list(ids - {None}) for ids in ids_by_text]

    def _confirm(self, phrase: bytes, bucket: np.ndarray, length: int) -> set:
        """Return the ids of items with a pattern in ``bucket`` that exactly matches ``phrase``."""
        patterns = zip(
            self._items.phrases(bucket, length), self._items.text_of(bucket).tolist()
        )
        return {
            self._item_ids[item_index]
            for pattern, item_index in patterns
            if pattern == phrase
        }
