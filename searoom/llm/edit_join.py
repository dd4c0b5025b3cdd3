"""Edit-distance self-join that finds the earliest preceding near-duplicate of each corpus line.

Segment hashes serve as blocking keys, with no false negatives. Lines that share a segment at
compatible positions are grouped under a *hub*, their minimum id, and compared within that group.
Near-duplicates share many segments but few hubs, so each text is shuffled only a few times and
candidate pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, monotonically_increasing_id

from searoom.functions.planning import broadcast_if_small, prefilter_by_keys
from searoom.llm.arrays import (
    as_bytes,
    get_text_buffers,
    hash_columns,
    sizes_to_offsets,
    chunk_slices,
    stable_argsort,
    text_chunk_slices,
)
from searoom.llm.edit_distance import (
    character_counts,
    batch_first_within_edits,
    edit_distance_lower_bound,
)
from searoom.llm.frames import map_texts, with_struct_fields
from searoom.llm.groups import Pairs, compare_in_tiles, with_tiles
from searoom.llm.segments import (
    LengthClass,
    LineMatchRule,
    select_segments,
    build_frequent_segment_bitmap,
)
from searoom.sources.scratch import materialize, materialize_steps

# The length classes of a large corpus are joined in passes, each of which frees its scratch space.
MAX_PASSES = 3
CHARS_PER_TURN = 256 << 20
CHARS_PER_SHARD = 4 << 20
# The sample identifies frequent segments to avoid. It affects performance, never the result.
SAMPLE_CHARS = 16 << 20
MAX_SAMPLE_SHARE = 1 / 8
# An entry with this many similar-length entries in its bucket is kept without a position check.
N_NEIGHBOURS = 64
N_LEADERS = 8
LINES_PER_BATCH = 256
N_KNOWN_HUBS = 8
MAX_UNSCREENED_SHARE = 1
# When sizing tiles, a line counts as one extra row per this many characters.
CHARS_PER_ROW = 2_048
# Sentinel start position for a segment that occurs more than once in a line.
ANY_POSITION = -1

_ENTRY_DTYPE = np.dtype([("key", "i8"), ("id", "i8"), ("chars", "i4"), ("start", "i4")])
# Keys and ids are shuffled as 32-bit halves, since the high halves barely vary and compress well.
_PACKED_BLOCK_SCHEMA = (
    "shard long, is_common boolean, n_entries long, key_low binary, "
    + ", ".join(
        f"{name} struct<least: long, excess: binary>"
        for name in ("key_high", "id_low", "id_high", "chars", "start")
    )
)
# Texts are stored only briefly. Small pages let readers skip line lengths they do not need.
_TEXT_PARQUET_OPTIONS = {
    "parquet.compression.codec.zstd.level": 1,
    "parquet.page.row.count.limit": 512,
}
_HUBS_SCHEMA = "id long, hubs array<long>"


def find_earliest_near_duplicates(
    lines: DataFrame, rule: LineMatchRule, block_rows: int
) -> DataFrame:
    """Return each ``member`` whose ``line`` matches a lower member's, and the lowest as ``match``."""
    spark = lines.sparkSession
    sorted_lines = lines.withColumn("chars", length("line")).sortWithinPartitions(
        "chars"
    )
    lines = _stored(
        sorted_lines.withColumn("id", monotonically_increasing_id()), "lines"
    )
    n_chars, max_length = lines.agg(F.sum("chars"), F.max("chars")).fillna(0).first()
    classes = list(rule.length_classes(max(max_length, 2)))
    n_passes = min(1 + n_chars // CHARS_PER_TURN, MAX_PASSES, len(classes))
    n_shards = 1 + n_chars // n_passes // CHARS_PER_SHARD
    sample = lines.select("line").sample(
        min(SAMPLE_CHARS / (n_chars + 1), MAX_SAMPLE_SHARE), 0
    )
    frequent = spark.sparkContext.broadcast(
        build_frequent_segment_bitmap(sample.toArrow()["line"], rule)
    )

    def find_matches(pass_classes: Sequence[LengthClass]) -> DataFrame:
        pass_lines = lines.filter(
            " OR ".join(
                f"chars BETWEEN {c.shortest} AND {c.longest}" for c in pass_classes
            )
        )
        hubs = _assign_hubs(pass_lines, rule, pass_classes, frequent, n_shards)
        return _find_earliest_matches(
            pass_lines,
            hubs,
            rule,
            block_rows,
            MAX_UNSCREENED_SHARE * n_chars / n_passes,
        )

    def run_pass(pass_idx: int) -> DataFrame:
        return materialize_steps(
            spark, partial(find_matches, classes[pass_idx::n_passes]), "matches"
        )

    matches = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    frequent.destroy()
    return matches.groupBy("member").agg(F.min("match").alias("match"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    return materialize(df, purpose, "zstd", _TEXT_PARQUET_OPTIONS)


def _assign_hubs(
    lines: DataFrame,
    rule: LineMatchRule,
    classes: Sequence[LengthClass],
    frequent: Broadcast,
    n_shards: int,
) -> DataFrame:
    """Return the sorted ``hubs`` of each ``id`` that has any.

    Near-duplicate lines within ``classes`` always share at least one hub.
    """
    # Almost all buckets hold a single segment, so shuffle packed blocks instead of individual rows.
    assignments = materialize(
        lines.select("id", "chars", "line")
        .mapInArrow(
            partial(_pack_segment_entries, rule, classes, frequent, n_shards),
            _PACKED_BLOCK_SCHEMA,
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_emit_hub_assignments, rule),
            "id long, hub long, key long, ids array<long>",
        ),
        "sifted",
    )
    hot_keys = assignments.filter("key IS NOT NULL").drop("hub")
    hub_by_key = materialize(
        hot_keys.groupBy("key").agg(F.min("id").alias("hub")), "firsts"
    )
    hot_hubs = hot_keys.join(broadcast_if_small(hub_by_key), "key").select("hub", "ids")
    rare_assignments = (
        assignments.filter("hub IS NOT NULL").select("id", "hub").distinct()
    )
    rare_hubs = rare_assignments.selectExpr("id", "array(hub) AS hubs")
    return _merge_hubs(
        rare_hubs.unionByName(hot_hubs.mapInArrow(_group_hubs_by_line, _HUBS_SCHEMA))
    )


def _merge_hubs(hubs: DataFrame) -> DataFrame:
    merged = expr("sort_array(array_distinct(flatten(collect_list(hubs)))) AS hubs")
    return materialize(hubs.groupBy("id").agg(merged), "hubs")


def _find_earliest_matches(
    lines: DataFrame,
    hubs: DataFrame,
    rule: LineMatchRule,
    block_rows: int,
    max_chars: float,
) -> DataFrame:
    """Return the earliest match of each line among the lines that share a hub with it.

    If more than ``max_chars`` characters would be shuffled, prefilter on character histograms. This
    removes almost all false-positive candidates, which become more common as the corpus grows.
    """

    def compare_by_hub(
        df: DataFrame, kernel: Callable, schema: str, *columns: str
    ) -> DataFrame:
        side_flags = "true AS indexed", "true AS probing"
        entries = df.selectExpr(
            "member", "chars", *columns, "explode(hubs) AS key", *side_flags
        )
        tiled = with_tiles(entries, block_rows, weight=f"1 + chars DIV {CHARS_PER_ROW}")
        return compare_in_tiles(tiled, partial(kernel, rule), schema)

    candidates = prefilter_by_keys(lines, hubs, ["id"]).join(
        hubs.hint("shuffle_hash"), "id"
    )
    counts = map_texts("line", lambda: _encode_character_counts, "counts binary")
    candidates = _stored(with_struct_fields(candidates, counts), "gathered")
    if (
        candidates.selectExpr("coalesce(sum(bigint(chars) * size(hubs)), 0)").first()[0]
        > max_chars
    ):
        hubs = _merge_hubs(
            compare_by_hub(candidates, _prefilter_hubs, _HUBS_SCHEMA, "id", "counts")
        ).hint("shuffle_hash")
        candidates = _stored(candidates.drop("hubs").join(hubs, "id"), "gathered")
    member_type = lines.schema["member"].dataType.simpleString()
    columns = "line", "counts", f"slice(hubs, 1, {N_KNOWN_HUBS}) AS first_hubs"
    matches = compare_by_hub(
        candidates,
        _verify_candidate_pairs,
        f"member {member_type}, match {member_type}",
        *columns,
    )
    return matches.groupBy("member").agg(F.min("match").alias("match"))


def _pack_segment_entries(
    rule: LineMatchRule,
    classes: Sequence[LengthClass],
    frequent: Broadcast,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Truncate keys to suit the corpus size. A collision costs a comparison but never loses a match.
    key_mask = (1 << min((n_shards * CHARS_PER_SHARD).bit_length() + 6, 62)) - 1
    for batch in batches:
        for chunk in text_chunk_slices(batch["line"], 4 << 20):
            lines = batch[chunk]
            segments = zip(*_iter_segments(lines, rule, classes, frequent.value))
            rows, keys, starts = map(np.concatenate, segments)
            keys &= key_mask
            ids = lines["id"].to_numpy()
            order = _duplicate_key_indices(keys)
            repeats = np.flatnonzero(
                (np.diff(keys[order]) == 0) & (np.diff(rows[order]) == 0)
            )
            starts[order[repeats]], duplicate_indices = ANY_POSITION, order[repeats + 1]
            order = np.delete(order, repeats + 1)
            sorted_keys = keys.take(order)
            # Salt all but the first N_LEADERS entries of a hot key by line id to avoid shard skew.
            hot_positions = np.flatnonzero(
                sorted_keys[N_LEADERS:] == sorted_keys[:-N_LEADERS]
            )
            salted_indices = order[hot_positions + N_LEADERS]
            shards = (keys // (key_mask // n_shards + 1)).astype(
                np.min_scalar_type(2 * n_shards)
            )
            shards[salted_indices] = hash_columns(
                ids[rows[salted_indices]] // LINES_PER_BATCH
            ) % np.uint64(n_shards)
            # Put each shard's hot-key entries in a second block, and deduplicate segments per line.
            block_ids = 2 * shards
            block_ids[np.append(order[hot_positions], salted_indices)] |= 1
            block_ids[duplicate_indices] = 2 * n_shards
            order = np.argsort(block_ids, kind="stable")[
                : len(keys) - len(duplicate_indices)
            ]
            block_ids = block_ids.take(order)
            rows = rows.take(order).astype(np.intp)
            offsets = _run_offsets(block_ids)
            shards, is_common = np.divmod(block_ids[offsets[:-1]].astype(np.int64), 2)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "is_common": is_common > 0,
                    "n_entries": np.diff(offsets),
                    "key_low": _to_binary_array(
                        keys.astype(np.uint32).take(order), offsets
                    ),
                    "key_high": _encode_field(
                        (keys >> 32).astype(np.uint32), order, offsets
                    ),
                    "id_low": _encode_field(ids.astype(np.uint32), rows, offsets),
                    "id_high": _encode_field(ids >> 32, rows, offsets),
                    "chars": _encode_field(lines["chars"].to_numpy(), rows, offsets),
                    "start": _encode_field(starts, order, offsets),
                }
            )


def _iter_segments(
    lines: pa.RecordBatch,
    rule: LineMatchRule,
    classes: Sequence[LengthClass],
    frequent: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    lengths = lines["chars"].to_numpy()
    for length_class in classes:
        rows = np.flatnonzero(
            (lengths >= length_class.shortest) & (lengths <= length_class.longest)
        )
        rows = rows[stable_argsort(lengths[rows])].astype(np.int32)
        for chunk in chunk_slices(lengths[rows], 1 << 18):
            texts = _to_string_list(lines["line"].take(rows[chunk]))
            line_indices, keys, starts = select_segments(
                texts, rule, length_class, frequent
            )
            yield rows[chunk].take(line_indices), keys, starts.astype(np.int32)


def _to_string_list(texts: pa.Array | pa.ChunkedArray) -> list:
    """Convert to a Python list via NumPy, which is several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur more than once, sorted by key and then by index."""
    order = stable_argsort(keys)
    sorted_keys = keys.take(order)
    equals_previous = np.concatenate(
        [[False], sorted_keys[1:] == sorted_keys[:-1], [False]]
    )
    return order[equals_previous[1:] | equals_previous[:-1]]


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of ``values`` as a binary array, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode_field(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> pa.StructArray:
    """Frame-of-reference encode ``values[indices]`` into blocks of a minimum and narrow deltas."""
    base = values.min()
    deltas = (
        (values - base).astype(np.min_scalar_type(values.max() - base)).take(indices)
    )
    fields = np.full(len(offsets) - 1, base, np.int64), _to_binary_array(
        deltas, offsets
    )
    return pa.StructArray.from_arrays(fields, ["least", "excess"])


def _decode_field(
    parcels: pa.Table, name: str, parcel: np.ndarray, entry: np.ndarray
) -> np.ndarray:
    """Decode a field at the given block indices (``parcel``) and in-block indices (``entry``)."""
    bases, deltas = parcels[name].combine_chunks().flatten()
    data, offsets = get_text_buffers(as_bytes(deltas))
    widths = np.diff(offsets) // parcels["n_entries"].to_numpy()
    masks = np.where(widths < 8, (1 << 8 * widths) - 1, -1)
    unaligned_words = np.ndarray(len(data), np.int64, np.pad(data, (0, 7)), strides=1)
    values = unaligned_words[offsets.take(parcel) + entry * widths.take(parcel)]
    return bases.to_numpy().take(parcel) + (values & masks.take(parcel))


def _find_candidate_entries(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's entries that may share a key, and a mask of those from hot-key blocks."""
    sizes, is_common = (parcels[name].to_numpy() for name in ("n_entries", "is_common"))
    key_low = get_text_buffers(as_bytes(parcels["key_low"].combine_chunks()))[0].view(
        np.uint32
    )
    is_candidate = is_common.repeat(sizes)
    offsets = sizes_to_offsets(sizes)
    is_candidate[_duplicate_key_indices(key_low)] = True
    indices = np.flatnonzero(is_candidate)
    block_idx = offsets.searchsorted(indices, side="right") - 1
    decode = partial(
        _decode_field, parcels, parcel=block_idx, entry=indices - offsets[block_idx]
    )
    entries = np.empty(len(indices), _ENTRY_DTYPE)
    entries["key"] = decode("key_high") << 32 | key_low[indices]
    entries["id"] = decode("id_high") << 32 | decode("id_low")
    entries["chars"], entries["start"] = decode("chars"), decode("start")
    return entries, is_common[block_idx]


def _emit_hub_assignments(
    rule: LineMatchRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``id`` and ``hub`` of each entry that has a candidate match.

    A hot ``key`` may span shards, so it yields one row per shard instead, holding its ``ids`` and
    their minimum.
    """
    runs = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(_run_offsets(batch["shard"].to_numpy()).tolist())
    )
    for _, shard_batches in groupby(runs, lambda run: run["shard"][0].as_py()):
        entries, is_common = _find_candidate_entries(
            pa.Table.from_batches(shard_batches)
        )
        is_hot_key = np.isin(entries["key"], entries["key"][is_common])
        keys, ids = _group_distinct_values(
            entries["key"][is_hot_key], entries["id"][is_hot_key]
        )
        min_ids = ids.values.take(ids.offsets[:-1])
        nulls = pa.nulls(len(keys), pa.int64())
        yield pa.record_batch({"id": min_ids, "hub": nulls, "key": keys, "ids": ids})

        entries = _filter_by_length_and_position(rule, entries[~is_hot_key])
        _, starts, sizes = np.unique(
            entries["key"], return_index=True, return_counts=True
        )
        hubs = np.minimum.reduceat(entries["id"], starts).repeat(sizes)
        assignments = pa.table({"id": entries["id"].copy(), "hub": hubs})
        assignments = assignments.group_by(["id", "hub"], use_threads=False).aggregate(
            []
        )
        assignments = assignments.append_column(
            "key", pa.nulls(len(assignments), pa.int64())
        )
        yield from assignments.append_column(
            "ids", pa.nulls(len(assignments), ids.type)
        ).to_batches()


def _group_hubs_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Invert ``(hub, ids)`` rows into ``(id, hubs)`` rows."""
    for batch in batches:
        hubs = batch["hub"].to_numpy()
        sizes = batch["ids"].value_lengths().to_numpy()
        for chunk in chunk_slices(sizes, 1 << 20):
            ids = batch["ids"][chunk].flatten().to_numpy()
            yield pa.record_batch(
                [*_group_distinct_values(ids, hubs[chunk].repeat(sizes[chunk]))],
                ["id", "hubs"],
            )


def _group_distinct_values(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct keys and the sorted distinct values for each key."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    keys, starts = np.unique(keys[is_new], return_index=True)
    offsets = np.append(starts, is_new.sum()).astype(np.int32)
    return keys, pa.ListArray.from_arrays(offsets, values[is_new])


def _filter_by_length_and_position(
    rule: LineMatchRule, entries: np.ndarray
) -> np.ndarray:
    """Keep entries whose length and start may be within the edit limit of a same-key entry.

    The result is sorted by key.
    """
    entries = entries.take(np.lexsort((entries["chars"], entries["key"])))
    keys, lengths, starts = (entries[name].copy() for name in ("key", "chars", "start"))
    max_edits = rule.max_edits(lengths)
    is_candidate = np.zeros(len(entries), bool)
    longer = np.arange(len(entries))
    for lag in range(1, N_NEIGHBOURS + 1):
        longer = longer[longer >= lag]
        length_diff = lengths[longer] - lengths[longer - lag]
        in_range = (keys[longer] == keys[longer - lag]) & (
            length_diff <= max_edits[longer]
        )
        longer, shorter, length_diff = (
            longer[in_range],
            longer[in_range] - lag,
            length_diff[in_range],
        )
        has_position = (starts[longer] != ANY_POSITION) & (
            starts[shorter] != ANY_POSITION
        )
        shift = np.where(
            has_position & (lag < N_NEIGHBOURS), starts[longer] - starts[shorter], 0
        )
        is_compatible = np.abs(shift) + np.abs(length_diff - shift) <= max_edits[longer]
        is_candidate[longer[is_compatible]] = is_candidate[shorter[is_compatible]] = (
            True
        )
    return entries[is_candidate]


def _encode_character_counts(lines: pa.Array) -> tuple[pa.BinaryArray]:
    counts = character_counts(_to_string_list(lines))
    return (
        _to_binary_array(counts.ravel(), np.arange(len(counts) + 1) * counts.shape[1]),
    )


def _filter_candidate_pairs(
    rule: LineMatchRule, table: pa.Table, pairs: Pairs
) -> Pairs:
    """Yield the (line, earlier line) pairs that pass the length and character-histogram filters."""
    lengths = table["chars"].to_numpy()
    doc_ids, positions = (field.to_numpy() for field in table["member"].flatten())
    counts = get_text_buffers(as_bytes(table["counts"].combine_chunks()))[0].reshape(
        len(table), -1
    )
    max_edits = rule.max_edits(lengths)
    for left, right in pairs:
        limits = np.maximum(max_edits[left], max_edits[right])
        is_candidate = (right < left) & (
            np.abs(lengths[left] - lengths[right]) <= limits
        )
        left = left[is_candidate]
        right = right[is_candidate]
        limits = limits[is_candidate]
        is_candidate = edit_distance_lower_bound(counts, left, right) <= limits
        is_candidate &= (doc_ids[left] != doc_ids[right]) | (
            positions[left] != positions[right]
        )
        yield left[is_candidate], right[is_candidate]


def _prefilter_hubs(
    rule: LineMatchRule, table: pa.Table, pairs: Pairs
) -> pa.RecordBatch:
    """For each line in the given tiles, return the ``hubs`` in which it has a candidate match."""
    has_candidate = np.zeros(len(table), bool)
    for left, right in _filter_candidate_pairs(rule, table, pairs):
        has_candidate[left] = has_candidate[right] = True
    ids, hubs = _group_distinct_values(
        *(table[name].to_numpy()[has_candidate] for name in ("id", "key"))
    )
    return pa.record_batch({"id": ids, "hubs": hubs})


def _verify_candidate_pairs(
    rule: LineMatchRule, table: pa.Table, pairs: Pairs
) -> pa.RecordBatch:
    """Return the earliest preceding near-duplicate of each probing line within its tile."""
    texts = _to_string_list(table["line"])
    max_edits = rule.max_edits(table["chars"].to_numpy())
    first_hubs = table["first_hubs"].combine_chunks()
    hubs = first_hubs.flatten().to_numpy().tolist()
    sizes = first_hubs.value_lengths().to_numpy()
    keys = table["key"].to_numpy().tolist()
    offsets = sizes_to_offsets(sizes).tolist()
    matches = np.full(len(table), -1)
    for left, right in _filter_candidate_pairs(rule, table, pairs):
        lower_hubs = {
            row: {
                hub for hub in hubs[offsets[row] : offsets[row + 1]] if hub < keys[row]
            }
            for row in np.union1d(left, right).tolist()
        }
        rows, starts = np.unique(left, return_index=True)
        earlier_rows, query_rows, queries = right.tolist(), [], []
        for row, (start, end) in zip(
            rows.tolist(), pairwise([*starts.tolist(), len(left)])
        ):
            # Skip pairs that share a lower hub, since they are compared under that hub.
            if candidates := [
                i
                for i in earlier_rows[start:end]
                if lower_hubs[row].isdisjoint(lower_hubs[i])
            ]:
                limits = np.maximum(max_edits[row], max_edits[candidates]).tolist()
                query_rows.append((row, candidates))
                queries.append((texts[row], [texts[i] for i in candidates], limits))
        for query_idx, match_idx in batch_first_within_edits(queries).items():
            row, candidates = query_rows[query_idx]
            matches[row] = candidates[match_idx]
    rows = np.flatnonzero(matches >= 0)
    members = table["member"].combine_chunks()
    return pa.record_batch(
        {"member": members.take(rows), "match": members.take(matches[rows])}
    )
