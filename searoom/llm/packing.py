"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver, where ``packing_plan`` chooses the
packing patterns and the number of sequences for each. The plan reserves a slot for the n-th piece
of each length, so Spark only has to rank the pieces within each length.
"""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from searoom.functions.planning import broadcast_if_small
from searoom.llm.frames import TextKernel, map_texts, named, with_struct_fields
from searoom.llm.packing_plan import Pattern, plan_packing
from searoom.llm.tokenizing import Encoder
from searoom.sources.scratch import materialize
from searoom.sources.tables import create_local_df

ID_BYTES = 4
MIN_SHARD_ROWS = 256
MAX_SHARDS = 100_000
# The encoder looks up each distinct word once per chunk, so use larger chunks than usual.
ENCODED_BYTES = 8 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2_048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Null or empty text yields one piece containing only ``eos_id``. Duplicate rows
    and rows with a null id each yield their own pieces, and other columns are ignored. Executors do
    not need access to ``tokenizer_file``.
    """
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")

    def make_kernel() -> TextKernel:
        encoder = Encoder(tokenizer_definition)
        eos_and_separator = [
            pa.scalar(b, pa.large_binary())
            for b in (eos_id.to_bytes(ID_BYTES, "little"), b"")
        ]

        def kernel(texts: pa.Array) -> tuple[list[list[bytes]]]:
            encoded = pc.binary_join_element_wise(
                encoder.encode(texts), *eos_and_separator
            ).to_pylist()
            step = ID_BYTES * capacity
            return (
                [
                    [ids[i : i + step] for i in range(0, len(ids), step)]
                    for ids in encoded
                ],
            )

        return kernel

    pieces = map_texts("text", make_kernel, "pieces array<binary>", ENCODED_BYTES)[
        "pieces"
    ]
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2_048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have a ``length`` between 1 and ``capacity``. Other columns must be sortable and
    are passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input returns no rows. The result does not depend on row order or partitioning.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    row_struct = struct(*map(named, columns)).alias("row")
    piece_rows = materialize(pieces.select("length", row_struct), "pieces")
    length_counts = piece_rows.groupBy("length").count().take(capacity + 1)
    plan = plan_packing({length or 0: n for length, n in length_counts}, capacity)
    schema = "length long, first_rank long, end_rank long, copies long, first_id long, base long"
    slots = broadcast_if_small(create_local_df(spark, _plan_to_slots(plan), schema))
    assignment_sql = """named_struct(
        'sequence_id', first_id + (rank - first_rank) DIV copies,
        'offset', base + (rank - first_rank) % copies * length)"""
    assigned_pieces = (
        _rank_within_length(piece_rows, dict(length_counts))
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    passthrough_names = [
        name for name in columns if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_cols = (col("row")[name].alias(name) for name in passthrough_names)
    return with_struct_fields(assigned_pieces, expr(assignment_sql)).select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for its attention mask."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .selectExpr(
            "sequence_id",
            "aggregate(members.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "members.doc_id AS doc_ids",
            "members.offset AS offsets",
        )
    )


def _plan_to_slots(plan: Counter[Pattern]) -> list[tuple]:
    """Return one row per pattern and piece length, with the range of ranks assigned to it."""
    slots = []
    n_assigned: Counter[int] = Counter()
    first_id = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        base_offset = 0
        for length, copies in pattern:
            first_rank = n_assigned[length]
            n_assigned[length] += n_sequences * copies
            slots.append(
                (length, first_rank, n_assigned[length], copies, first_id, base_offset)
            )
            base_offset += length * copies
        first_id += n_sequences
    return slots


def _rank_within_length(piece_rows: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, sharding frequent lengths to avoid skew.

    The shard count is at most ``MAX_SHARDS`` plus one per length, which bounds the broadcast size.
    """
    rows_per_shard = max(MIN_SHARD_ROWS, sum(histogram.values()) // MAX_SHARDS + 1)
    shard_counts = [
        (length, -(-n // rows_per_shard)) for length, n in histogram.items()
    ]
    shards_per_length = create_local_df(
        piece_rows.sparkSession, shard_counts, "length long, n_shards long"
    )
    sharded = piece_rows.join(broadcast(shards_per_length), "length").selectExpr(
        "length", "row", "pmod(xxhash64(row), n_shards) AS shard"
    )
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.selectExpr(
        "length",
        "shard",
        "sum(count) OVER (PARTITION BY length ORDER BY shard) - count AS before",
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("row")) - 1
    )
    return (
        sharded.withColumn("rank", rank_in_shard)
        .join(broadcast(shard_offsets), ["length", "shard"])
        .withColumn("rank", col("rank") + col("before"))
    )
