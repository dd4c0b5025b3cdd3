"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from searoom.llm.arrays import Words, sizes_to_offsets
from searoom.llm.frames import unique_column_name, map_texts, named
from searoom.llm.groups import BLOCK_ROWS, document_key, with_group_minimum
from searoom.llm.pigeonhole import N_BITS, find_spanning_edges
from searoom.operators.graphs import connected_components
from searoom.sources.scratch import materialize, materialize_steps

HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a whole text: a bit is 1 if set in over half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time,
    and a text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts
    without words have fingerprint 0.
    """

    def kernel(texts: pa.Array) -> tuple[np.ndarray]:
        words = Words.of(texts)
        starts, lengths = words.windows(shingle_words)
        digests = map(
            xxhash.xxh64_intdigest, words.phrases(starts, lengths), repeat(HASH_SEED)
        )
        n_shingles = np.diff(np.searchsorted(starts, words.text_starts))
        return (
            _majority_bits(np.fromiter(digests, np.uint64, len(starts)), n_shingles),
        )

    return map_texts(text, lambda: kernel, "bits long", portion_bytes=1 << 18)["bits"]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (a signed long) and
    ``component_id``, the minimum id in its group. Other columns are ignored. Documents with the
    same fingerprint collapse into one graph node, and all texts without words are duplicates of
    each other. A row with a null id is linked like any other, but ``component_id`` is null only if
    the group has no non-null id.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, block_rows)
    return grouped.selectExpr(
        "who.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the minimum id is kept. Ties are broken by a hash of the text and then by the other
    columns, so identical rows are also deduplicated.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, block_rows)
    doc_col, variant_col, rank_col = (
        unique_column_name(docs, name) for name in ("doc", "variant", "place")
    )
    representatives = (
        grouped.filter("who = leader")
        .select("who.doc", "who.variant")
        .toDF(doc_col, variant_col)
    )
    tiebreaker = struct(*(named(name) for name in docs.columns if name != "text")).cast(
        "string"
    )
    return (
        docs.withColumns(dict(zip((doc_col, variant_col), document_key(), strict=True)))
        .withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(doc_col, variant_col).orderBy(tiebreaker)
            ),
        )
        .filter(col(rank_col) == 1)
        .join(representatives, [doc_col, variant_col], "semi")
        .drop(doc_col, variant_col, rank_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each row's key (``who``), ``fingerprint`` and group representative (``leader``)."""

    def build_groups() -> DataFrame:
        doc, variant = document_key()
        row_key = struct(doc.alias("doc"), variant.alias("variant"), "doc_id").alias(
            "who"
        )
        fingerprints = docs.select(
            row_key, fingerprint("text", shingle_words).alias("fingerprint")
        )
        members = with_group_minimum(
            materialize(fingerprints, "signed"), ["fingerprint"], "who", "first"
        )
        members = materialize(members, "copies")
        nodes = members.filter("who = first")
        edges = find_spanning_edges(nodes, max_distance, block_rows).selectExpr(
            "0L AS graph", "*"
        )
        components = connected_components(materialize(edges, "links"), gather_by="src")
        linked_nodes = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
        representatives = with_group_minimum(
            materialize(linked_nodes, "linked"), ["component"], "who", "leader"
        )
        # Union in each linked fingerprint's representative as an extra row, which then becomes the
        # group minimum for that fingerprint.
        rows = members.selectExpr("fingerprint", "who", "true AS is_document").union(
            materialize(
                representatives.selectExpr(
                    "fingerprint", "leader", "false AS is_document"
                ),
                "leaders",
            )
        )
        return with_group_minimum(rows, ["fingerprint"], "who", "leader").filter(
            "is_document"
        )

    return materialize_steps(docs.sparkSession, build_groups, "groups")


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    is_nonempty = sizes > 0
    starts = sizes_to_offsets(sizes)[:-1][is_nonempty]
    majority = np.zeros(len(sizes), np.uint64)
    for bit in np.arange(N_BITS, dtype=np.uint64):
        n_set = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        majority[is_nonempty] |= (2 * n_set > sizes[is_nonempty]).astype(
            np.uint64
        ) << bit
    return majority.view(np.int64)
