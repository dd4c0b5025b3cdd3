"""Score documents by their likelihood under a subword unigram language model.

A document's probability is the sum over all its segmentations. Pieces do not span words, so the
sum factorises by word, and each distinct word in the corpus is scored once. The pieces come from an
existing vocabulary. Their weights are initialised from its scores and fitted to the training
documents by expectation maximisation (EM).

The corpus is scanned twice: once to count words and once to sum their scores. For the second scan,
the most frequent words are sent to every task, up to a fixed byte budget. Only the remaining words
are looked up with a join, which avoids skew from hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    sign,
    struct,
    zeroifnull,
)

from searoom.llm.arrays import Words, as_bytes, parent_indices, text_chunk_slices
from searoom.llm.frames import map_texts
from searoom.llm.lattice import Lattice, Vocabulary
from searoom.sources.scratch import materialize, materialize_steps

COMMON_WORD_BYTES = 12 << 20
# Prior strength: the vocabulary's original scores count as this many pieces of training text.
PRIOR_PIECES = 10_000

_CHUNK_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 17
_MAX_COMMON_WORD_LENGTH = 64
# Per-token values that are summed for each document.
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_steps: int = 2,
    smoothing: float = 0.1,
    common_word_bytes: int = COMMON_WORD_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return every row's log10 probability.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens), ``base_score`` (from word counts with additive
    ``smoothing``) and the lattice ``score``. If ``em_steps`` is 0 or there is no training data, the
    vocabulary's scores are used unchanged.

    Null text is treated as empty and has only the end-of-text token. Texts and words are never
    truncated. Duplicate rows are each counted and returned. A null ``held_out`` is treated as true.
    Other columns are ignored.
    """

    def compute_scores() -> DataFrame:
        is_held_out = coalesce(held_out, lit(True)).alias("held_out")
        corpus = docs.select(col("doc_id").cast("long"), is_held_out, "text")
        partial_counts = corpus.mapInArrow(
            _count_words, "word binary, count long, mentions long"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("count", "mentions"))
        word_counts = materialize(
            partial_counts.groupBy("word").agg(*sum_exprs), "words"
        )

        n_end_tokens = corpus.filter("NOT held_out").count()
        n_words, n_distinct_words = word_counts.selectExpr(
            "ifnull(sum(count), 0)", "count_if(count > 0)"
        ).first()
        smoothed_total = (
            n_words
            + n_end_tokens
            + smoothing * (n_distinct_words + bool(n_end_tokens) + 1)
        )
        log_probs = vocabulary.log_probabilities
        for _ in range(em_steps):
            log_probs = _run_em_step(
                vocabulary, log_probs, word_counts.filter("count > 0"), n_end_tokens
            )

        def score_words(words: pa.Array) -> tuple[np.ndarray]:
            return (Lattice(vocabulary, as_bytes(words)).log_likelihoods(log_probs),)

        def build_token_columns(count: Column, log_prob: Column) -> dict[str, Column]:
            values = (
                sign(count),
                log10((count + smoothing) / smoothed_total),
                log_prob / math.log(10),
            )
            return dict(zip(_SUM_COLUMNS, values, strict=True))

        log_likelihood = map_texts(
            "word", lambda: score_words, "log double", _LATTICE_BYTES
        )["log"]
        lexicon = word_counts.withColumns(
            build_token_columns(col("count"), log_likelihood)
        )
        end_token_cols = build_token_columns(lit(n_end_tokens), lit(log_probs[-1]))
        return _sum_word_scores(
            corpus, materialize(lexicon, "lexicon"), common_word_bytes
        ).select(
            "doc_id",
            "held_out",
            (col("n_words") + 1).alias("n_tokens"),
            (col("n_known") + end_token_cols["n_known"]).cast("long").alias("n_known"),
            lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            *(
                (col(name) + end_token_cols[name]).alias(name)
                for name in ("base_score", "score")
            ),
        )

    return materialize_steps(docs.sparkSession, compute_scores, "scores")


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            yield batch[chunk_slice], Words.of(batch["text"][chunk_slice])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk word counts over training rows (``count``) and all rows (``mentions``)."""
    for chunk, words in _iter_word_chunks(batches):
        codes, distinct_words = words.encoded()
        train_mask = np.repeat(~np.asarray(chunk["held_out"]), words.counts)
        counts = (
            np.bincount(subset, minlength=len(distinct_words))
            for subset in (codes[train_mask], codes)
        )
        yield pa.record_batch(
            [distinct_words.cast(pa.binary()), *counts], ["word", "count", "mentions"]
        )


def _collect_common_words(lexicon: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words and their lexicon values, up to ``max_bytes`` in total."""
    short_words = lexicon.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    freq_bucket = floor(4 * log2("mentions"))
    bucket_sizes = (
        short_words.groupBy(freq_bucket)
        .agg(F.sum(length("word") + 8 * len(_SUM_COLUMNS)))
        .collect()
    )
    buckets, n_bytes = (
        np.array(sorted(bucket_sizes, reverse=True), np.int64).reshape(-1, 2).T
    )
    selected_buckets = buckets[n_bytes.cumsum() <= max_bytes].tolist()
    return (
        short_words.filter(freq_bucket.isin(selected_buckets))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )


def _sum_word_scores(
    docs: DataFrame, lexicon: DataFrame, common_word_bytes: int
) -> DataFrame:
    """Return each document's ``n_words`` and the sums of its words' lexicon values."""
    common_words = _collect_common_words(lexicon, common_word_bytes)

    def sum_common_word_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup_keys = common_words["word"].cast(pa.large_binary())
        values = {
            name: np.append(common_words[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
        }
        for chunk, words in _iter_word_chunks(batches):
            codes, distinct_words = words.encoded()
            lookup_indices = (
                pc.index_in(distinct_words, lookup_keys).fill_null(-1).to_numpy()[codes]
            )
            doc_indices, rare_indices = parent_indices(words.counts), np.flatnonzero(
                lookup_indices < 0
            )
            sums = [
                np.bincount(doc_indices, values[name][lookup_indices], len(chunk))
                for name in _SUM_COLUMNS
            ]
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, words.text_starts).astype(np.int32),
                distinct_words.take(codes[rare_indices]).cast(pa.binary()),
            )
            columns = [
                *chunk.columns[:2],
                words.counts,
                rare_words,
                *np.array(sums, float),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "held_out", "n_words", "rare", *_SUM_COLUMNS]
            )

    schema = "doc_id long, held_out boolean, n_words long, rare array<binary>"
    partial_sums = docs.mapInArrow(
        sum_common_word_scores,
        schema + "".join(f", {name} double" for name in _SUM_COLUMNS),
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()), "begun"
    )
    rare_word_sums = (
        partial_sums.select("row", explode("rare").alias("word"))
        .join(lexicon, "word")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest"))
    )
    totals = {name: col(name) + zeroifnull(f"rest.{name}") for name in _SUM_COLUMNS}
    return partial_sums.join(rare_word_sums, "row", "left").withColumns(totals)


def _run_em_step(
    vocabulary: Vocabulary,
    log_probs: np.ndarray,
    word_counts: DataFrame,
    n_end_tokens: int,
) -> np.ndarray:
    """Run one EM step over all training words, collecting only one row per piece to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["word"], _LATTICE_BYTES):
                lattice = Lattice(vocabulary, as_bytes(batch["word"][chunk_slice]))
                piece_counts += lattice.expected_counts(
                    log_probs, batch["count"][chunk_slice].to_numpy()
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    expected_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = PRIOR_PIECES * np.exp(vocabulary.log_probabilities)
    piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    piece_counts[-1] += n_end_tokens
    return np.log(piece_counts / piece_counts.sum())
