"""Identify document languages with a byte-level CNN trained on labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searoom.llm.byte_cnn import ByteCnn, byte_windows
from searoom.llm.frames import (
    balanced_sample,
    text_hash_fraction,
    map_texts,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
EXCERPT_CHARS = 400


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network. Both are unset if there was no training data."""

    languages: Sequence[str] = ()
    network: ByteCnn | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, averaged over windows."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, text_indices = byte_windows(
            texts, WINDOW_BYTES, self.network.max_width - 1
        )
        weighted_probs = self.network.probabilities(windows).T * _count_letter_bytes(
            windows
        )
        totals = np.array(
            [np.bincount(text_indices, probs, len(texts)) for probs in weighted_probs]
        )
        scores = totals.max(axis=0) / np.maximum(totals.sum(axis=0), 1e-9)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        )
        predictions = np.array(self.languages, object)[totals.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 12_000,
    kernel_widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    n_steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null or with no letters.

    Training runs on the driver, using at most ``max_rows`` texts balanced across languages. Each
    text contributes a 400-character excerpt at an offset derived from its hash.
    """
    valid_docs = labelled_docs.filter(col("text").rlike(LETTER_PATTERN)).select(
        "text", "lang", text_hash_fraction()
    )
    start_sql = f"1 + pmod(hash(text), greatest(length(text) - {EXCERPT_CHARS}, 1))"
    excerpt_sql = f"substr(text, {start_sql}, {EXCERPT_CHARS}) AS text"
    sample = balanced_sample(
        valid_docs.selectExpr("lang AS label", "draw", excerpt_sql), max_rows
    )
    sample = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    if not sample.num_rows:
        return LanguageModel()
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    network = ByteCnn.untrained(
        len(languages), kernel_widths, filters_per_width, depth=8, seed=seed
    )
    windows, text_indices = byte_windows(
        sample["text"].combine_chunks(), WINDOW_BYTES, WINDOW_BYTES // 2
    )
    network.train(windows, class_ids[text_indices], n_steps, batch_size=64, seed=seed)
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), replacing any columns with those names.

    Windows cover the full ``text``, regardless of length, and are weighted by letter bytes, so
    mixed-language text gets its dominant language with a lower score. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model is untrained. Only ``text`` is
    read, and duplicate rows are preserved.
    """
    schema = "lang_pred string, score double"
    return with_struct_fields(docs, map_texts("text", lambda: model.predict, schema))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a known language.

    If the model is untrained, only texts with no letters are dropped.
    """
    if model.network is None:
        return docs.filter(col("text").rlike(LETTER_PATTERN))

    def is_accepted(texts: pa.Array) -> tuple[np.ndarray]:
        languages, scores = model.predict(texts)
        return ((languages != UNDETERMINED) & (scores >= min_score),)

    return docs.filter(
        map_texts("text", lambda: is_accepted, "accepted boolean")["accepted"]
    )


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each window that are a-z or part of a non-ASCII character."""
    return ((windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80)).sum(
        axis=1
    )
