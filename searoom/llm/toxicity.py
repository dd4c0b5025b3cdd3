"""Score toxicity by comparing compressed sizes under toxic and non-toxic zstandard dictionaries.

A few words can make a long document toxic without changing how well it compresses overall. The
comparison therefore runs on short windows, and a document is scored by the windows with the largest
savings. For the same reason, the toxic dictionary is trained only on windows that are
overrepresented in toxic documents.
"""

import math
import random
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if

from searoom.llm.arrays import NOT_ALPHANUMERIC, Words, hash_columns, parent_indices
from searoom.llm.frames import (
    TextKernel,
    balanced_sample,
    text_hash_fraction,
    map_texts,
    with_struct_fields,
)
from searoom.sources.scratch import materialize, scratch_scope

DICTIONARY_BYTES = 1 << 18
COMPRESSION_LEVEL = 6
N_TOP_WINDOWS = 3

_STEM_BYTES = (5, 6)
_MIN_ODDS_RATIO = 20
_NON_TOXIC_SAMPLE_WINDOWS = 16_000
_CALIBRATION_FOLDS = 3
_SHORT_TEXT_WINDOWS = 200
_MAX_CACHED_WINDOWS = 1_000_000
# zstandard stores a block uncompressed unless it shrinks; this padding ensures that it does.
_WINDOW_PADDING = b" " + bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, and logistic weights that map top savings to a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_bytes: int = 20_000
) -> ToxicityModel:
    """Fit a model on ``text``, joined by ``doc_id`` to the ``toxic`` label (1 or 0) in ``labels``.

    Training runs on the driver, on a bounded sample: at most ``max_rows`` whole texts of up to
    ``max_bytes``, half of them toxic. Scores are calibrated on out-of-fold savings and adjusted to
    the class prior, the toxic fraction of all labelled rows. If either class has too few texts,
    every text gets the prior as its score. Null texts and labels are ignored.
    """
    # Sample on text hashes so that only the sampled texts are ever shuffled.
    hashed_docs = docs.filter("text IS NOT NULL").select(
        "doc_id", "text", text_hash_fraction()
    )
    doc_metadata = hashed_docs.selectExpr(
        "doc_id", "draw", f"octet_length(text) <= {max_bytes} AS fits"
    )
    with scratch_scope():
        valid_labels = labels.selectExpr("doc_id", "toxic <> 0 AS label").dropna()
        labelled = materialize(doc_metadata.join(valid_labels, "doc_id"), "labelled")
        n_toxic, n_rows = labelled.agg(count_if("label"), F.count("*")).first()
        sample_keys = broadcast(
            balanced_sample(labelled.filter("fits").select("draw", "label"), max_rows)
        )
        sample = (
            hashed_docs.join(sample_keys, "draw")
            .select("text", "label")
            .distinct()
            .toArrow()
        )
    prior = (n_toxic + 0.1) / (n_rows + 1)
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy().astype(bool)
    if min(is_toxic.sum(), (~is_toxic).sum()) < _CALIBRATION_FOLDS:
        weights = np.zeros(N_TOP_WINDOWS + 2)
        weights[0] = math.log(prior / (1 - prior))
        return ToxicityModel(b"", b"", weights)

    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    features = np.empty((len(texts), N_TOP_WINDOWS + 2))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = folds == fold
        dictionaries = _train_dictionaries(texts.filter(~held_out), is_toxic[~held_out])
        features[held_out] = WindowComparer(*dictionaries).evidence(
            texts.filter(held_out)
        )
    weights = _calibrate(features, is_toxic, prior)
    return ToxicityModel(*_train_dictionaries(texts, is_toxic), weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= threshold``.

    The whole ``text`` is scored, and no other column is read. A null or empty text scores as one
    with no savings. Duplicate rows are kept, and existing columns with these names are replaced.
    """

    def make_kernel() -> TextKernel:
        comparer = WindowComparer(model.toxic, model.ordinary)

        def kernel(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            scores = _logistic(comparer.evidence(texts) @ model.weights)
            return scores, (scores >= threshold).astype(np.int32)

        return kernel

    return with_struct_fields(
        docs, map_texts("text", make_kernel, "score double, predicted int")
    )


class WindowComparer:
    """Compresses windows with both dictionaries. A window is a word with its surrounding spaces."""

    def __init__(self, toxic_dictionary: bytes, non_toxic_dictionary: bytes) -> None:
        self._toxic = _create_compressor(toxic_dictionary)
        self._ordinary = _create_compressor(non_toxic_dictionary)
        self._savings: dict[bytes, int] = {}

    def saving(self, word: bytes) -> int:
        """Return the bytes saved by using the toxic dictionary instead of the non-toxic one."""
        window = word + _WINDOW_PADDING
        return len(self._ordinary.compress(window)) - len(self._toxic.compress(window))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: an intercept, log-scaled length and the top savings.

        Length is included because longer texts have larger savings by chance.
        """
        words = Words.of(texts, NOT_ALPHANUMERIC)
        codes, distinct_words = words.encoded()
        windows = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if len(self._savings) > _MAX_CACHED_WINDOWS:
            self._savings.clear()
        self._savings.update(
            {w: self.saving(w) for w in windows if w not in self._savings}
        )
        savings = np.array([self._savings[window] for window in windows], np.int64)[
            codes
        ]

        positive_indices = np.flatnonzero(savings > 0)
        positive_indices = positive_indices[
            np.lexsort((-savings[positive_indices], words.text_of(positive_indices)))
        ]
        text_indices = words.text_of(positive_indices)
        rank = np.arange(len(positive_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        top_savings = np.zeros((len(texts), N_TOP_WINDOWS))
        is_top = rank < N_TOP_WINDOWS
        top_savings[text_indices[is_top], rank[is_top]] = savings[
            positive_indices[is_top]
        ]
        log_length = np.log1p(words.counts / _SHORT_TEXT_WINDOWS)
        return np.column_stack([np.ones(len(texts)), log_length, top_savings])


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that loads ``dictionary`` as raw content.

    As raw content, both dictionaries use the same entropy codes and differ only in their matches.
    The match search is thorough because a fast one often misses the longest match in one of the
    dictionaries, which adds noise as large as the saving on a toxic word.
    """
    content = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=64,
        dict_size=DICTIONARY_BYTES,
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=4,
        search_log=8,
        hash_log=18,
        chain_log=20,
        window_log=20,
    )
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _train_dictionaries(texts: pa.Array, is_toxic: np.ndarray) -> tuple[bytes, bytes]:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    codes, windows = words.encoded()
    # Deduplicate windows by their neighbours, so a passage shared across documents counts once.
    word_labels = is_toxic[parent_indices(words.counts)]
    context_hashes = hash_columns(
        np.roll(codes, 1), codes, np.roll(codes, -1), word_labels
    )
    unique_indices = np.unique(context_hashes, return_index=True)[1]
    toxic_counts, non_toxic_counts = (
        np.bincount(
            codes[unique_indices[word_labels[unique_indices] == label]],
            minlength=len(windows),
        )
        for label in (True, False)
    )
    is_toxic_window = _is_overrepresented(toxic_counts, non_toxic_counts)
    # Word forms too rare to be significant alone may be significant when grouped by stem.
    remaining_counts = [
        counts * ~is_toxic_window for counts in (toxic_counts, non_toxic_counts)
    ]
    for n_bytes in _STEM_BYTES:
        stems = (
            pc.binary_slice(windows, 0, n_bytes).dictionary_encode().indices.to_numpy()
        )
        is_toxic_stem = _is_overrepresented(
            *(np.bincount(stems, counts) for counts in remaining_counts)
        )
        is_toxic_window |= is_toxic_stem[stems] & (toxic_counts > non_toxic_counts)
    top_non_toxic = np.argsort(-non_toxic_counts * ~is_toxic_window, kind="stable")[
        :_NON_TOXIC_SAMPLE_WINDOWS
    ]
    top_non_toxic = top_non_toxic[~is_toxic_window[top_non_toxic]]
    return _train_dictionary(
        windows.filter(is_toxic_window).to_pylist()
    ), _train_dictionary(windows.take(top_non_toxic).to_pylist())


def _is_overrepresented(
    toxic_counts: np.ndarray, non_toxic_counts: np.ndarray
) -> np.ndarray:
    """Flag items that are strongly overrepresented in toxic text, allowing for multiple testing."""
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + non_toxic_counts.sum() + 2
    )
    total = np.maximum(toxic_counts + non_toxic_counts, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total * expected))
        for count, expected in (
            (toxic_counts, toxic_fraction),
            (non_toxic_counts, 1 - toxic_fraction),
        )
    )
    has_high_odds_ratio = (
        toxic_counts * (1 - toxic_fraction)
        >= _MIN_ODDS_RATIO * non_toxic_counts * toxic_fraction
    )
    return has_high_odds_ratio & (
        log_likelihood_ratio >= math.log(1 + np.count_nonzero(total > 2))
    )


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a dictionary on several random permutations of the windows to avoid position bias."""
    if not windows:
        return b""
    rng = random.Random(0)
    n_permutations = max(8, 4_000 // len(windows))
    stream = [
        window
        for _ in range(n_permutations)
        for window in rng.sample(windows, len(windows))
    ]
    samples = [b" ".join(batch) + b" " for batch in batched(stream, 32)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _calibrate(features: np.ndarray, is_toxic: np.ndarray, prior: float) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, then adjust the intercept to ``prior``."""
    ridge = np.diag([1e-3, *[1.0] * (features.shape[1] - 1)])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _logistic(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + ridge @ weights
        )
    weights[0] += math.log(prior / (1 - prior) * (~is_toxic).sum() / is_toxic.sum())
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
