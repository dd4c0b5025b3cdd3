"""Subword segmentation lattices and the forward-backward algorithm over them."""

from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from searoom.llm.arrays import get_text_buffers, parent_indices

WORD_START = "▁"
# No unigram model gives a piece a natural-log probability this low.
_MIN_LOG_PROBABILITY = -100


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary stored as a byte trie, where a space marks the start of a word.

    Pieces 0 to 255 are the single bytes, so every word can be segmented. The last score is for the
    end-of-text token. ``steps[i]`` is the transition into trie node ``i + 1``, encoded as
    ``256 * parent + byte``. ``piece_at[i]`` is the piece that ends at that node, or -1 if none.
    """

    log_probabilities: np.ndarray
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build from natural-log scores. Missing bytes and end-of-text get the minimum score."""
        min_score = min(scores.values())
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        prefixes = {piece[:n] for piece in scores for n in range(len(piece) + 1)}
        nodes = {
            p: node
            for node, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        log_scores = np.array([*scores.values(), min_score])
        return cls(
            log_scores - np.logaddexp.reduce(log_scores),
            np.array(
                [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in nodes if prefix]),
        )

    @classmethod
    def load(cls, model_file: str | Path) -> "Vocabulary":
        """Load a SentencePiece model, converting merge-rank scores to weights with Zipf's law."""
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if scores.min() < _MIN_LOG_PROBABILITY:
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            piece.replace(WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls.of(dict(zip(pieces, scores.tolist(), strict=True)))


class Lattice:
    """A segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces.

    The forward and backward passes are vectorised across words, one depth at a time. They run in
    log space, so a word of any length gets a finite score.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.LargeBinaryArray) -> None:
        data, offsets = get_text_buffers(words)
        word_indices = parent_indices(np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges = []
        for length in count(1):
            transitions = 256 * nodes + data[starts + length - 1]
            step_indices = np.minimum(
                np.searchsorted(vocabulary.steps, transitions),
                len(vocabulary.steps) - 1,
            )
            in_trie = vocabulary.steps[step_indices] == transitions
            starts = starts[in_trie]
            step_indices = step_indices[in_trie]
            piece_ids = vocabulary.piece_at[step_indices]
            match_starts = starts[piece_ids >= 0]
            edges.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            can_extend = starts + length < offsets[word_indices[starts] + 1]
            starts = starts[can_extend]
            nodes = step_indices[can_extend] + 1
            if not len(starts):
                break
        starts, ends, self._pieces = map(np.concatenate, zip(*edges))
        # A word of n bytes has n + 1 boundaries, none shared with adjacent words.
        self._words = word_indices[starts]
        self._begins, self._ends = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._n_boundaries = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural-log likelihood, marginalised over all its segmentations."""
        return self._sweep(log_probabilities, self._firsts, self._begins, self._ends)[
            self._lasts
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        forward = self._sweep(log_probabilities, self._firsts, self._begins, self._ends)
        backward = self._sweep(log_probabilities, self._lasts, self._ends, self._begins)
        edge_scores = (
            forward[self._begins]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        edge_counts = (
            np.exp(edge_scores - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        scores: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return, per boundary, the log of the total probability of all paths from its origin."""
        depths = np.abs(targets - origins[self._words])
        order = np.argsort(depths * self._n_boundaries + targets)
        sources = sources[order]
        targets = targets[order]
        scores = scores[self._pieces[order]]
        is_new_target = np.diff(targets, prepend=-1) != 0
        totals = np.zeros(self._n_boundaries)
        for low, high in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            group_starts = np.flatnonzero(is_new_target[low:high])
            path_scores = totals[sources[low:high]] + scores[low:high]
            totals[targets[low + group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return totals
