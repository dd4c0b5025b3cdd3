"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from array import array
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from searoom.llm.arrays import Words, as_bytes, get_text_buffers

_MAX_REMEMBERED_WORDS = 600_000
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,:;!?#$%&*)"
_PLAIN_WORD_PATTERN = f"^ [{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = " ".join(
    [
        "It's 10 o'clock,  Über-café.\n\tWe'll GO, née Éa. x <|endoftext|> e\u0301 \u0301",
        *(
            f"{c} x{c}{c}"
            for c in re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1"))
        ),
        *(f"So{mark} so.{mark}{mark}" for mark in _PUNCTUATION),
    ]
)


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without adding special tokens.

    If the vocabulary has an end-of-word suffix and ignores whitespace, each distinct word is
    encoded only once, which gives the same ids several times faster. If it is also
    case-insensitive, plain alphabetic words are lowercased here and bypass the tokenizer's
    normalization and regex pre-tokenization.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = bool(suffix) and token.endswith(suffix)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._goes_by_word = (
            bool(suffix)
            and not any(
                re.fullmatch(f"[ {_LETTERS}{_PUNCTUATION}]+", token.content)
                for token in added_tokens
            )
            and (
                self._agrees_by_word(folds_case=True)
                or self._agrees_by_word(folds_case=False)
            )
        )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each text, without truncation. A null text yields no ids."""
        return (
            self._by_word(texts)
            if self._goes_by_word
            else _encode_with_tokenizer(self._tokenizer, texts)
        )

    def _agrees_by_word(self, folds_case: bool) -> bool:
        """Set case folding, reset the cache, and check per-word encoding against the tokenizer."""
        self._folds_case = folds_case
        self._known = self._known_ids = pa.array([], pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        return self._by_word(probe) == _encode_with_tokenizer(self._tokenizer, probe)

    def _by_word(self, texts: pa.Array) -> pa.LargeBinaryArray:
        words = Words.of(texts, lower=False)
        codes, distinct_words = words.encoded()
        ids_by_code = _joined(
            self._recall(self._stems_and_marks(distinct_words)), np.s_[::2]
        )
        return _joined(ids_by_code.take(codes), words.text_starts)

    def _stems_and_marks(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Split plain words into (letters, trailing punctuation) and others into (word, empty)."""
        word_strings = words.cast(pa.large_string())
        is_plain = np.asarray(
            pc.match_substring_regex(word_strings, _PLAIN_WORD_PATTERN)
        )
        n_stem_bytes = pc.binary_length(
            pc.ascii_rtrim(word_strings, _PUNCTUATION)
        ).to_numpy()
        data, offsets = get_text_buffers(words)
        part_offsets = np.repeat(offsets, 2)[1:]
        part_offsets[1::2] = np.where(
            is_plain, offsets[:-1] + n_stem_bytes, offsets[1:]
        )
        parts = _to_binary_array(data, part_offsets).cast(pa.large_string())
        if self._folds_case:
            parts = pc.if_else(np.repeat(is_plain, 2), pc.utf8_lower(parts), parts)
        return as_bytes(parts)

    def _recall(self, parts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each part, encoding only cache misses.

        The bounded cache keeps the parts seen first, which include the common ones.
        """
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, parts]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._learn(dict_encoded.dictionary[n_cached:])]
        )
        self._known = dict_encoded.dictionary[:_MAX_REMEMBERED_WORDS]
        self._known_ids = ids[:_MAX_REMEMBERED_WORDS]
        return ids.take(dict_encoded.indices[n_cached:])

    def _learn(self, parts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode uncached parts. Plain stems are batched, then split at end-of-word tokens."""
        is_stem = np.asarray(
            pc.match_substring_regex(parts.cast(pa.large_string()), _PLAIN_WORD_PATTERN)
        )
        stems = parts.filter(is_stem)
        batches = _joined(stems, np.r_[: len(stems) : 32, len(stems)])
        data, _ = get_text_buffers(
            _encode_with_tokenizer(
                self._bare if self._folds_case else self._tokenizer, batches
            )
        )
        end_offsets = 4 + 4 * np.flatnonzero(self._ends_word[data.view("<u4")])
        if len(end_offsets) != len(stems):
            return _encode_with_tokenizer(self._tokenizer, parts)
        non_stem_ids = _encode_with_tokenizer(self._tokenizer, parts.filter(~is_stem))
        indices = (
            np.where(is_stem, is_stem.cumsum(), len(stems) + (~is_stem).cumsum()) - 1
        )
        return pa.concat_arrays(
            [_to_binary_array(data, np.r_[0, end_offsets]), non_stem_ids]
        ).take(indices)


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: pa.Array
) -> pa.LargeBinaryArray:
    ids, offsets = array("I"), [0]
    for batch in batched(texts.cast(pa.large_string()).fill_null("").to_pylist(), 256):
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
            offsets.append(4 * len(ids))
    return _to_binary_array(np.array(ids, "<u4"), np.array(offsets))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy binary array whose values are delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _joined(
    items: pa.LargeBinaryArray, bounds: np.ndarray | slice
) -> pa.LargeBinaryArray:
    """Concatenate the items between consecutive ``bounds`` without copying."""
    data, offsets = get_text_buffers(items)
    return _to_binary_array(data, offsets[bounds])
