"""Texts, words and lists of varying length as flat arrays, for the work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of all items, each larger than ``budget`` by less than its last item."""
    portion_no = sizes_to_offsets(sizes)[:-1] // budget
    cuts = np.flatnonzero(np.diff(portion_no, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def hash_columns(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    mixed = np.uint64(0)
    for part in parts:
        mixed = (mixed + part.astype(np.uint64)) * _GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(29)
    return mixed


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of numbers from 0 up, much faster if their positions fit beside them."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (1 << bits) - 1
    )


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Texts as UTF-8, with null as the empty text."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def get_text_buffers(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the offsets of the texts, without a copy."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slices of about ``max_bytes``, so that working memory does not follow the batch size."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one buffer, each behind a single space.

    Word ``i`` with its space is ``buffer[bounds[i]:bounds[i + 1]]``, so any run of words is one
    slice. Text ``t`` has the words from ``text_starts[t]`` up to ``text_starts[t + 1]``.
    """

    buffer: bytes
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> "Words":
        """Split at the ASCII ``separators``, which include the space. ``lower`` folds A-Z only."""
        table = bytes(SPACE if byte in separators else byte for byte in range(256))
        nothing, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        raw, offsets = get_text_buffers(
            pc.binary_join_element_wise(nothing, as_bytes(texts), space)
        )
        data = np.frombuffer(
            raw.tobytes().translate(table.lower() if lower else table), np.uint8
        )
        kept = data != SPACE
        spaces = np.flatnonzero(kept[1:] > kept[:-1])
        kept[spaces] = True
        squeezed = data[kept]
        bounds = np.append(np.flatnonzero(squeezed == SPACE), len(squeezed))
        return cls(squeezed.tobytes(), bounds, np.searchsorted(spaces, offsets))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.text_starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, side="right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and length of every run of ``size`` words; a shorter text is one run."""
        counts = self.counts
        n_windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        lengths = np.repeat(np.minimum(counts, size), n_windows)
        return concat_ranges(self.text_starts[:-1], n_windows), lengths

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        """Runs of words, joined by single spaces."""
        buffer = self.buffer
        begins = self.bounds[starts] + 1
        ends = self.bounds[starts + lengths]
        return [buffer[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]

    def encoded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Each word's number among the distinct words, and those words with their spaces."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.buffer)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary
