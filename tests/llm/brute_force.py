"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterator

import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_lowercase(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list, list]:
    """Return the word count, matched word positions and matched benchmark item IDs."""
    words = tokenize_lowercase(text, ALPHANUMERIC_WORD_PATTERN)
    matched_positions, matched_ids = set(), set()
    for item_id, item_text in items:
        item_words = tokenize_lowercase(item_text, ALPHANUMERIC_WORD_PATTERN)
        n = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def count_repetitions(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def edit_distance(source: str, target: str) -> int:
    column = list(range(len(source) + 1))
    for j, target_char in enumerate(target, start=1):
        previous, column = column, [j]
        for i, source_char in enumerate(source):
            substitution_cost = previous[i] + (source_char != target_char)
            column.append(min(substitution_cost, previous[i + 1] + 1, column[-1] + 1))
    return column[-1]


def simhash(text: str | None, size: int = 4) -> int:
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    ]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def enumerate_segmentations(
    word: bytes, piece_ids: dict[bytes, int]
) -> Iterator[tuple[int, ...]]:
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in piece_ids:
            yield from (
                (piece_ids[word[:end]], *rest)
                for rest in enumerate_segmentations(word[end:], piece_ids)
            )
