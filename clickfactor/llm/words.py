"""Word and n-gram hashes of whole texts, computed with NumPy.

A word is a run of characters other than space and the five ASCII control
characters 9 to 13; the letters A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 17  # bytes hashed at once; longer texts are cut between words
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACES] = 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, factor in enumerate((BASE, INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _blocks(data: np.ndarray):
    """The bytes in blocks that end between words."""
    start = 0
    while len(data) - start > BLOCK:
        gaps = np.flatnonzero(_SPACES[data[start:start + BLOCK]])
        if len(gaps):
            end = start + int(gaps[-1]) + 1
        else:  # a word longer than a block stays whole
            end = start + BLOCK
            while end < len(data) and not _SPACES[data[end]]:
                end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def _hash_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the bytes, and where the words start."""
    edge = np.diff(_SPACES[block].view(np.int8), prepend=np.int8(1), append=np.int8(1))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    powers, inverses = _power_tables(len(block))
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_CODES[block] * powers[:len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return np.concatenate([_hash_block(block)[0] for block in _blocks(data)])


def hash_texts(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of many texts, in groups: those of text k of a group lie between bounds k and k + 1."""
    waiting: list[bytes] = []
    size = 0

    def group() -> tuple[np.ndarray, np.ndarray]:
        hashes, starts = _hash_block(np.frombuffer(b" ".join(waiting), np.uint8))
        return hashes, np.searchsorted(starts, np.cumsum([0, *(len(w) + 1 for w in waiting)]))

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if waiting and size + len(data) > BLOCK:
            yield group()
            waiting, size = [], 0
        if len(data) > BLOCK:
            hashes = word_hashes(text)
            yield hashes, np.array([0, len(hashes)])
        else:
            waiting.append(data)
            size += len(data) + 1
    if waiting:
        yield group()


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; none if there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    grams = words[:count]
    for k in range(1, n):
        grams = mix(grams + np.uint64(k)) + words[k:k + count]
    return mix(grams)
