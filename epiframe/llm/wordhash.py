"""Words and shingles of UTF-8 text as 64-bit hashes, a whole Arrow batch at a time.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ``A-Z`` hash like ``a-z``. No Python string
is made: the hashes come from numpy operations over the batch's byte buffer.
Equal words always have equal hashes; two different ones share a hash about
once in 2**64 pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (splitmix64)."""
    h = h + np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_codes(gaps: list[int], cased: bool) -> np.ndarray:
    """A code for each byte: 0 for those between words."""
    codes = mix(np.arange(256, dtype=np.uint64))
    if not cased:
        codes[65:91] = codes[97:123]
    codes[gaps] = 0
    return codes


_SPACES = [9, 10, 11, 12, 13, 32]
#: Words between spaces, with ``A-Z`` like ``a-z`` or apart from them, and terms of letters, digits and non-ASCII characters.
WORDS, CASED_WORDS = _byte_codes(_SPACES, cased=False), _byte_codes(_SPACES, cased=True)
TERMS = _byte_codes([b for b in range(128) if not chr(b).isalnum()], cased=False)
_BASE = 0x9E3779B97F4A7C15
_POSITIONS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & 0xFFFFFFFFFFFFFFFF))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, BLOCK_BYTES), "down": _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= BLOCK_BYTES:
        return _POWERS["up"], _POWERS["down"]
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = WORDS) -> np.ndarray:
    """Where each word begins; a row's first byte never continues the row before."""
    if not len(data):
        return np.zeros(0, np.int64)
    word = (codes != 0)[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = word[firsts]
    return np.flatnonzero(starts)


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's offsets in them; ``codes`` tells what a word is."""
    starts = word_starts(data, offsets, codes)
    rows = np.searchsorted(starts, offsets)
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(starts, starts[k] + BLOCK_BYTES, "right")) - 1)
        if starts[-1] < starts[k] + BLOCK_BYTES and len(data) <= starts[k] + BLOCK_BYTES:
            stop = len(starts)
        low, high = starts[k], starts[stop] if stop < len(starts) else len(data)
        up, down = _powers_to(high - low)
        at = starts[k:stop] - low
        sums = np.add.reduceat(codes[data[low:high]] * up[: high - low], at)
        out[k:stop] = mix(sums * down[at])
        k = stop
    return out, rows


class RunHashes:
    """Hashes of runs of neighbouring words, of any length, from one pass over the words' hashes."""

    def __init__(self, words: np.ndarray):
        up, self._down = _powers_to(len(words) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._down[starts] + (stops - starts).astype(np.uint64))


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and each row's offsets in them.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(rows)
    n = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    ends = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    every = padded[: len(words)] * _POSITIONS[0]
    for j in range(1, size):
        every += padded[j : j + len(words)] * _POSITIONS[j]
    out = every[np.arange(ends[-1]) - np.repeat(ends[:-1] - rows[:-1], n)]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        out[ends[i]] = (words[rows[i] : rows[i + 1]] * _POSITIONS[: counts[i]]).sum()
    return mix(out), ends


def distinct_sets(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and each row's offsets in them."""
    parts = [np.unique(values[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(parts) if parts else values[:0]), ends


def text_shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles of ``size`` words as ascending hashes, with each row's offsets."""
    return distinct_sets(*shingles(*hash_words(*utf8_bytes(texts)), size))
