"""Vectorised hashing of the words and word shingles of whole Arrow batches.

A batch's text buffer is hashed with one running polynomial, so the cost per
byte doesn't depend on the number of words, and no Python object is made per
word.  Slices keep the scratch memory at a few dozen MB whatever the texts'
lengths; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                        0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9FB21C651E98DF25], np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits; bytes of other scripts count as letters.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2**64."""
    def series(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(BASE), series(pow(BASE, -1, 2 ** 64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (nulls are empty)."""
    if texts.null_count or not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``size`` bytes with the row each begins at."""
    _, at = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (A-Z lower-cased); text i has words ``bounds[i]:bounds[i + 1]``."""
    raw, at = text_buffer(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~separators[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[at] = True
    before = np.concatenate(([False], inside[:-1])) & ~first[:-1]
    after = np.concatenate((inside[1:], [False])) & ~first[1:]
    begins, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = powers(max(SLICE_BYTES, 1 << (len(raw) - 1).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((LOWER[raw] + np.uint64(1)) * up[:len(raw)], out=total[1:])
    return mix((total[ends] - total[begins]) * down[begins]), np.searchsorted(begins, at)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words inside a text; a shorter text is one shingle."""
    count = np.diff(bounds)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_bounds = np.concatenate(([0], np.cumsum(made)))
    begin = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(count, size), made)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    out = length.astype(np.uint64)
    for k in range(size):
        part = padded[begin + k] * MULTIPLIERS[k]
        out += part if k == 0 else np.where(length > k, part, np.uint64(0))
    return mix(out), out_bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, part in slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(part), size)
        for i in range(len(part)):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
