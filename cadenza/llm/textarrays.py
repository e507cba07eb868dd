"""Texts of an Arrow batch as NumPy arrays: slices of bounded size, hashed
words and hashed word shingles, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd constants that spread the bits of a 64-bit product.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D


def slices(batch: pa.RecordBatch, column: int | str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have at most ``max_bytes`` together;
    a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > begin and total + n > max_bytes:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += n
    if begin < len(sizes):
        yield batch.slice(begin)


def text_bytes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's bounds, with A-Z in lower case
    if ``fold``. A NULL text has no bytes."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    if not fold:
        return data, bounds - bounds[0]
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32), bounds - bounds[0]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(31))) * SPREAD
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_keys() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, for ``n`` places."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 19)
        _powers[:] = []
        for step in (BASE, pow(BASE, -1, 1 << 64)):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, in order, and the bounds of
    each text's words. Words are separated by space and the characters 9-13."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    fresh = np.zeros(len(data) + 1, bool)  # where a text begins
    fresh[bounds] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | fresh[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | fresh[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_byte_keys()[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * down[begin])
    return hashes, np.searchsorted(begin, bounds)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashed word shingles of each text. A text with
    fewer words than ``width`` is one shingle; one without words has none."""
    words, bounds = word_hashes(*text_bytes(texts))
    whole = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        whole = whole * np.uint64(BASE) + words[k:k + len(whole)]
    whole = mixed(whole)
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(whole[a:b - width + 1]))
        elif b > a:
            key = np.uint64(b - a)
            for w in words[a:b]:
                key = np.uint64((int(key) * BASE + int(w)) & (2**64 - 1))
            sets.append(mixed(np.array([key], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
