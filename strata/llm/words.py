"""Texts in Arrow batches, cut into bounded pieces and hashed word by word with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is not a letter.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_POWERS = {}


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes at most (a longer text stands alone)."""
    ends = np.cumsum([0, *_lengths(batch.column(column))])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(_bytes(texts)[1])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string or binary array and where each text begins; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return data, at - at[0]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier modulo 2**64, and of its inverse, kept for later calls."""
    if len(_POWERS.get("up", ())) < size:
        size = max(size, 1 << 20)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors)
    return _POWERS["up"], _POWERS["down"]


@lru_cache
def _codes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    codes[~inside] = 0
    return codes, inside


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin.

    A word is a run of bytes outside ``separators``; A-Z counts as a-z. With ``prefix``,
    only the first so many bytes of each word are hashed. Equal words have equal hashes in
    every process. NULL and empty texts have no words.
    """
    data, at = _bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    codes, inside = _codes(separators)
    word = inside[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    first[heads] = word[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    up, down = _powers(len(data))
    values = codes[data]
    values *= up[:len(data)]
    if prefix:
        hashes = np.zeros(len(starts), np.uint64)
        stop = np.append(starts[1:], len(data))
        open_ = np.ones(len(starts), bool)
        for k in range(prefix):
            here = np.minimum(starts + k, len(data) - 1)
            open_ &= (starts + k < stop) & word[here]
            hashes += np.where(open_, values[here], np.uint64(0))
    else:
        hashes = np.add.reduceat(values, starts)
    return mix(hashes * down[starts]), np.searchsorted(starts, at)
