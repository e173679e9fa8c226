"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, after lower-casing A-Z. UTF-8 never uses those byte values inside a
longer character, so words can be found on bytes. All functions take a whole Arrow batch and
loop over documents only where each document needs its own result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20_240_601)
#: Odd base of the polynomial word hash, its inverse modulo 2**64, and a random value per byte.
_BASE = int(_RNG.integers(1 << 62, 1 << 63)) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SLOTS = _RNG.integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64, by repeated doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done, step = 1, base
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % (1 << 64)
    return out[:n]


class _Powers:
    """Powers of the base and of its inverse, grown as longer texts come."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(1 << 16, 1 << (n - 1).bit_length())
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up, cls.down


def runs(separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without a separator, given a flag per byte."""
    if not len(separator):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.flatnonzero(separator[1:] != separator[:-1]) + 1
    first, last = ([] if separator[0] else [0]), ([] if separator[-1] else [len(separator)])
    bounds = np.concatenate([first, edges, last]).astype(np.int64)
    return bounds[::2], bounds[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of one text given as UTF-8 bytes, in text order."""
    return span_hashes(data, *runs(_IS_SPACE[data]))


def line_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each line that has a word: its number from 0, its hash, and its number of words."""
    words, _ = runs(_IS_SPACE[data])
    feeds = np.flatnonzero(data == 10)
    starts, ends = np.r_[0, feeds + 1], np.r_[feeds, len(data)]
    counts = np.searchsorted(words, ends) - np.searchsorted(words, starts)
    full = np.flatnonzero(counts)
    return full, span_hashes(data, starts[full], ends[full]), counts[full]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _SLOTS[k % 64]
    return np.unique(mix(total))


def text_bytes(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of every text of an Arrow array, without copying; null as empty."""
    texts = texts.cast(pa.large_string()) if len(texts) else texts
    if not len(texts):
        return []
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    null = np.asarray(texts.is_null())
    return [raw[:0] if null[i] else raw[at[i] : at[i + 1]] for i in range(len(texts))]
