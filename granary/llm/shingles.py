"""Word shingles of whole texts as 64-bit hashes, computed on Arrow batches.

A text's words are its runs of characters other than ASCII white space, with
A-Z lower-cased.  Word and shingle hashes are computed for a whole slice of a
batch at once with numpy on the UTF-8 bytes, so no Python string is built per
word.  Two different shingles share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: A slice of a batch is cut after the text that takes it over this many bytes.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """One random odd-looking 64-bit code per byte; A-Z share those of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def utf8_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of whole texts.

    Yields (index of the first text, offsets of the texts into the bytes, the
    bytes).  Nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, n)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and the bounds of each text's words.

    Text i has the words hashes[bounds[i]:bounds[i + 1]], in order.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    start = ~space
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    end = start & np.append(space[1:] | cut[1:n], True)
    start[1:] &= space[:-1] | cut[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    # Room in steps of a power of two: long texts share the cached powers.
    room = max(2 * SLICE_BYTES, 1 << (n - 1).bit_length())
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * _powers(_BASE, room)[:n], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * _powers(_INVERSE, room)[starts])
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of `size` words, in order of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[k:k + n]
    return mix(total + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the texts' order.

    A text with fewer words than `size` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for _, offsets, data in utf8_slices(texts):
        words, bounds = word_hashes(offsets, data)
        windows = window_hashes(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                found = np.sort(windows[a:b - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
