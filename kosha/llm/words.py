"""Hashes of the words and word shingles in Arrow text columns, computed with NumPy.

A word is a run of characters other than white space (U+0009-U+000D, U+0020);
A-Z count as a-z.  Equal words always have equal hashes, and different words
have different 64-bit hashes but for chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix((lower + np.uint64(1)) * np.uint64(_BASE))


_BYTE_VALUE = _byte_values()


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, ``2**bits`` of them."""
    values = np.full(1 << bits, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def as_longs(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, the type Spark has."""
    return values.view(np.int64)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of at most ``max_bytes``, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, in_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; the words of row i are ``hashes[bounds[i]:bounds[i + 1]]``.

    ``in_word`` tells for each of the 256 byte values whether words contain it;
    line feeds always part words.  Null texts have no words.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    data = np.frombuffer(whole[0].as_buffer(), dtype=np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    row_starts = np.concatenate(([0], np.cumsum(sizes + 1)))

    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = in_word[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)

    bits = max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, bits)[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, bits)[starts])
    return hashes, np.searchsorted(starts, row_starts)


def shingle(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each run of ``width`` consecutive words; entry i starts at word i."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        total = (total + hashes[offset : offset + count]) * np.uint64(_BASE)
    return mix(total)
