"""Words of whole text columns, found and hashed in numpy without a Python object for each,
and arrays packed into binary values, so that Spark moves few large rows instead of many small ones."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """``data`` holds the texts' bytes; word ``i`` is ``data[starts[i]:ends[i]]`` in text ``rows[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For slices in order: the polynomial of each one's bytes modulo 2**64, by sums over a whole piece of text."""
    out, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _PIECE)))
        here, at = data[starts[a]:ends[b - 1]], starts[a:b] - starts[a]
        size = 1 << max(20, int(len(here)).bit_length())
        values = np.append((here.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[:len(here)], np.uint64(0))
        sums = np.add.reduceat(values, np.stack([at, ends[a:b] - starts[a]], 1).reshape(-1))[::2]  # without the gaps
        out[a:b] = sums * _powers(pow(_BASE, -1, 1 << 64), size)[at]
        a = b
    return mixed(out)


def find_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = WHITE_SPACE) -> Words:
    """The words (runs of bytes that are no ``gaps``) of each text; none for NULL. With
    ``lower``, A-Z count as a-z. Different words share a 64-bit hash only by rare chance."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[-1] == edges[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none, none.astype(np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    if lower:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    word = np.concatenate([[False], ~gaps[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True  # a text ends its last word
    inside, before, after = word[1:-1], word[:-2] & ~cut[:-1], word[2:] & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    rows = np.searchsorted(edges, starts, side="right") - 1
    return Words(data, starts, ends, rows, slice_hashes(data, starts, ends))


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``data`` one after another, and their edges."""
    sizes = ends - starts
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])], edges


def slices_array(kind: pa.DataType, data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Consecutive slices of bytes as an Arrow column of text or binary values."""
    return pa.Array.from_buffers(kind, len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])


def joined(column: pa.ChunkedArray, kind: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of packed binary values, and how many each value holds."""
    data = [v.as_buffer() for v in column]
    return np.frombuffer(b"".join(data), kind), np.array([len(d) for d in data], np.int64) // np.dtype(kind).itemsize


def planes(values: np.ndarray) -> bytes:
    """32-bit numbers with their low bytes first, then the next ones: small numbers compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in an array of runs."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
