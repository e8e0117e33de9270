"""Vectorised views of many texts at once, for use inside Arrow tasks.

A slice of texts becomes one array of code points plus the offset at which each
text starts.  Words are runs of code points of a class, and hashes of words and
of word windows are polynomial (Rabin-Karp) hashes read off prefix sums, so no
step loops over words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; bounds the temporary arrays of a task.  A longer text is taken whole.
SLICE_BYTES = 1 << 20
_WORD_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@lru_cache(maxsize=1)
def _point_values() -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each code point."""
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_WORD_BASE))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least ``count`` of them."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 2), base & _MASK, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _POWERS[base] = known
    return known


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive parts of ``batch`` whose texts come to about ``most`` bytes each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def code_points(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all texts in a row, offsets of each text and of the end).  A null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), out=starts[1:])
    if not starts[-1]:
        return np.zeros(0, dtype=np.uint32), starts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2])[offsets[0]:offsets[-1]]
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), dtype=np.uint32), starts


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true values that stay within one text.

    Returns (first positions, end positions, offsets of each text's runs).
    """
    padded = np.zeros(len(inside) + 1, dtype=bool)
    padded[:-1] = inside
    first = padded.copy()
    first[1:] &= ~padded[:-1]
    cuts = starts[:-1][starts[:-1] < len(inside)]
    first[cuts] = padded[cuts]
    last = padded[:-1] & ~padded[1:]
    ends = starts[1:][starts[1:] > 0] - 1
    last[ends] = padded[ends]
    begins = np.flatnonzero(first)
    return begins, np.flatnonzero(last) + 1, np.searchsorted(begins, starts)


def word_hashes(points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of code points; equal runs have equal hashes."""
    if not len(begins):
        return np.zeros(0, dtype=np.uint64)
    up = powers(_WORD_BASE, len(points) + 1)
    down = powers(pow(_WORD_BASE, -1, 1 << 64), len(points) + 1)
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(_point_values()[points] * up[:len(points)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every ``size`` consecutive words of one text.

    ``offsets`` has where each text's words begin and where the last text's end.
    Returns (hashes, index of each window's first word).
    """
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    up = powers(_WINDOW_BASE, len(words) + 1)
    down = powers(pow(_WINDOW_BASE, -1, 1 << 64), len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    whole = np.ones(len(words) - size + 1, dtype=bool)
    for back in range(1, size):  # windows that would run over the end of their text
        crossing = offsets[1:-1] - back
        whole[crossing[(crossing >= 0) & (crossing < len(whole)) & (crossing >= offsets[:-2])]] = False
    first = np.flatnonzero(whole)
    return mix((sums[first + size] - sums[first]) * down[first]), first


@lru_cache(maxsize=1)
def folded_letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, a digit or a mark, else 0."""
    import unicodedata

    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum() or unicodedata.category(char)[0] == "M":
            table[point] = ord(low) if len(low := char.lower()) == 1 else point
    return table


def unique_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each text, sorted within it: (values, counts, offsets of each text's values)."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    at = np.flatnonzero(new)
    return v[at], np.diff(np.append(at, len(v))), np.searchsorted(o[at], np.arange(len(offsets)))
