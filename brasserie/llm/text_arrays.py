"""Words, windows of words and lines of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are processed in slices of a few megabytes, so memory does not follow the batch.
Words get 64-bit hashes from their bytes, and windows of words from the hashes of their words in
order. Two different words or windows share a hash with a probability of about 2**-64; windows can
be hashed a second time, independently, where a corpus has too many of them for that.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_WORTH_RETURNING = 1 << 20
_BYTE_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@dataclass
class Slice:
    """Some neighbouring texts of a column: text i holds data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Tokens:
    """Words (or lines) of a slice: the text each is in, its bytes' place and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@cache
def _trim():
    """The C library's call that returns free memory to the system, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def return_memory() -> None:
    """Return what is no longer needed to the system; worker processes live on after a task."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about `max_bytes`; a longer text is a slice of its own."""
    first = done = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        if len(chunk) == 0:
            continue
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
            yield Slice(first + at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to
        first += len(chunk)
        done += len(data)
    if done >= _WORTH_RETURNING:
        return_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _powers(size_log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte factor and of its inverse modulo 2**64."""
    out = []
    for factor in (_BYTE_FACTOR, pow(_BYTE_FACTOR, -1, 1 << 64)):
        steps = np.full(1 << size_log2, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings data[start:end], wherever they lie."""
    n = len(data)
    power, inverse = _powers(max(16, n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def tokens(part: Slice, separator: np.ndarray = _SPACE, lower: bool = False) -> Tokens:
    """Runs of bytes that are not separators; `lower` maps A-Z to a-z before hashing."""
    data, n = part.data, len(part.data)
    inside = ~separator[data]
    edge = np.zeros(n + 1, bool)
    edge[part.bounds] = True
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if lower:
        data = data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    row = np.searchsorted(part.bounds, start, side="right") - 1
    return Tokens(row, start, end, span_hashes(data, start, end))


def windows(words: Tokens, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of `size` words within one text.

    Hashes with another `salt` are independent of the first ones.
    """
    n = len(words.row) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    value = mix(words.hash ^ np.uint64(salt)) if salt else words.hash
    total = value[:n].copy()
    for i in range(1, size):
        total *= _WORD_FACTOR
        total += value[i : i + n]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return first, mix(total[first])


def covered(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of `n_words` words lie in a window of `size` words that starts at one of `first`."""
    starts = np.bincount(first, minlength=n_words + 1)
    ends = np.bincount(first + size, minlength=n_words + 1)
    return np.cumsum(starts - ends)[:n_words] > 0
