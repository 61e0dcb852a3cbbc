"""Hashing words and word shingles of whole texts, vectorised over Arrow string columns.

Words are runs of bytes other than space and the control characters 0x09-0x0D; A-Z count as
a-z. All work is on the UTF-8 bytes, in slices of bounded size, so memory follows the slice
(or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = _mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTES = _byte_values()


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def _word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACES,
                 longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (of ``longest`` bytes at most), and where each text's words start in that list."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    before = np.concatenate([[0], np.cumsum(begins)])
    kept = np.flatnonzero(inside)
    if not len(kept):
        return np.zeros(0, np.uint64), before[offsets]
    starts = np.flatnonzero(begins)
    place = kept - starts[before[kept + 1] - 1]
    if longest:
        kept, place = kept[place < longest], place[place < longest]
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(place.max()) + 1, _BASE | np.uint64(1), np.uint64))
        sums = np.add.reduceat(_BYTES[data[kept]] * powers[place], np.flatnonzero(place == 0))
        return _mix(sums), before[offsets]


def word_hashes(column: pa.Array, stem_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its bytes and the hashes of its words and of their first ``stem_bytes`` bytes.

    Words are runs of letters or digits here.
    """
    data, offsets = string_buffers(column)
    for first, last in _slices(offsets):
        base = offsets[first]
        part = data[base:offsets[last]], offsets[first:last + 1] - base, _MARKS
        words, bounds = _word_hashes(*part)
        stems, _ = _word_hashes(*part, stem_bytes)
        for i in range(last - first):
            own = slice(bounds[i], bounds[i + 1])
            yield data[offsets[first + i]:offsets[first + i + 1]], words[own], stems[own]


def space_word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order; words are what stands between white space."""
    data, offsets = string_buffers(column)
    for first, last in _slices(offsets):
        base = offsets[first]
        words, bounds = _word_hashes(data[base:offsets[last]], offsets[first:last + 1] - base)
        for i in range(last - first):
            yield words[bounds[i]:bounds[i + 1]]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words is one shingle of all of them; one without words gives none.
    """
    data, offsets = string_buffers(column)
    factors = _mix(np.arange(101, 101 + width, dtype=np.uint64) * _BASE) | np.uint64(1)
    for first, last in _slices(offsets):
        base = offsets[first]
        words, bounds = _word_hashes(data[base:offsets[last]], offsets[first:last + 1] - base)
        with np.errstate(over="ignore"):
            runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
            for k in range(width if len(runs) else 0):
                runs += words[k:k + len(runs)] * factors[k]
            runs = _mix(runs)
            for i in range(last - first):
                a, b = bounds[i], bounds[i + 1]
                if b - a >= width:
                    yield np.unique(runs[a:b - width + 1])
                elif b > a:
                    short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                    yield _mix(np.array([short], np.uint64))
                else:
                    yield np.zeros(0, np.uint64)
