"""Vectorised word and shingle hashing over Arrow string columns.

A batch of texts is hashed as one byte buffer: word ends come from a byte table, and a prefix
sum of a polynomial over the bytes yields the 64-bit hash of every word with a handful of
NumPy passes. The functions run inside Spark tasks on one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes hashed at a time, so that the 64-bit intermediates stay small; one text is never cut.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A 64-bit value per byte; with `fold_case`, A-Z share the values of a-z."""
    values = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, U64), np.ones(1, U64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i up to n."""
    global _powers
    if len(_powers[0]) <= n:
        inverse = pow(BASE, -1, 1 << 64)
        tables = []
        for factor in (BASE, inverse):
            table = np.full(n + 1, factor, U64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


@lru_cache(maxsize=4)
def _separator_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Space and the ASCII control characters tab to carriage return.
SPACES = bytes([32, *range(9, 14)])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null texts have no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data[:0], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `limit` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text index) of every word, in order; words never cross texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _separator_table(separators)[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def segment_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each byte range from a start to an end."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_byte_values(fold_case)[data] * powers[: len(data)], out=sums[1:])
    inverses = inverses[: len(data) + 1]
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's `width`-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words, or a null, has none.
    """
    for _, shingles in counted_shingles(*text_buffers(column), width):
        yield shingles


def counted_shingles(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, shingle set) of each text in a buffer; see `shingle_sets`."""
    factors = mix(np.arange(101, 101 + width, dtype=U64)) | U64(1)
    for first, last in chunks(offsets):
        base = offsets[first]
        part, own = data[base : offsets[last]], offsets[first : last + 1] - base
        starts, ends, text = words(part, own)
        hashes = segment_hashes(part, starts, ends)
        bounds = np.searchsorted(text, np.arange(last - first + 1))
        full = np.zeros(max(0, len(hashes) - width + 1), U64)
        for k in range(width):
            full += hashes[k : k + len(full)] * factors[k]
        full = mix(full)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield b - a, np.unique(full[a : b - width + 1])
            elif b > a:
                yield b - a, mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + U64(b - a))
            else:
                yield 0, np.zeros(0, U64)


def first_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each `width` consecutive values, the leftmost of equals."""
    ranked = (values >> U64(32) << U64(32)) | np.arange(len(values), dtype=U64)
    padded = np.full(-(-len(ranked) // width) * width + width, ~U64(0))
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(ranked) - width + 1
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & U64(0xFFFFFFFF)).astype(np.int64)


def anchored_passages(data: np.ndarray, offsets: np.ndarray, length: int, unit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start, end, hash) of runs of `unit` words that begin at content-chosen words.

    Any `length` consecutive words contain such a run, and equal words contain equal runs,
    whatever stands around them.
    """
    factors = mix(np.arange(301, 301 + unit, dtype=U64)) | U64(1)
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)]
    for first, last in chunks(offsets):
        base = offsets[first]
        part, own = data[base : offsets[last]], offsets[first : last + 1] - base
        starts, ends, text = words(part, own)
        if len(starts) < length:
            continue
        hashes = segment_hashes(part, starts, ends)
        runs = np.zeros(len(hashes) - unit + 1, U64)
        for k in range(unit):
            runs += hashes[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        anchors = first_minima(runs, length - unit + 1)
        inside = text[: len(anchors)] == text[length - 1 :]
        at = np.unique(anchors[inside])
        found.append((first + text[at], starts[at] + base, ends[at + unit - 1] + base, runs[at]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
