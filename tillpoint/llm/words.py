"""Vectorised words, word hashes and shingles over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased; other letters stay as they are.  The functions work on the UTF-8
bytes of many texts at once, so their memory is a small multiple of the slice they are given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SHINGLE_WORDS = 5

_IS_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeds(n: int, start: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers; another ``start`` gives others."""
    return mix((np.arange(n, dtype=_U) + _U(start) + _U(1)) * _U(0x9E3779B97F4A7C15))


_BASE = 0x9E6C63D0876A9A47  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
EXACT_BYTES = seeds(256, 1000)
_BYTE_VALUES = EXACT_BYTES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U)
        table[0] = 1
        table = np.cumprod(table, dtype=_U)
        if n <= 4 * SLICE_BYTES:  # a longer text gets a table of its own
            _powers[base] = table
    return table


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows holding about ``max_bytes`` of text; one
    longer text comes alone.  A null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first:last + 1]
        yield first, data[part[0]:part[-1]], part - part[0]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one more
    entry than texts).  Words never cross texts."""
    inside = ~_IS_SPACE[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.r_[False, inside[:-1]]
    after = np.r_[inside[1:], False]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets, "left")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """64-bit hash of each byte span, the same wherever it stands; A-Z count as a-z unless
    ``values`` is ``EXACT_BYTES``."""
    n = len(data)
    total = np.empty(n + 1, _U)
    total[0] = 0
    np.cumsum(values[data] * _power_table(_BASE, n + 1)[:n], out=total[1:])
    span = (total[ends] - total[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts]
    return mix(span + (ends - starts).astype(_U))


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct hashes of its ``size``-word shingles; a text
    with fewer words has its whole sequence as one shingle, one without words has none."""
    factors = seeds(size, 2000) | _U(1)
    for _, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        full = max(len(words) - size + 1, 0)
        rolled = np.zeros(full, _U)
        for k in range(size):
            rolled += words[k:k + full] * factors[k]
        rolled = mix(rolled)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= size:
                yield np.unique(rolled[a:b - size + 1])
            elif b > a:
                short = (words[a:b] * factors[:b - a]).sum(dtype=_U) + _U(b - a)
                yield mix(np.array([short], _U))
            else:
                yield np.zeros(0, _U)
