"""Fill-in-the-middle training texts, and back.

A text is cut at two places into prefix, middle and suffix, and put together again with the middle
last, so that a model learns to fill gaps.  The cuts fall between units: runs of the letters A-Z
and a-z, or any other single character.

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text as it is, for a share of the texts, for empty ones and for those that hold a
  mark themselves.

All bytes of a batch move at once: an array of differences says where the displacement of the bytes
changes, its running sum is the displacement of every byte, and one scatter writes all outputs.
``restore`` finds the marks in the outputs and gathers the bytes back in the same way.

Cuts and forms are drawn from a hash of the row's id, so reruns agree and repeated rows get equal
outputs; a null id is drawn like an empty one.  A null text counts as empty.  An empty table gives
an empty result.  Other columns pass through, except those called like an output column, which are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.expressions import unused
from tillpoint.llm.words import SLICE_BYTES, text_slices

MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
MADE = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_BEGINS = (_BYTES & 0xC0) != 0x80
_MARK_BYTES = np.frombuffer("".join(MARKS).encode(), np.uint8).reshape(3, 3)


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def displaced(count: int, places: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """``i + shift`` for each ``i`` below ``count``, where ``shifts`` hold from ``places`` on."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, places, np.diff(shifts, prepend=0))
    steps[1:] += 1
    return np.cumsum(steps[:-1])


def rearrange(data: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray, psm: np.ndarray,
              spm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the outputs of texts that are cut at the bytes ``low`` and ``high``."""
    marked = psm | spm
    start, stop = offsets[:-1], offsets[1:]
    ahead = 9 * (np.cumsum(marked) - marked)
    tail = stop - high
    shifts = np.stack([np.where(psm, 3, np.where(spm, tail + 6, 0)), np.where(marked, tail + 9, 0),
                       np.where(psm, low - high + 6, np.where(spm, start - high + 3, 0))], axis=1) + ahead[:, None]
    out = np.empty(len(data) + 9 * int(marked.sum()), np.uint8)
    out[displaced(len(data), np.stack([start, low, high], axis=1).ravel(), shifts.ravel())] = data
    begin, prefix = start + ahead, low - start
    places = (np.where(psm, begin, begin + 3 + tail), np.where(psm, begin + 3 + prefix, begin), begin + 6 + prefix + tail)
    for mark, place in zip(_MARK_BYTES, places):
        out[place[marked][:, None] + np.arange(3)] = mark
    return out, np.r_[0, np.cumsum(stop - start + 9 * marked)]


def put_back(data: np.ndarray, offsets: np.ndarray, psm: np.ndarray, spm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts that these outputs were made from."""
    marked = psm | spm
    at = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62) & np.isin(data[1:-1], _MARK_BYTES[:, 1]))
    text = np.searchsorted(offsets, at, "right") - 1
    at = at[marked[text] & (at + 3 <= offsets[text + 1])].reshape(-1, 3)
    first, second, last = np.repeat(offsets[:-1][:, None], 3, axis=1).T.copy()
    first[marked], second[marked], last[marked] = at.T
    stop = offsets[1:]
    middle = np.where(marked, stop - last - 3, 0)
    one, two = np.where(marked, second - first - 3, 0), np.where(marked, last - second - 3, 0)
    prefix, suffix = np.where(marked, np.where(psm, one, two), stop - offsets[:-1]), np.where(psm, two, one)
    size = prefix + middle + suffix
    ends = np.r_[0, np.cumsum(size)]
    places = np.stack([ends[:-1], ends[:-1] + prefix, ends[:-1] + prefix + middle], axis=1)
    sources = np.stack([np.where(marked, np.where(psm, first, second) + 3, offsets[:-1]), last + 3,
                        np.where(psm, second, first) + 3], axis=1)
    return data[displaced(int(ends[-1]), places.ravel(), (sources - places).ravel())], ends


def _cut(data: np.ndarray, offsets: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of units of each text, the bytes of its two cuts, and the characters before them."""
    begins, letter = _BEGINS[data], _LETTER[data]
    inside = letter[1:] & letter[:-1]
    unit = begins.copy()
    unit[1:] &= ~inside
    unit[offsets[:-1][offsets[:-1] < len(data)]] = True
    units = np.r_[np.flatnonzero(unit), len(data)]
    first = np.searchsorted(units[:-1], offsets)
    n = np.diff(first)
    cuts = np.sort(np.stack([one % (n + 1), two % (n + 1)]), axis=0)
    low, high = units[first[:-1] + cuts]
    chars = np.r_[0, np.cumsum(begins)]
    return n, low, high, chars[low] - chars[offsets[:-1]], chars[high] - chars[low]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _forms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    forms = np.array(column.to_pylist(), object)
    return forms == PSM, forms == SPM


def to_infill(docs: DataFrame, *, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
              spm_percent: int = 20, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with ``n`` units, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``.  ``plain_percent`` of the texts stay plain and ``spm_percent`` of the others are spm.
    Texts are worked on in slices of ``slice_bytes``; a longer text comes alone."""
    kept = [c for c in docs.columns if c not in {f.name for f in MADE}]
    one, two, plain, order = draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    is_plain = (whole == "") | (plain % 100 >= 100 - plain_percent)
    for mark in MARKS:
        is_plain = is_plain | whole.contains(mark)
    form = F.when(is_plain, PLAIN).when(order % 100 < spm_percent, SPM).otherwise(PSM)
    added = {"_whole": whole, "_form": form, "_one": one, "_two": two}
    rows = docs.select(*kept, *(c.alias(unused(name, kept)) for name, c in added.items()))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, form, one, two = batch.columns[len(kept):]
            one, two = one.to_numpy(), two.to_numpy()
            psm, spm = _forms(form)
            for first, data, offsets in text_slices(whole, slice_bytes):
                rows = slice(first, first + len(offsets) - 1)
                n, low, high, *chars = _cut(data, offsets, one[rows], two[rows])
                out = _strings(*rearrange(data, offsets, low, high, psm[rows], spm[rows]))
                plain = ~(psm | spm)[rows]
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], pa.array(n), part.column(len(kept) + 1), *(pa.array(c, mask=plain) for c in chars), out],
                    [*kept, *(f.name for f in MADE)])

    return rows.mapInArrow(change, T.StructType([*rows.schema.fields[:len(kept)], *MADE]))


def restore(rows: DataFrame, *, output: str = "output", form: str = "form", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``rows`` with ``restored``, the text that each output was made from."""
    kept = [c for c in rows.columns if c != "restored"]
    at = [kept.index(output), kept.index(form)]

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            psm, spm = _forms(batch.column(at[1]))
            for first, data, offsets in text_slices(batch.column(at[0]), slice_bytes):
                rows = slice(first, first + len(offsets) - 1)
                part = batch.slice(first, len(offsets) - 1)
                text = _strings(*put_back(data, offsets, psm[rows], spm[rows]))
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*kept, "restored"])

    chosen = rows.select(*kept)
    return chosen.mapInArrow(change, T.StructType([*chosen.schema.fields, T.StructField("restored", T.StringType())]))
