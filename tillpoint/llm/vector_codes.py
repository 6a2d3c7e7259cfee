"""Short codes for vectors: product quantisation over whole numbers, with exact pruning by pivots.

Every component x becomes floor(``SCALE`` * x), and every vector is cut into equal parts.  Each part
position has a codebook, which starts as the parts of the vectors with the smallest ids.  A round
assigns every part to its nearest entry (ties to the lower index) and moves each entry to the mean
of its parts, rounded down; unused entries stay.  All of it is exact, so reruns agree to the last
digit, however the rows are dealt.

Nearest entries are found by the triangle inequality.  A few fixed pivots stand in each part's space.
The distance of every part to them is worked out once and written beside the vector.  In each round
only the few distances between pivots and entries are new: the greatest difference between the two
bounds the distance from part to entry from below.  Entries are tried in the order of these bounds,
until the bound is over the best distance found.

A vector that is null or empty, or holds a component that is null, not finite or ``MOST`` or greater in size,
is left out, as is one whose length is not that of most vectors (of the longest among equals).  The
length must be a multiple of the number of parts.  Rows without an id come after all others, rows
that repeat an id count each.  With fewer vectors than entries the codebooks are smaller; an empty
table gives an empty result.  Other columns pass through, except those called ``codes`` or
``error``, which are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.expressions import unused
from tillpoint.llm.staging import stage

SCALE, MOST = 4096, 2.0 ** 16
PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
_SLACK = 1e-5  # more than distances kept in single precision can be off, as a share of them


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, index]`` are the final entries."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each part (row, part, component) to each point (part, point, component)."""
    out = np.empty((*parts.shape[:2], points.shape[1]), np.float32)
    for k in range(points.shape[1]):
        out[:, :, k] = np.sqrt(((parts - points[:, k]) ** 2).sum(axis=2))
    return out


def far_points(entries: np.ndarray, count: int) -> np.ndarray:
    """For each part, ``count`` of the entries, each as far as possible from those before it."""
    chosen = []
    for part in entries:
        nearest, at = np.full(len(part), np.inf), 0
        places = []
        for _ in range(min(count, len(part))):
            places.append(at)
            nearest = np.minimum(nearest, ((part - part[at]) ** 2).sum(axis=1))
            at = int(np.argmax(nearest))
        chosen.append(part[places])
    return np.stack(chosen)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, int]:
    """Index and squared distance of the nearest of one part position's ``entries`` for each of its
    parts, and how many distances were worked out for that."""
    gaps = np.abs(to_pivots[:, :, None] - from_pivots[None]) - _SLACK * (to_pivots[:, :, None] + from_pivots[None] + 1)
    bounds = np.maximum(gaps.max(axis=1), 0).astype(np.float64) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best, least, rows, tried = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max), np.arange(len(parts)), 0
    for turn in range(len(entries)):
        rows = rows[bounds[rows, order[rows, turn]] <= least[rows]]
        if not len(rows):
            break
        entry = order[rows, turn]
        found = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (found < least[rows]) | ((found == least[rows]) & (entry < best[rows]))
        best[rows[better]], least[rows[better]] = entry[better], found[better]
        tried += len(rows)
    return best, least, tried


def _numbers(column: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


def quantize(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, pivots: int = PIVOTS) -> tuple[DataFrame, Codebooks]:
    """The rows of ``vectors`` without their vector, with ``codes``, the index of the nearest entry for
    each part, and ``error``, the sum of the squared distances to them; and the codebooks."""
    kept = [c for c in vectors.columns if c not in (vector, "codes", "error")]
    number, distance = unused("_number", kept), unused("_distance", kept)
    numbers = F.col(vector).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < MOST))
    whole = F.transform(numbers, lambda x: F.floor(x * SCALE).cast("int"))
    rows = vectors.where(usable).select(*kept, whole.alias(number))
    lengths = rows.groupBy(F.size(number).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    rows = rows.where(F.size(number) == length)
    shape = (parts, length // parts)
    first = rows.orderBy(F.col(key).asc_nulls_last(), number).limit(entries).select(number).toArrow()[number]
    books = np.ascontiguousarray(np.array(first.to_pylist(), np.int64).reshape(len(first), *shape).transpose(1, 0, 2))
    points = far_points(books, pivots)
    fields = [rows.schema[c] for c in kept]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _distances(_numbers(batch.column(len(kept)), shape).astype(np.int64), points).ravel()
            ends = np.arange(len(batch) + 1, dtype=np.int32) * (points.shape[0] * points.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, found)], [*kept, number, distance])

    measured = stage(rows.mapInArrow(measure, T.StructType([
        *fields, T.StructField(number, T.ArrayType(T.IntegerType())), T.StructField(distance, T.ArrayType(T.FloatType()))])))

    def assign(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts, nearest entries and squared distances for one part position after another."""
        places = len(batch.schema) - 2
        numbers = _numbers(batch.column(places), shape).astype(np.int64)
        known, between = _numbers(batch.column(places + 1), points.shape[:2]), _distances(books.transpose(1, 0, 2), points)
        for part in range(parts):
            own = numbers[:, part]
            yield own, *nearest_entries(own, known[:, part], books[part], between[:, part].T)[:2]

    for _ in range(rounds if len(first) else 0):
        def gather(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], shape[1] + 1), np.int64)
            for batch in batches:
                for part, (own, entry, _) in enumerate(assign(batch, books)):
                    np.add.at(sums[part], entry, np.c_[own, np.ones(len(own), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "n"])

        total = measured.select(number, distance).mapInArrow(gather, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
        found = total.orderBy("place").toArrow()["n"].to_numpy().reshape(*books.shape[:2], -1)
        count = found[:, :, -1:]
        books = np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(entry, error) for _, entry, error in assign(batch, books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32).ravel()
            ends = np.arange(len(batch) + 1, dtype=np.int32) * parts
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.ListArray.from_arrays(ends, codes),
                                              pa.array(sum(error for _, error in found))], [*kept, "codes", "error"])

    coded = measured.mapInArrow(encode, T.StructType([
        *fields, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]))
    return coded, Codebooks(books)
