"""Exact nearest neighbours among binary codes, by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with a table of the codes that hold a value there.  A
query looks up its own segment values first, then values that differ in one bit, in two, and so on,
one segment at a time.  Codes at most d apart agree in some segment to within its radius as long as
d is below the sum of (radius + 1), so the search stops once the k-th best distance that it has
verified is covered by that bound: nothing closer can be left.

Equal codes are kept once with their smallest ids, so any number of copies costs one entry.  The
index is cut into blocks, each searched for all queries; the best of all blocks are merged.  Equal
distances go to smaller ids.  Rows with a null id or vector are left out; a missing or NaN number
counts as not positive.  Rows that repeat an id count once for each distinct code.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillpoint.llm.staging import stage

SEGMENTS, BITS = 4, 16
BLOCK = 200_000
QUERIES = 2_000


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, code): bit i of the code tells whether number i of the vector is positive; up to 64
    numbers count."""
    bits = F.transform(F.slice(vector, 1, SEGMENTS * BITS), lambda x, i: F.when(
        (x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
                   .select(F.col(key).alias("id"), code.alias("code")))


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    """All segment masks with ``radius`` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(BITS), radius)], np.int64)


class MultiIndex:
    """Segment tables over distinct codes, each with its smallest id."""

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        self.codes, self.first = codes.view(np.uint64), first
        self.orders, self.starts = [], []
        for s in range(SEGMENTS):
            values = self._segment(self.codes, s)
            order = np.argsort(values, kind="stable")
            self.orders.append(order)
            self.starts.append(np.searchsorted(values[order], np.arange((1 << BITS) + 1)))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(s * BITS)) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def search(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest codes, or all if there are fewer."""
        seen = np.zeros(len(self.codes), bool)
        at, far = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for step in range(SEGMENTS * (BITS + 1)):
            radius, s = divmod(step, SEGMENTS)
            values = int(self._segment(code, s)) ^ _flips(radius)
            lows, highs = self.starts[s][values], self.starts[s][values + 1]
            sizes = highs - lows
            total = int(sizes.sum())
            if total:
                spots = np.repeat(lows - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(total)
                new = self.orders[s][spots]
                new = new[~seen[new]]
                seen[new] = True
                at = np.r_[at, new]
                far = np.r_[far, np.bitwise_count(self.codes[new] ^ code).astype(np.int64)]
                best = np.lexsort((self.first[at], far))[:k]
                at, far = at[best], far[best]
            if len(at) == min(k, len(self.codes)) and far[-1:].sum() <= step:
                break
        return at, far


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` rows of ``index`` (id, code) nearest to each row of
    ``queries`` (id, code) by Hamming distance, the query's own id left out."""
    most = k + 1
    ranked = index.distinct().withColumn("n", F.row_number().over(W.partitionBy("code").orderBy("id")))
    codes = stage(ranked.where(F.col("n") <= most).groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    blocks = codes.count() // BLOCK + 1
    wanted = stage(queries.distinct())
    asked = wanted.select("code").distinct()
    chunks = asked.count() // QUERIES + 1
    packed = (codes.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"), "code", F.get("ids", F.lit(0)).alias("first"))
                   .groupBy("block").agg(F.collect_list(F.struct("code", "first")).alias("entries")))
    batches = (asked.groupBy(F.pmod(F.xxhash64(F.lit(1), "code"), F.lit(chunks)).alias("chunk"))
                    .agg(F.collect_list("code").alias("asked"))
                    .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for asked, entries in zip(batch.column(0), batch.column(1)):
                values = entries.values.flatten()
                tables = MultiIndex(values[0].to_numpy(), values[1].to_numpy())
                for code in asked.values.to_numpy():
                    at, far = tables.search(code.view(np.uint64), most)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), code)), pa.array(tables.codes[at].view(np.int64)), pa.array(far)],
                        ["asked", "code", "distance"])

    found = (batches.join(packed, "block").select("asked", "entries").repartition(blocks * chunks)
                    .mapInArrow(search, "asked long, code long, distance long"))
    near = W.partitionBy("asked").orderBy("distance", F.get("ids", F.lit(0)))
    found = (found.join(codes, "code").withColumn("n", F.row_number().over(near)).where(F.col("n") <= most)
                  .select("asked", "distance", F.explode("ids").alias("id")))
    best = W.partitionBy("asked").orderBy("distance", "id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= most)
    lists = found.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (wanted.select(F.col("id").alias("query_id"), F.col("code").alias("asked")).join(lists, "asked")
                  .select("query_id", F.posexplode(others).alias("rank", "x"))
                  .select("query_id", (F.col("rank") + 1).alias("rank"), "x.id", F.col("x.distance").cast("int").alias("distance")))
