"""Near-duplicate documents by word shingles: MinHash bands, then Bayesian verification.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least the threshold; a component is everything reachable over links.

1. Documents with equal sets collapse to the one with the smallest id, whatever their number.
2. MinHash signatures are cut into bands.  Documents that share a band are candidates; each is
   tied to its band's first document only, and what hangs together forms a *neighbourhood*, so
   every pair that shares a band lies in one neighbourhood and no pairs are written out.
3. Inside a neighbourhood, pairs not yet connected are compared batch by batch of signature
   values.  A pair is dropped once the posterior probability that it reaches the threshold falls
   below the chosen miss probability; what survives is confirmed on the full sets.
4. A neighbourhood larger than a block is dealt over several blocks.  Its best connected document,
   the hub, goes to every block, which joins most of a group of copies at once.
5. Of the documents that do not reach the hub, those stay open that share one of their rarest
   shingles with a document they are not connected with.  Similar sets always do: they differ in
   too few shingles to fill that part.  Texts from one template mostly do not, as what sets them
   apart is rare.  Open documents are dealt over groups no larger than a block, and each group
   meets each other block, so a task never holds more than two blocks.

Steps 2 and 3 each lose a pair at the threshold with a probability of a few in a million
(``BAND_MISS`` and ``MISS``), whatever the threshold; a link that is reported is always exact.

A null or empty text, or one without words, has an empty set and is linked with nothing.  Rows
with a null id are returned unlinked and kept.  Rows that repeat an id share one decision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.staging import stage
from tillpoint.llm.words import mix, seeds, shingle_sets
from tillpoint.operators.graph import connected_components

HASHES = 256
VERIFIED, BATCH = 224, 32
BAND_MISS, MISS = 5e-6, 1e-6
BLOCK, BLOCK_SHINGLES = 1_000, 2_000_000
TALLIES = 1 << 18

_FACTORS = (seeds(HASHES, 3000) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeds(HASHES, 4000) >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=None)
def banding(percent: int) -> tuple[int, int]:
    """Rows of a band and number of bands: the longest bands of which ``HASHES`` values give
    enough to lose a pair at the threshold with a probability of at most ``BAND_MISS``."""
    best = 1, HASHES
    for rows in range(1, HASHES + 1):
        bands = math.ceil(math.log(BAND_MISS) / math.log1p(-(percent / 100) ** rows))
        if rows * bands <= HASHES:
            best = rows, bands
    return best


def signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """Smallest value of each hash function over a non-empty set."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    best = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(low), 1024):
        part = low[a:a + 1024]
        np.minimum(best, (_FACTORS[:hashes, None] * part + _SHIFTS[:hashes, None]).min(axis=1), out=best)
    return best


def _bands(sig: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band."""
    parts = sig.reshape(-1, rows).astype(np.uint64) * (seeds(rows, 5000) | np.uint64(1))
    return mix(parts.sum(axis=1, dtype=np.uint64) + seeds(len(parts), 6000)).view(np.int64)


def _describe(percent: int):
    """Size, two-part digest and band keys of each document's shingle set."""
    rows, count = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                first.append(mix(s).sum(dtype=np.uint64))
                second.append(mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64))
                bands.append(_bands(signature(s, rows * count), rows) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(first, np.uint64).view(np.int64)),
                 pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n", "d1", "d2", "bands"])
    return run


@lru_cache(maxsize=None)
def least_agreement(seen: int, threshold: float, miss: float = MISS) -> int:
    """Fewest equal values among ``seen`` with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the similarity given m equal values of n has
    a Beta(m + 1, n - m + 1) distribution; its tail above t is a binomial sum."""
    logs = [math.lgamma(seen + 2) - math.lgamma(k + 1) - math.lgamma(seen + 2 - k)
            + k * math.log(threshold) + (seen + 1 - k) * math.log(1 - threshold)
            for k in range(seen + 2)]
    tail = 0.0
    for m in range(seen + 1):
        tail += math.exp(logs[m])
        if tail >= miss:
            return m
    return seen


class _Links:
    """Grows components over documents, comparing only what is not yet connected."""

    def __init__(self, texts: pd.Series, percent: int):
        self.percent = percent
        self.sets = list(shingle_sets(pa.array(texts, pa.large_string())))
        self.signatures = np.stack([signature(s, VERIFIED) for s in self.sets])
        self.part = np.arange(len(self.sets))

    def similar(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        at = np.searchsorted(a, b)
        common = int((a[np.minimum(at, len(a) - 1)] == b).sum())
        return 100 * common >= self.percent * (len(a) + len(b) - common)

    def join(self, i: int, others: np.ndarray) -> None:
        """Connect ``i`` with every similar document among ``others``."""
        others = others[self.part[others] != self.part[i]]
        equal = np.zeros(len(others), np.int64)
        for a in range(0, VERIFIED, BATCH):
            if not len(others):
                return
            equal += (self.signatures[others, a:a + BATCH] == self.signatures[i, a:a + BATCH]).sum(axis=1)
            alive = equal >= least_agreement(a + BATCH, self.percent / 100)
            others, equal = others[alive], equal[alive]
        for j in others[np.argsort(-equal, kind="stable")]:
            if self.part[i] != self.part[j] and self.similar(i, j):
                self.part[self.part == self.part[j]] = self.part[i]


def _within_block(percent: int):
    """Links inside one block, the hub first: each document's ``root`` stands for what it is
    connected with here, the hub where that is possible."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["is_hub", "doc_id"], ascending=[False, True], ignore_index=True)
        links = _Links(rows["text"], percent)
        for i in range(1, len(rows)):
            links.join(i, np.array([0]))
            links.join(i, np.arange(i))
        first = pd.Series(np.arange(len(rows))).groupby(links.part).transform("min")
        return pd.DataFrame({"area": rows["area"], "block": rows["block"], "doc_id": rows["doc_id"],
                             "root": rows["doc_id"].to_numpy()[first], "to_hub": first == 0})
    return run


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often shingles fall into each of ``TALLIES`` counters."""
    total = np.zeros(TALLIES, np.int64)
    for batch in batches:
        every = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0))])
        total += np.bincount((every % np.uint64(TALLIES)).astype(np.int64), minlength=TALLIES)
    slot = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "count"])


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles in an order from rare to common, one more than a similar set can lack.

    A set of n shares at least ``percent`` per cent of n with a similar one, so the first shingle
    that both have is among these in either set, however good the counts are."""
    n = len(shingles)
    order = np.lexsort((shingles, counts[(shingles % np.uint64(TALLIES)).astype(np.int64)]))
    return shingles[order[:n - -(-percent * n // 100) + 1]]


def _rare_shingles(percent: int, counts: np.ndarray):
    """One row for each document and rare shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                rare = [rarest(s, counts, percent) for s in shingle_sets(part.column("text"))]
                rows = pa.array(np.repeat(np.arange(len(part)), [len(r) for r in rare]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(rows) for c in ("area", "doc_id", "root", "to_hub")]
                    + [pa.array(np.concatenate(rare).view(np.int64))], ["area", "doc_id", "root", "to_hub", "shingle"])
    return run


def _across_blocks(percent: int):
    """Links between open documents from elsewhere (``guest``) and the documents of this block."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["guest", "doc_id"], ignore_index=True)
        links = _Links(rows["text"], percent)
        roots = pd.factorize(rows["root"])[0]
        links.part = roots.copy()
        home = np.flatnonzero(~rows["guest"].to_numpy(bool))
        for i in np.flatnonzero(rows["guest"].to_numpy(bool)):
            links.join(i, home)
        first = pd.Series(np.arange(len(rows))).groupby(links.part).transform("min")
        return pd.DataFrame({"doc_id": rows["root"], "root": rows["root"].to_numpy()[first]})
    return run


def near_duplicates(docs: DataFrame, *, percent: int = 85, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable over links of at least ``percent`` per cent;
    ``kept`` marks the documents that stand for their component."""
    docs = docs.select("doc_id", "text")
    found = stage(docs.mapInArrow(
        _describe(percent), "doc_id long, n long, d1 long, d2 long, bands array<long>"))
    sets = (found.where("n > 0 and doc_id is not null").groupBy("d1", "d2", "n")
                 .agg(F.min(F.struct("doc_id", "bands")).alias("first")))
    bands = sets.select("n", F.col("first.doc_id").alias("doc_id"), F.explode("first.bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count("*").alias("size"))
                   .where("size > 1"))
    near = stage(bands.join(shared, "band").groupBy("doc_id", "lead")
                      .agg(F.sum("size").alias("degree"), F.max("n").alias("n")))
    areas = connected_components(near.select(F.col("doc_id").alias("src"), F.col("lead").alias("dst")),
                                 near.select(F.col("doc_id").alias("node")))
    links = _verified_links(docs, near, areas, percent, block)
    parts = connected_components(links)
    groups = found.groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("leader")).where("n > 0")
    groups = (groups.join(parts, F.col("leader") == F.col("node"), "left")
                    .select("d1", "d2", "n", F.coalesce("component", "leader").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (found.drop("bands").join(groups, ["d1", "d2", "n"], "left")
                 .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
                 .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _verified_links(docs: DataFrame, near: DataFrame, areas: DataFrame, percent: int,
                    block: int) -> DataFrame:
    """Edges (src, dst) that connect exactly what links connect."""
    degree = near.groupBy("doc_id").agg(F.sum("degree").alias("degree"), F.max("n").alias("n"))
    members = areas.select(F.col("node").alias("doc_id"), F.col("component").alias("area")).join(degree, "doc_id")
    hubs = members.groupBy("area").agg(
        F.max(F.struct("degree", (-F.col("doc_id")).alias("first"))).alias("top"),
        F.greatest(F.count("*") / block, F.sum("n") / BLOCK_SHINGLES).alias("load"))
    hubs = hubs.select("area", (-F.col("top.first")).alias("hub"),
                       F.ceil("load").cast("int").alias("blocks"))
    placed = members.join(hubs, "area").withColumn("is_hub", F.col("doc_id") == F.col("hub"))
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = placed.select("area", "doc_id", "n", "is_hub", "blocks",
                           F.explode(F.when(F.col("is_hub"), every).otherwise(F.array(home))).alias("block"))
    rows = stage(placed.join(docs, "doc_id"))
    joined = stage(rows.groupBy("area", "block").applyInPandas(
        _within_block(percent), "area long, block int, doc_id long, root long, to_hub boolean"))
    links = joined.select(F.col("doc_id").alias("src"), F.col("root").alias("dst"))
    several = rows.where("blocks > 1").join(joined, ["area", "block", "doc_id"])
    guests = _open_documents(several, percent, block)
    groups = guests.groupBy("area").agg(F.first("groups").alias("groups"))
    others = F.array_except(every, F.array("block"))
    columns = ["area", "block", "group", "doc_id", "root", "text"]
    hosts = (several.join(groups, "area")
                    .withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))))
    across = (guests.withColumn("block", F.explode(others)).select(*columns, F.lit(True).alias("guest"))
                    .unionByName(hosts.select(*columns, F.lit(False).alias("guest")))
                    .groupBy("area", "block", "group")
                    .applyInPandas(_across_blocks(percent), "doc_id long, root long"))
    return stage(links.unionByName(across.select(F.col("doc_id").alias("src"), F.col("root").alias("dst")))
                      .where("src <> dst").distinct())


def _open_documents(several: DataFrame, percent: int, block: int) -> DataFrame:
    """Documents that have not reached their hub and may be similar to one they are not connected
    with, dealt over ``groups`` groups of about a block."""
    counts = np.zeros(TALLIES, np.int64)
    left = several.join(several.where("not to_hub").select("area").distinct(), "area", "left_semi")
    tallies = left.select("text").mapInArrow(_tally, "slot long, count long").groupBy("slot").agg(F.sum("count"))
    found = tallies.toArrow()
    counts[found[0].to_numpy()] = found[1].to_numpy()
    rare = left.select("area", "doc_id", "root", "to_hub", "text").mapInArrow(
        _rare_shingles(percent, counts), "area long, doc_id long, root long, to_hub boolean, shingle long")
    shared = (rare.groupBy("area", "shingle").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                  .where("least < most").select("area", "shingle"))
    waiting = rare.where("not to_hub").join(shared, ["area", "shingle"], "left_semi").select("area", "doc_id").distinct()
    guests = stage(several.join(waiting, ["area", "doc_id"], "left_semi"))
    load = guests.groupBy("area").agg(
        F.ceil(F.greatest(F.count("*") / block, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("groups"))
    return guests.join(load, "area").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.col("groups")).cast("int"))
