"""Mixing sources to target weights over a time-varying curriculum.

Every source gets a share of the word budget by its weight, up to a multiple of its own size;
what a full source cannot take is shared again by weight.  Over the training run (time 0 to 1) a
source's weight follows a straight line: its slope moves words from the start to the end of the
run or back, and its integral is the source's target.  Each document stands at a point of its
source's cumulative demand; inverting the integral gives the time at which the run reaches it.
Sorting by that time gives the training order.

Sources are ordered by code point, null last, and take the weights and slopes in turn, repeating.
A source of size 0 has target 0.  Documents follow each other in the order of a hash of their id,
so reruns agree.  A null text has size 0.  Repeated rows are separate documents.  An empty table
gives an empty result.  Columns called like an output column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
SLOPES = (0.0, -0.6, 0.6)
_BUCKET_BITS = 12


def source_targets(sizes: DataFrame, *, budget: float = 1.5, repeats: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """Adds ``target`` and ``slope`` to one row per source (source, source_size).

    In order of size for their weight, sources fill up one after another until the words that
    are left, shared by weight, fit into the next one and so into all after it."""
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    rows = sizes.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), turn % len(weights)),
        "slope": F.get(F.array(*map(F.lit, slopes)), turn % len(slopes)),
        "most": F.col("source_size") * repeats})
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(W.currentRow, W.unboundedFollowing))
    everything = W.partitionBy(F.lit(1))
    rows = rows.withColumns({
        "place": F.row_number().over(filling),
        "level": (F.sum("source_size").over(everything) * budget - full) / open_weight})
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"), "slope")


def _time(demand: Column, slope: Column) -> Column:
    """Time at which the share ``demand`` of a source's target is reached, where its weight is
    proportional to 1 + slope * (2 * time - 1)."""
    flat = 1 - slope
    return 2 * demand / (flat + F.sqrt(flat * flat + 4 * slope * demand))


def mix_sources(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
                budget: float = 1.5, repeats: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
                slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """``docs`` with the mix's columns: ``size`` in words, ``source_size`` and ``target`` of its
    source, ``taken`` words and ``times``, the points of the run (0 to 1) where it is read."""
    made = ["size", "source_size", "target", "taken", "times"]
    hashed = F.xxhash64(F.col(key))
    rows = docs.drop(*made).withColumns({
        "size": F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "_order": hashed, "_part": F.shiftrightunsigned(hashed, 64 - _BUCKET_BITS),
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))})
    # sizes by source and slice of the hash order; running totals give each slice's start
    slices = rows.groupBy("_source", "_part").agg(F.first(source).alias("source"), F.sum("size").alias("n"))
    ahead = W.partitionBy("_source").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = slices.select("_source", "_part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_ahead"))
    sizes = slices.groupBy("_source").agg(F.first("source").alias("source"), F.sum("n").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), budget=budget, repeats=repeats,
                             weights=weights, slopes=slopes)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
                             "source_size", "target", F.col("slope").alias("_slope"))
    plan = starts.join(targets, "_source")

    within = (W.partitionBy("_source", "_part").orderBy("_order", key)
               .rowsBetween(W.unboundedPreceding, -1))
    start = F.col("_ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    rows = rows.join(plan, ["_source", "_part"]).withColumn("_start", start)
    quota = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0).cast("long")
    more = F.least(F.greatest(quota - rounds * F.col("source_size") - F.col("_start"), F.lit(0)), F.col("size"))
    reads = F.when(F.col("size") > 0, rounds + (more > 0).cast("long")).otherwise(0)
    points = F.when(reads > 0, F.transform(F.sequence(F.lit(0).cast("long"), reads - 1), lambda r: _time(
        (r * F.col("source_size") + F.col("_start")) / quota, F.col("_slope"))))
    return (rows.withColumn("taken", rounds * F.col("size") + more)
                .withColumn("times", F.coalesce(points, F.array().cast("array<double>")))
                .drop("_order", "_part", "_source", "_ahead", "_slope", "_start"))
