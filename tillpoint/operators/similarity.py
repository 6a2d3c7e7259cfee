"""Edit-distance similarity join without comparing all pairs.

Two strings within Levenshtein distance k share a string obtained by deleting at most k
characters from each (the deletion-neighbourhood property).  So every value emits its
deletion variants, values meeting on a variant become candidate pairs, and only candidates
are verified with ``levenshtein(a, b, k)``.  The result is exact: no pair within distance k is
missed, and no pair beyond it is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _delete_one(words: Column) -> Column:
    """All strings made by deleting one character from any string of the array."""
    return F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
        lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, 1 << 30)))))


def deletion_variants(value: Column, k: int) -> Column:
    """The value and every string made from it by deleting up to k characters."""
    level = F.array(value)
    out = level
    for _ in range(k):
        level = F.array_distinct(_delete_one(level))
        out = F.array_union(out, level)
    return out


def similar_pairs(values: DataFrame, column: str, k: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``column`` within Levenshtein distance k."""
    v = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    keyed = v.select("v", F.explode(deletion_variants(F.col("v"), k)).alias("key")).distinct()
    a = keyed.select(F.col("v").alias("a"), "key")
    b = keyed.select(F.col("v").alias("b"), "key")
    cand = a.join(b, "key").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    return cand.where(F.levenshtein("a", "b", k) >= 0).where(F.levenshtein("a", "b") <= k)
