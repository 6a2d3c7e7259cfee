"""Small summaries of sets that tell how many distinct values two of them share.

A summary keeps the ``size`` smallest hashes of a set.  How close together they lie tells the number of
distinct values; up to ``size`` values it is exact.  The smallest hashes of two summaries together are
the summary of the union, and the share of them that both have is that of the common values.  So
summaries can be written, merged with later ones, and compared without reading the sets again.
The standard error is about one part in the square root of ``size``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 8192


def summarize(rows: DataFrame, groups: Sequence[str], value: str, size: int = SIZE) -> DataFrame:
    """(groups, summary) for the distinct non-null values of each group.  Tasks sort out all but
    ``size`` hashes of a group before they are shuffled together."""
    hashes = rows.where(F.col(value).isNotNull()).select(*groups, F.xxhash64(value).alias("__hash")).distinct()
    order = Window.partitionBy(*groups).orderBy("__hash")
    kept = hashes.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= size)
    return kept.groupBy(*groups).agg(F.array_sort(F.collect_list("__hash")).alias("summary"))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Summary of the union of two sets."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def estimate(summary: Column, size: int = SIZE) -> Column:
    """Number of distinct values of a set."""
    share = F.element_at(summary, -1) / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(summary) < size, F.size(summary).cast("double")).otherwise((size - 1) / share)


def estimate_common(a: Column, b: Column, union: Column, size: int = SIZE) -> Column:
    """Number of distinct values in both of two sets, given the summary of their union."""
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.try_divide(common * estimate(union, size), F.size(union))
