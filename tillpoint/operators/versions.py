"""Comparing two versions of a table, copy by copy.

Equal rows pair off first, so two old and three new copies make two pairs.  Of the rest, an old and a new
row with the same key pair off as changed; what is left over was removed or added.

Most of a table is usually the same in both versions.  So rows are first dealt into buckets by their key,
and only a count and a sum of row hashes of each bucket are compared.  Rows are looked at one by one only
in buckets that differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.operators.graph import materialize

BUCKETS = 4096


@dataclass(frozen=True)
class Comparison:
    """``differing`` holds the rows that are not unchanged: their columns, and ``version``, old or new."""

    unchanged: int
    changed: int
    removed: int
    added: int
    differing: DataFrame


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _digests(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.groupBy(_bucket(key).alias("bucket")).agg(
        F.struct(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hashes")).alias(name))


def compare_versions(old: DataFrame, new: DataFrame, key: str, tolerance: float = 0.0) -> Comparison:
    """Compare two tables with the same columns.  With a ``tolerance``, doubles that differ by no more than
    that share of the larger one are equal, and the key must be unique in both versions.  NULLs are equal."""
    digests = _digests(old, key, "old").join(_digests(new, key, "new"), "bucket", "full_outer").persist()
    try:
        same = F.col("old").eqNullSafe(F.col("new"))
        unchanged = digests.where(same).agg(F.sum("old.n")).first()[0] or 0
        open_buckets = [r["bucket"] for r in digests.where(~same).select("bucket").collect()]
    finally:
        digests.unpersist()
    old, new = (rows.where(_bucket(key).isin(open_buckets)) if open_buckets else rows.limit(0) for rows in (old, new))
    # few rows are left by now: kept, so that the tables are matched once for the counts and the rows
    rest = materialize(_unequal_by_key(old, new, key, tolerance) if tolerance else _unequal_copies(old, new))
    sides = rest.groupBy(key).agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
    pairs = F.least("n_old", "n_new")
    changed, removed, added = (x or 0 for x in sides.agg(F.sum(pairs), F.sum(F.col("n_old") - pairs), F.sum(F.col("n_new") - pairs)).first())
    unchanged += old.count() - changed - removed
    copies = F.when(F.col("version") == "old", F.col("n_old")).otherwise(F.col("n_new"))
    differing = (rest.withColumn("version", F.explode(F.array(F.lit("old"), F.lit("new"))))
                     .where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).select(*old.columns, "version"))
    return Comparison(unchanged, changed, removed, added, differing)


def _unequal_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows with the number of old and of new copies that have no equal."""
    both = old.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)))
    counts = both.groupBy(*old.columns).agg(F.count_if(~F.col("__new")).alias("n_old"), F.count_if("__new").alias("n_new"))
    pairs = F.least("n_old", "n_new")
    return counts.select(*old.columns, (F.col("n_old") - pairs).alias("n_old"), (F.col("n_new") - pairs).alias("n_new")).where("n_old + n_new > 0")


def _unequal_by_key(old: DataFrame, new: DataFrame, key: str, tolerance: float) -> DataFrame:
    """The same, for unique keys and doubles that may differ a little."""
    a, b = (rows.select(F.col(key).alias("__key"), F.struct(*rows.columns).alias(side)) for rows, side in ((old, "a"), (new, "b")))
    equal = F.lit(True)
    for f in old.schema.fields:
        x, y = F.col("a")[f.name], F.col("b")[f.name]
        near = x.eqNullSafe(y)
        if isinstance(f.dataType, T.DoubleType):
            near = near | F.coalesce(F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y)), F.lit(False))
        equal = equal & near
    met = a.join(b, "__key", "full_outer").where(F.col("a").isNull() | F.col("b").isNull() | ~equal)
    sides = F.array(F.struct(F.col("a").alias("row"), F.lit(1).cast("long").alias("n_old"), F.lit(0).cast("long").alias("n_new")),
                    F.struct(F.col("b").alias("row"), F.lit(0).cast("long").alias("n_old"), F.lit(1).cast("long").alias("n_new")))
    return met.select(F.explode(sides).alias("s")).where("s.row is not null").select("s.row.*", "s.n_old", "s.n_new")
