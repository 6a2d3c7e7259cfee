"""Joins on time: the value that held at an instant, and intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, history: DataFrame, key: str, event_time: str, history_time: str,
               values: Sequence[str], *, version: str | None = None) -> DataFrame:
    """``events`` with the ``values`` of the latest row of ``history`` with the same ``key`` at or before
    their time; of rows with equal times the one with the greatest ``version`` counts.  Values are NULL
    where there is none, and for events without key or time.

    Both sides are sorted together, day by day, and each day's last value is carried over to the days
    after it.  So a key with a large part of all rows is sorted in as many tasks as it has days."""
    made = {v: f"__{v}" for v in values}
    past = history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull()).select(
        F.col(key).alias("__key"), F.col(history_time).alias("__time"), F.lit(0).alias("__kind"),
        (F.col(version) if version else F.lit(0)).cast("long").alias("__version"), F.struct(*values).alias("__value"))
    now = events.select(F.col(key).alias("__key"), F.col(event_time).alias("__time"), F.lit(1).alias("__kind"),
                        F.struct(*events.columns).alias("__event"))
    rows = now.unionByName(past, allowMissingColumns=True).withColumn("__day", F.to_date("__time"))
    order = ["__time", "__kind", "__version"]
    upto = Window.partitionBy("__key", "__day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__here", F.last("__value", ignorenulls=True).over(upto)).where("__kind = 1").select("__key", "__day", "__event", "__here")

    days = past.groupBy("__key", F.to_date("__time").alias("__day")).agg(F.max_by("__value", F.struct("__time", "__version")).alias("__value"))
    asked = now.select("__key", F.to_date("__time").alias("__day")).distinct()
    before = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = asked.join(days, ["__key", "__day"], "full_outer").select(
        "__key", "__day", F.last("__value", ignorenulls=True).over(before).alias("__carried"))
    found = F.coalesce("__here", "__carried")
    joined = rows.join(carried, ["__key", "__day"], "left").select("__event", found.alias("__found"))
    return joined.select("__event.*", *(F.col("__found")[v].alias(made[v]) for v in values)).withColumnsRenamed({n: v for v, n in made.items()})


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], name: str, begin: str, end: str) -> DataFrame:
    """(keys, first, second, begin, end) for each two rows of ``intervals`` with equal ``keys``, none of
    them NULL, that share more than an instant; ``begin`` and ``end`` are those of what they share.  An
    ``end`` of NULL is open.  ``first`` is the one that begins first, of equals the one with the smaller
    ``name``.

    The later begin of a pair lies inside the other interval.  Begins stand on their day alone and
    intervals on each day that they touch, so each pair meets once, on the day of its later begin."""
    rows = intervals.select(*keys, F.col(name).alias("__name"), F.col(begin).alias("__begin"), F.col(end).alias("__end"))
    rows = rows.where(F.col("__end").isNull() | (F.col("__end") > F.col("__begin")))
    last = rows.agg(F.max("__begin").alias("__last"))
    until = F.least(F.coalesce("__end", "__last"), "__last")
    spans = rows.crossJoin(F.broadcast(last)).withColumn("__day", F.explode(F.sequence(F.to_date("__begin"), F.to_date(until)))).drop("__last")
    a, b = spans.alias("a"), rows.withColumn("__day", F.to_date("__begin")).alias("b")

    def both(column: str) -> Column:
        return F.col(f"a.{column}") == F.col(f"b.{column}")

    meet = both("__day")
    for k in keys:
        meet = meet & both(k)
    earlier = (F.col("a.__begin") < F.col("b.__begin")) | (both("__begin") & (F.col("a.__name") < F.col("b.__name")))
    open_then = F.col("a.__end").isNull() | (F.col("a.__end") > F.col("b.__begin"))
    return a.join(b, meet & earlier & open_then).select(
        *(F.col(f"a.{k}").alias(k) for k in keys), F.col("a.__name").alias("first"), F.col("b.__name").alias("second"),
        F.col("b.__begin").alias("begin"), F.least("a.__end", "b.__end").alias("end"))
