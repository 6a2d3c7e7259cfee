"""Quantile scores (1..K by ordinal rank) without a global single-task window.

The score of a row with 1-based rank r among n rows is ``1 + floor(K (r - 1) / n)``.  It only
changes at K - 1 boundary ranks, so instead of numbering all rows in one task, the rows that
sit at the boundary ranks are found exactly (``operators.quantiles`` selection, first on the
measure and then on the tie-breaking id among rows sharing the boundary value), and every
row's score is the number of boundaries at or below it, plus one -- a comparison against K - 1
literals, evaluated in place on every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.quantiles import order_statistics_at_ranks


def quantile_score(df: DataFrame, measure: str, id_col: str, buckets: int = 5,
                   *, descending: bool = False) -> Column:
    """A Column scoring each row 1..``buckets`` by its rank when ordered by ``measure``
    (ascending, or descending) then ``id_col`` ascending.  ``measure`` and ``id_col`` must be
    non-null numbers and ``id_col`` unique."""
    key = "__key"
    sign = -1.0 if descending else 1.0
    keyed = df.select((F.col(measure).cast("double") * F.lit(sign)).alias(key),
                      F.col(id_col).cast("double").alias(id_col))
    n = keyed.count()
    if n == 0:
        return F.lit(1)
    # 0-based rank of the first row of score s+1 is ceil(s n / K), for s = 1..K-1
    # (fewer rows than scores share boundaries; each still counts, so scores are skipped)
    every = [r for s in range(1, buckets) if (r := -(-s * n // buckets)) < n]
    starts = sorted(set(every))
    if not starts:
        return F.lit(1)
    values = order_statistics_at_ranks(keyed, {key: starts}, {key: n})
    # Among rows sharing a boundary value, the boundary row is found by its id: one more
    # selection over per-boundary columns that hold the id only on tied rows.
    ties = keyed.select(*[F.when(F.col(key) == F.lit(values[(key, r)]), F.col(id_col))
                          .alias(f"t{i}") for i, r in enumerate(starts)],
                        *[F.when(F.col(key) < F.lit(values[(key, r)]), F.lit(1))
                          .alias(f"b{i}") for i, r in enumerate(starts)])
    sizes = ties.agg(*[F.count(f"t{i}").alias(f"t{i}") for i in range(len(starts))],
                     *[F.count(f"b{i}").alias(f"b{i}") for i in range(len(starts))]).first()
    wanted = {f"t{i}": [r - int(sizes[f"b{i}"])] for i, r in enumerate(starts)}
    ids = order_statistics_at_ranks(ties, wanted, {f"t{i}": int(sizes[f"t{i}"])
                                                   for i in range(len(starts))})
    boundaries = [(values[(key, r)], ids[(f"t{i}", wanted[f"t{i}"][0])], every.count(r))
                  for i, r in enumerate(starts)]
    k = F.col(measure).cast("double") * F.lit(sign)
    idc = F.col(id_col).cast("double")
    score = F.lit(1)
    for v, ident, steps in boundaries:
        at_or_after = (k > F.lit(v)) | ((k == F.lit(v)) & (idc >= F.lit(ident)))
        score = score + at_or_after.cast("int") * steps
    return score
