"""Profiling of a raw table: head, schema, nulls, duplicates, cardinalities, value counts and
numeric summaries, exact and approximate.

Each profile is one job (or a few, for exact quantiles) over all columns together, never one
job per column.  Per-column results come back as a long table (one row per column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.operators.quantiles import exact_quantiles


def _data_columns(df: DataFrame, exclude: Sequence[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in exclude]


def _text_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in _data_columns(df, exclude) if isinstance(f.dataType, T.StringType)]


def _numeric_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in _data_columns(df, exclude)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType,
                                       T.ShortType, T.DecimalType))]


def _long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value-as-text) for every cell of ``columns``; NULL cells included."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.column", "kv.value")


def profile_head(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a top-k, not a sort of the table)."""
    return df.orderBy(order_col).limit(n)


def profile_schema(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Position, name, type, non-NULL count and row count of every column, in one pass."""
    fields = _data_columns(df, exclude)
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]).first()
    data = [(i + 1, f.name, f.dataType.simpleString(), int(row[f"c{i}"]), int(row["__rows"]))
            for i, f in enumerate(fields)]
    schema = "position int, column string, type string, non_null bigint, rows bigint"
    return spark.createDataFrame(data, schema)


def profile_nulls(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """NULL count per column, only columns that have NULLs."""
    s = profile_schema(spark, df, exclude)
    return (s.select("column", (F.col("rows") - F.col("non_null")).alias("nulls"))
             .where(F.col("nulls") > 0))


def profile_duplicates(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows beyond the first of each group of rows equal in every column (NULL equals NULL)."""
    cols = [f.name for f in _data_columns(df, exclude)]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                      .alias("duplicates"))


def profile_cardinality(df: DataFrame, exclude: Sequence[str] = (),
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per text column: unpivot, de-duplicate (column, value)
    pairs with partial aggregation, then count per column."""
    cols = list(columns) if columns is not None else _text_columns(df, exclude)
    pairs = _long_form(df, cols).where(F.col("value").isNotNull()).distinct()
    counted = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    # columns with no values at all report 0
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(counted, "column", "left")
                 .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long")
                         .alias("n_distinct")))


def profile_value_counts(df: DataFrame, exclude: Sequence[str] = (), max_distinct: int = 20
                         ) -> DataFrame:
    """Frequency of every value (NULL included) of each text column with at most
    ``max_distinct`` distinct values, sorted by column, count descending, value.

    A first pass of HyperLogLog sketches drops columns that clearly exceed the limit (estimate
    above twice the limit), so near-unique columns such as addresses are never grouped by
    value; the remaining columns are counted exactly."""
    cols = _text_columns(df, exclude)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, value string, n bigint")
    est = _distinct_estimates(df, cols, lg_k=12)
    candidates = [c for c in cols if est.get(c, 0) <= 2 * max_distinct]
    if not candidates:
        return df.sparkSession.createDataFrame([], "column string, value string, n bigint")
    counts = _long_form(df, candidates).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    sizes = (counts.where(F.col("value").isNotNull()).groupBy("column")
                   .agg(F.count(F.lit(1)).alias("k")))
    return (counts.join(sizes, "column", "left")
                  .where(F.coalesce(F.col("k"), F.lit(0)) <= max_distinct)
                  .select("column", "value", "n")
                  .orderBy("column", F.desc("n"), F.col("value").asc_nulls_last()))


def profile_numeric(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample standard deviation, min, exact interpolated quartiles and max of
    every numeric column."""
    cols = _numeric_columns(df, exclude)
    basic = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
        F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"))]).first()
    qs = exact_quantiles(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols,
                         [0.25, 0.5, 0.75])
    data = []
    for i, c in enumerate(cols):
        n = int(basic[f"n{i}"])
        std = basic[f"s{i}"]
        std = None if (n < 2 or std is None or std != std) else float(std)
        p = qs[c]
        data.append((c, n, _f(basic[f"m{i}"]), std, _f(basic[f"lo{i}"]), p[0], p[1], p[2],
                     _f(basic[f"hi{i}"])))
    schema = ("column string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")
    return spark.createDataFrame(data, schema)


def _f(v):
    return None if v is None else float(v)


def _distinct_estimates(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> dict[str, int]:
    """HLL sketch estimate of distinct non-NULL values per column, one pass: the table is
    unpivoted to (column, value) and one sketch is kept per column (per task, then merged),
    rather than one wide aggregation buffer holding a sketch for every column."""
    if not columns:
        return {}
    rows = (_long_form(df, columns).where(F.col("value").isNotNull())
            .groupBy("column").agg(F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k))
                                   .alias("n")).collect())
    return {r["column"]: int(r["n"]) for r in rows}


def approx_profile_cardinality(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = (),
                               lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every column (HLL sketch with 2^lg_k buckets,
    relative standard error about 0.8% at the default), in one pass."""
    fields = [f.name for f in _data_columns(df, exclude)]
    est = _distinct_estimates(df, fields, lg_k)
    return spark.createDataFrame([(c, est.get(c, 0)) for c in fields],
                                 "column string, n_distinct_est bigint")


def approx_numeric_quantiles(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = (),
                             probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna sketch quantiles of every numeric column, in one pass (rank error
    about n / accuracy)."""
    cols = _numeric_columns(df, exclude)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probabilities), accuracy)
                   .alias(f"q{i}") for i, c in enumerate(cols)]).first()
    data = []
    for i, c in enumerate(cols):
        vals = row[f"q{i}"]
        for j, q in enumerate(probabilities):
            data.append((c, float(q), None if vals is None else float(vals[j])))
    return spark.createDataFrame(data, "column string, q double, value double")


def approx_heavy_hitters(df: DataFrame, column: str, support: float = 0.05,
                         slack: float = 0.8) -> DataFrame:
    """Values holding at least ``support`` of the non-NULL rows, with their counts.

    Candidates come from one pass of the frequent-items sketch (``DataFrame.stat.freqItems``:
    bounded memory per task, every value above the threshold is kept, some below may be).
    Only those few candidates are then counted, so no full group-by of the column is needed.
    """
    non_null = df.where(F.col(column).isNotNull()).select(column)
    cand_row = non_null.stat.freqItems([column], support * slack).first()
    candidates = [v for v in (cand_row[0] or []) if v is not None]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} string, n_est bigint")
    counts = non_null.agg(F.count(F.lit(1)).alias("__total"),
                          *[F.count_if(F.col(column) == F.lit(v)).alias(f"c{i}")
                            for i, v in enumerate(candidates)]).first()
    total = counts["__total"]
    data = [(v, int(counts[f"c{i}"])) for i, v in enumerate(candidates)
            if total and counts[f"c{i}"] >= support * total]
    return df.sparkSession.createDataFrame(data, f"{column} string, n_est bigint")


def export_drift(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """How new records differ from those already held, one row per data column: shares of nulls,
    and new values -- texts that no old record has there, numbers outside the old range."""
    texts, numbers = _text_columns(new, []), _numeric_columns(new, [])
    columns = texts + numbers
    was = old.agg(F.count("*").alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns],
                  *[f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.min, F.max)]).first()
    held = [(c, 100.0 * (was["rows"] - was[f"n_{c}"]) / was["rows"] if was["rows"] else None) for c in columns]

    def cell(name: str) -> Column:
        value, outside = F.col(name), F.lit(False)
        if name in numbers:
            low, high = was[f"min_{name}"], was[f"max_{name}"]
            outside = value.isNotNull() if low is None else F.coalesce((value < low) | (value > high), F.lit(False))
            value = F.lit(None)
        return F.struct(F.lit(name).alias("column"), value.cast("string").alias("value"),
                        F.col(name).isNull().alias("missing"), outside.alias("outside"))

    # one pass over the new records; equal values are counted before they meet the old ones
    seen = (new.select(F.explode(F.array(*map(cell, columns))).alias("x")).groupBy("x.column", "x.value")
               .agg(F.count("*").alias("n"), F.count_if("x.missing").alias("missing"), F.count_if("x.outside").alias("outside")))
    known = (old.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                            for c in texts])).alias("x"))
                .where("x.value is not null").select("x.*").distinct().withColumn("known", F.lit(True)))
    unseen = F.col("outside") + F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)
    now = (seen.join(known, ["column", "value"], "left").groupBy("column")
               .agg(F.sum("n").alias("n"), F.sum("missing").alias("missing"), F.sum(unseen).alias("unseen")))
    return spark.createDataFrame(held, "column string, old_null_pct double").join(now, "column", "left").select(
        "column", "old_null_pct", (F.lit(100.0) * F.col("missing") / F.col("n")).alias("new_null_pct"),
        F.coalesce("unseen", F.lit(0)).alias("unseen"), (F.lit(100.0) * F.col("unseen") / F.col("n")).alias("unseen_pct"))
