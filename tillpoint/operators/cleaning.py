"""General cleaning operators: deduplication, key filters, value fixes, imputation, clipping.

Each takes a DataFrame plus the columns and parameters it works on, and returns a DataFrame.
Statistics (medians, modes) are computed with distributed aggregates and applied as literals,
so the returned plans stay lazy, narrow projections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.expressions import parse_mdy, trunc_to_long
from tillpoint.operators.quantiles import exact_medians


ROW_HASH = "__row_hash"


def shared_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The hashes over ``columns`` that more than one row has: all rows with an equal, and hardly
    any others.  Only hashes are shuffled."""
    return (df.groupBy(F.xxhash64(*columns).alias(ROW_HASH)).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select(ROW_HASH))


def dedup_rows(df: DataFrame, columns: Sequence[str], order_col: str,
               shared: DataFrame | None = None) -> DataFrame:
    """Keep one row per group of rows equal in ``columns`` (NULL equals NULL): the one with the
    smallest ``order_col``.  A grouped aggregate, so a group holding millions of identical rows
    is combined on the map side before the shuffle.

    With the written ``shared_hashes`` of the same rows, only rows whose hash is among them are
    grouped; the others have no equal and stay where they are."""
    if shared is not None:
        rows = df.select(order_col, *columns, F.xxhash64(*columns).alias(ROW_HASH))
        alone = rows.join(shared, ROW_HASH, "left_anti").select(order_col, *columns)
        return alone.unionByName(dedup_rows(rows.join(shared, ROW_HASH, "left_semi"), columns, order_col))
    return (df.groupBy(*columns)
              .agg(F.min(order_col).alias(order_col))
              .select(order_col, *columns))


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL."""
    return df.dropna(how="any", subset=list(keys))


def standardize_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values exactly (case and spaces matter) in one column."""
    if column not in df.columns or not mapping:
        return df
    c = F.col(column)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    return df.withColumn(column, expr.otherwise(c))


def parse_dates(df: DataFrame, source: str, target: str) -> DataFrame:
    """``target`` = ``source`` read as M/d/yyyy (TIMESTAMP_NTZ), NULL where it is not a real date."""
    return df.withColumn(target, parse_mdy(source))


def median_timestamp(df: DataFrame, column: str) -> str | None:
    """Exact median of a TIMESTAMP_NTZ column (midpoint for an even count), as ISO text."""
    name = "__seconds"
    # Seconds since the epoch of the wall-clock value, independent of any session time zone.
    c = F.col(column)
    seconds = (F.unix_date(F.to_date(c)).cast("double") * 86400.0
               + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c))
    med = exact_medians(df.select(seconds.alias(name)), [name])[name]
    if med is None:
        return None
    whole = int(med // 1)
    ts = _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=whole,
                                                  microseconds=round((med - whole) * 1e6))
    return ts.isoformat(sep=" ")


def fill_dates_with_median(df: DataFrame, column: str, copy_to: str | None = None) -> DataFrame:
    """Fill NULL timestamps with the exact median of the valid ones; optionally copy the
    result to a second column."""
    med = median_timestamp(df, column)
    filled = F.coalesce(F.col(column), F.lit(med).cast("timestamp_ntz"))
    out = df.withColumn(column, filled)
    if copy_to:
        out = out.withColumn(copy_to, F.col(column))
    return out


def column_medians(df: DataFrame, columns: Iterable[str]) -> dict[str, float | None]:
    cols = [c for c in columns if c in df.columns]
    return exact_medians(df.select(*cols), cols) if cols else {}


def impute_median(df: DataFrame, columns: Iterable[str],
                  medians: Mapping[str, float | None] | None = None) -> DataFrame:
    """Fill NULLs of each numeric column with that column's exact median."""
    cols = [c for c in columns if c in df.columns]
    medians = medians if medians is not None else column_medians(df, cols)
    fills = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast(df.schema[c].dataType))
             for c in cols if medians.get(c) is not None}
    return df.withColumns(fills) if fills else df


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column, ties to the smallest value (code point
    order).  One job for all columns: unpivot to (column, value), count per pair with map-side
    combining, then keep the best pair per column; only one row per column reaches the driver."""
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    best = (long.groupBy("column", "value").count()
                .groupBy("column")
                .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("value"))).alias("b"))
                .select("column", "b.value")
                .collect())
    found = {r["column"]: r["value"] for r in best}
    return {c: found.get(c) for c in cols}


def impute_mode(df: DataFrame, columns: Sequence[str], default: str = "Unknown",
                modes: Mapping[str, str | None] | None = None) -> DataFrame:
    """Fill NULLs of each text column with its most frequent value; a column with no values
    at all gets ``default``."""
    cols = [c for c in columns if c in df.columns]
    modes = modes if modes is not None else column_modes(df, cols)
    fills = {c: F.coalesce(F.col(c), F.lit(modes.get(c) if modes.get(c) is not None else default))
             for c in cols}
    return df.withColumns(fills) if fills else df


def clip_values(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp each column into [lo, hi] (either side optional); NULL stays NULL."""
    fills = {}
    for c, (lo, hi) in bounds.items():
        if c not in df.columns:
            continue
        e = F.col(c)
        if lo is not None:
            e = F.when(e < lo, F.lit(float(lo))).otherwise(e)
        if hi is not None:
            e = F.when(e > hi, F.lit(float(hi))).otherwise(e)
        fills[c] = e
    return df.withColumns(fills) if fills else df


def truncate_to_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Truncate doubles toward zero into bigint."""
    return df.withColumns({c: trunc_to_long(c) for c in columns if c in df.columns})


def integer_text(df: DataFrame, column: str) -> DataFrame:
    """A number becomes the text of its truncated integer (501.0 -> '501', 12345.5 -> '12345')."""
    if column not in df.columns:
        return df
    return df.withColumn(column, trunc_to_long(F.col(column).cast("double")).cast("string"))
