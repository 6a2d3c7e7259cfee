"""Dense surrogate keys 1..n in first-seen order, without a global single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task.  Here each
distinct combination is first reduced to its first position (``min(order)``, a grouped
aggregate), and positions are numbered in blocks of a fixed width of the order domain:

* block = floor(first / width); within a block ``row_number()`` over ``partitionBy(block)``;
* block sizes are counted (one small row per non-empty block) and turned into running offsets;
* key = offset of the block + number within the block.

Positions are unique per combination, so a block never holds more than ``width`` rows, and the
offset table has one row per non-empty block.  Nothing depends on partition ids or sampling,
so a recomputed task after an executor loss gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_WIDTH = 1 << 20


def dense_keys_by_first_seen(df: DataFrame, keys: Sequence[str], order_col: str, key_name: str,
                             *, measures: Sequence[Column] = (),
                             block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """One row per distinct ``keys`` combination with ``key_name`` = 1..n by the combination's
    smallest ``order_col`` (a non-negative integer position), plus any aggregate ``measures``
    computed in the same grouped pass.  NULL is a value of its own in the grouping."""
    first = "__first"
    grouped = df.groupBy(*keys).agg(F.min(order_col).alias(first), *measures)
    return number_by_position(grouped, first, key_name, block_width=block_width).drop(first)


def number_by_position(df: DataFrame, position: str, key_name: str,
                       *, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``key_name`` = 1..n in ascending order of the unique integer column ``position``."""
    block = "__block"
    in_block = "__in_block"
    offset = "__offset"
    blocked = df.withColumn(block, F.floor(F.col(position) / F.lit(block_width)).cast("long"))
    numbered = blocked.withColumn(
        in_block, F.row_number().over(Window.partitionBy(block).orderBy(position)))
    sizes = blocked.groupBy(block).agg(F.count(F.lit(1)).alias("__n"))
    # One row per non-empty block: a single small task computes the running offsets.
    offsets = sizes.select(
        block,
        (F.sum("__n").over(Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(offset))
    return (numbered.join(offsets, block)
                    .withColumn(key_name, (F.coalesce(F.col(offset), F.lit(0)) + F.col(in_block))
                                .cast("long"))
                    .drop(block, in_block, offset))


def attach_keys(df: DataFrame, dim: DataFrame, keys: Sequence[str], key_name: str) -> DataFrame:
    """Many-to-one left join adding ``key_name``; keys compare NULL-safe, so the row count is
    unchanged.  The join strategy is left to the optimizer: adaptive execution broadcasts the
    dimension when its measured size is under the broadcast threshold and sort-merges
    otherwise."""
    d = dim.select(key_name, *[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(d, cond, "left").drop(*[f"__k_{k}" for k in keys])
