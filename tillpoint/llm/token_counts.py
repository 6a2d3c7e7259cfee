"""Documents and their lengths in flat token files that have no index.

A token file is a row of fixed-width token ids, documents one after another, each closed by a
separator id.  It arrives in numbered blocks of any length, cut without regard to documents.  Every
block is searched for separators on its own; a prefix scan over the blocks' lengths and last
separators then tells where the document began that each block starts in.

An empty document has length 0.  Tokens after the last separator are a document that is not
``closed``.  A null block counts as an empty one; rows without a file or block number are left out.
Repeated rows count once.  A file without tokens has no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillpoint.llm.staging import stage


def document_lengths(blocks: DataFrame, separator: int, *, width: int = 2) -> DataFrame:
    """(file, first_token, n_tokens, closed) of every document in ``blocks`` (file, block,
    tokens), whose ``tokens`` are little-endian ids of ``width`` bytes; separators don't count."""
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, tokens in zip(*batch.columns):
                ids = np.frombuffer(tokens.as_buffer() or b"", kind) if tokens.is_valid else np.zeros(0, kind)
                ends = np.flatnonzero(ids == separator)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()], pa.string()), pa.array([block.as_py()], pa.int64()),
                     pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "block", "n", "ends"])

    rows = blocks.where("file is not null and block is not null").select("file", F.col("block").cast("long"), "tokens")
    found = stage(rows.mapInArrow(search, "file string, block long, n long, ends array<long>"))
    summary = found.groupBy("file", "block").agg(
        F.max("n").alias("n"), F.max(F.try_element_at("ends", F.lit(-1))).alias("last"))
    order = W.partitionBy("file").orderBy("block")
    ahead = order.rowsBetween(W.unboundedPreceding, -1)
    at = summary.withColumn("offset", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    begun = F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(ahead), F.lit(0))
    at = at.withColumn("begun", begun)
    closed = (found.dropDuplicates(["file", "block"]).join(at.drop("n", "last"), ["file", "block"])
                   .select("file", "offset", "begun", "ends", F.posexplode("ends").alias("i", "end")))
    first = F.when(F.col("i") == 0, F.col("begun")).otherwise(F.col("offset") + F.get("ends", F.col("i") - 1) + 1)
    closed = closed.select("file", first.alias("first_token"),
                           (F.col("offset") + F.col("end") - first).alias("n_tokens"), F.lit(True).alias("closed"))
    open_end = (at.groupBy("file").agg(F.sum("n").alias("n"), F.coalesce(
        F.max(F.col("offset") + F.col("last") + 1), F.lit(0)).alias("first_token"))
        .where("n > first_token")
        .select("file", "first_token", (F.col("n") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("closed")))
    return closed.unionByName(open_end)
