"""Intermediate tables of multi-step jobs, written once to the cluster's shared folder.

A staged table cuts lineage: work after it restarts from the files when an executor is lost.
``release`` removes what this process has staged, once no result needs it any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillpoint.sources.warehouse import shared_folder

_made: list[str] = []


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    spark = df.sparkSession
    path = shared_folder(spark, f"staged/{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def staged() -> list[str]:
    """The tables staged by this process, oldest first."""
    return list(_made)


def release(spark: SparkSession, tables: list[str] | None = None) -> int:
    """Remove these, or all, tables staged by this process; returns how many."""
    gone = [t for t in staged() if tables is None or t in tables]
    for table in gone:
        _made.remove(table)
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    return len(gone)
