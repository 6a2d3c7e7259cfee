"""Reading the input tables.  Every reader takes the folder that holds the tables as an argument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.expressions import nan_to_null
from tillpoint.schema import DATA_COLUMNS, ORDER_COLUMN


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def missing_numbers_as_null(df: DataFrame) -> DataFrame:
    """Every floating-point NaN becomes NULL: a missing number counts as missing however the
    source wrote it."""
    fixes = {f.name: nan_to_null(f.name) for f in df.schema.fields
             if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.withColumns(fixes) if fixes else df


def read_retail_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw export: ``record_no`` (file order) and the 30 data columns, NaN as NULL."""
    df = read_table(spark, folder, "retail_raw").select(ORDER_COLUMN, *DATA_COLUMNS)
    return missing_numbers_as_null(df)


def read_retail_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed: ``feed_seq``, ``arrived_at`` and the 30 data columns, NaN as NULL."""
    df = read_table(spark, folder, "retail_feed").select("feed_seq", "arrived_at", *DATA_COLUMNS)
    df = df.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    return missing_numbers_as_null(df)


def spread_files(files: DataFrame) -> DataFrame:
    """Spread a table of whole files over the cluster's cores when it arrives in fewer
    partitions (a small table of large texts is often stored as one row group)."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files
