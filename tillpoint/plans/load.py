"""The warehouse load: extract, clean, model and publish, reporting sizes per stage.

Order of work, each step reading the written output of the one before (so no step recomputes
the deduplication or the dimension aggregates of another):

1. the hashes that several rows share are written, so that only those rows are shuffled to find
   copies; the deduplicated, key-filtered rows are written once as a staging table, and the
   cleaning statistics are taken over it (``plans.clean``);
2. the clean rows (a narrow projection of that table) are written as a staging table;
3. the four dimensions are built from the staging table and written (independent jobs, run
   concurrently);
4. the fact is built from the staging table and the written dimensions, and written;
5. the consistency checks run against the written tables; only if all pass is the new
   version committed (``sources.warehouse``), which replaces the previous one: what the same
   process published there before is removed, so results still reading it must be done.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.operators.cleaning import shared_hashes
from tillpoint.plans.clean import apply_stats, compute_stats, prepare
from tillpoint.plans.quality import consistency_checks, require_consistent
from tillpoint.plans.star import (
    StarSchema,
    dim_customers,
    dim_geography,
    dim_logistics,
    dim_products,
    fact_transactions,
)
from tillpoint.schema import DATA_COLUMNS, ORDER_COLUMN, PUBLISH_ORDER
from tillpoint.sources import csv_export
from tillpoint.sources import warehouse as wh
from tillpoint.sources.tables import read_retail_raw, table_path

STAGING = "staging"
CLEAN_TABLE = "clean_transactions"
PREPARED_TABLE = "deduplicated"

STAGE_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("columns", T.IntegerType(), False),
])


def _data_columns(df: DataFrame) -> int:
    return len([c for c in df.columns if c != ORDER_COLUMN])


_loaded: dict[str, str] = {}


def _replace_earlier(spark: SparkSession, target: str, stamp: str) -> None:
    """Remove the tables that this process published at ``target`` before, the fact first.  What
    others have published there is theirs to remove."""
    earlier = _loaded.get(target)
    _loaded[target] = stamp
    if earlier:
        wh.discard(spark, f"{target}/{wh.COMMITS}/{earlier}")
        for name in reversed(PUBLISH_ORDER):
            wh.discard(spark, f"{target}/v={earlier}/{name}")
        wh.discard(spark, f"{target}/v={earlier}")
        wh.discard(spark, f"{target}/{STAGING}/{earlier}")


def load_warehouse(spark: SparkSession, raw: DataFrame, target: str,
                   *, run_id: str | None = None, verify: bool = True
                   ) -> tuple[str, list[tuple[str, int, int]]]:
    """Run the whole load from ``raw`` (record_no + 30 data columns, NaN as NULL) into
    ``target``.  With ``verify`` the consistency checks run before the commit and a failing
    check fails the load (``plans.quality.ConsistencyError``), leaving the previous version
    current.  Returns the committed version folder and (stage, rows, columns) sizes."""
    stamp = f"{int(time.time() * 1000):015d}-{run_id or uuid.uuid4().hex[:12]}"
    root = f"{target.rstrip('/')}/v={stamp}"
    staging = f"{target.rstrip('/')}/{STAGING}/{stamp}/{CLEAN_TABLE}"

    # Deduplicate once and write the result: the statistics and the clean rows both read it.
    prepared_path = f"{target.rstrip('/')}/{STAGING}/{stamp}/{PREPARED_TABLE}"
    hashes_path = f"{target.rstrip('/')}/{STAGING}/{stamp}/shared_hashes"
    shared_hashes(raw, DATA_COLUMNS).write.mode("errorifexists").parquet(hashes_path)
    prepare(raw, spark.read.parquet(hashes_path)).write.mode("errorifexists").option("compression", "zstd").parquet(prepared_path)
    prepared = spark.read.parquet(prepared_path)
    stats = compute_stats(prepared, materialize=False)
    apply_stats(prepared, stats).write.mode("errorifexists").option("compression", "zstd").parquet(staging)
    clean = spark.read.parquet(staging)

    builders = {"dim_customers": dim_customers, "dim_products": dim_products,
                "dim_geography": dim_geography, "dim_logistics": dim_logistics}
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = [pool.submit(lambda n=n, b=b: b(clean).write.mode("errorifexists")
                               .parquet(f"{root}/{n}"))
                   for n, b in builders.items()]
        for f in futures:
            f.result()
    dims = {n: spark.read.parquet(f"{root}/{n}") for n in builders}
    fact = fact_transactions(clean, dims["dim_geography"], dims["dim_logistics"],
                             dims["dim_products"])
    fact.write.mode("errorifexists").parquet(f"{root}/fact_transactions")
    if verify:
        # the version is committed only when the published tables agree with the clean rows
        written = {n: spark.read.parquet(f"{root}/{n}") for n in PUBLISH_ORDER}
        require_consistent(consistency_checks(spark, clean, written))
    wh._touch(spark, f"{target.rstrip('/')}/{wh.COMMITS}/{stamp}")
    wh.discard(spark, prepared_path)
    wh.discard(spark, hashes_path)
    _replace_earlier(spark, target.rstrip("/"), stamp)

    sizes = [("extract", raw.count(), len(DATA_COLUMNS)), ("clean", clean.count(),
                                                           _data_columns(clean))]
    for name in PUBLISH_ORDER:
        t = spark.read.parquet(f"{root}/{name}")
        sizes.append((name, t.count(), len(t.columns)))
    return root, sizes


REVENUE_COLUMNS = {"clean": "Total_Amount", "dim_customers": "lifetime_revenue",
                   "dim_products": "total_revenue", "fact_transactions": "total_amount"}


def load_from_csv(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Load the warehouse at ``target`` from CSV export files (file_name, content).

    Every file is parsed once.  Bad records go to ``<target>/quarantine/<load>`` with file,
    position and reason; good ones, numbered by file name and position, are cleaned, modelled and
    published like the typed export.  Returns (stage, rows, columns, revenue).  Without any file
    the load fails and the published tables stay as they are."""
    if files.isEmpty():
        raise FileNotFoundError("no export file to load")
    run = uuid.uuid4().hex[:12]
    work = f"{target.rstrip('/')}/{STAGING}/csv-{run}"
    csv_export.typed_records(files).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    bad = parsed.where("reason is not null").select("file_name", "record_in_file", "reason")
    bad.write.parquet(f"{target.rstrip('/')}/quarantine/{run}")
    csv_export.file_starts(parsed).write.parquet(f"{work}/starts")
    good = csv_export.number_records(parsed.where("reason is null"), spark.read.parquet(f"{work}/starts"))
    root, sizes = load_warehouse(spark, good.select(ORDER_COLUMN, *DATA_COLUMNS), target, run_id=run)

    tables = {name: spark.read.parquet(f"{root}/{name}") for name in PUBLISH_ORDER}
    tables["clean"] = staging_clean(spark, target)
    revenue = {name: tables[name].agg(F.sum(column)).first()[0] or 0.0 for name, column in REVENUE_COLUMNS.items()}
    revenue["extract"] = good.agg(F.sum("Total_Amount")).first()[0] or 0.0
    rows = [("quarantine", bad.count(), None, None), *((*size, revenue.get(size[0])) for size in sizes)]
    wh.discard(spark, work)
    return spark.createDataFrame(rows, "stage string, rows bigint, columns int, revenue double")


def staging_clean(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows staged by the current version's load."""
    root = wh.current_version(spark, target)
    if root is None:
        raise FileNotFoundError(f"no published warehouse under {target}")
    stamp = root.rsplit("/v=", 1)[1]
    return spark.read.parquet(f"{target.rstrip('/')}/{STAGING}/{stamp}/{CLEAN_TABLE}")


def warehouse_target(spark: SparkSession, folder: str) -> str:
    """The shared folder holding the warehouse derived from the inputs in ``folder``; its name
    carries a fingerprint of the input files, so changed inputs get a fresh warehouse."""
    fp = wh.input_fingerprint(spark, [table_path(folder, "retail_raw")])
    return wh.shared_folder(spark, f"warehouse-{fp}")


def ensure_warehouse(spark: SparkSession, folder: str) -> str:
    """Load the warehouse for ``folder`` unless a committed load of the same inputs exists.
    Returns the warehouse folder."""
    target = warehouse_target(spark, folder)
    if wh.current_version(spark, target) is None:
        load_warehouse(spark, read_retail_raw(spark, folder), target)
    return target


def published_star(spark: SparkSession, folder: str) -> StarSchema:
    """The star schema of the inputs in ``folder``, as published tables."""
    t = wh.read_published(spark, ensure_warehouse(spark, folder))
    return StarSchema(fact=t["fact_transactions"], customers=t["dim_customers"],
                      products=t["dim_products"], geography=t["dim_geography"],
                      logistics=t["dim_logistics"])


def published_clean(spark: SparkSession, folder: str) -> DataFrame:
    return staging_clean(spark, ensure_warehouse(spark, folder))


def etl_load_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Always run a fresh load of ``folder`` into ``target`` (default: the folder's shared
    warehouse) and return the stage sizes."""
    target = target or warehouse_target(spark, folder)
    _, sizes = load_warehouse(spark, read_retail_raw(spark, folder), target)
    return spark.createDataFrame(sizes, STAGE_SCHEMA)
