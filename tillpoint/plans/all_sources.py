"""One warehouse from the typed export, the CSV export files and the transaction feed together."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import dedup_rows, shared_hashes
from tillpoint.operators.versions import compare_versions
from tillpoint.plans.load import STAGING, load_warehouse, staging_clean
from tillpoint.schema import DATA_COLUMNS, ORDER_COLUMN, PUBLISH_ORDER
from tillpoint.sources import csv_export
from tillpoint.sources import warehouse as wh
from tillpoint.streaming.feed import latest_per_transaction

SOURCES = ["export", "files", "feed"]
ACCOUNT = "source string, received long, quarantined long, superseded long, repeated long, keyless long, loaded long, revenue double"


def load_all_sources(spark: SparkSession, raw: DataFrame, files: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Load the warehouse at ``target`` from all three sources, in this order, and account for every record:
    what was received is the sum of what was quarantined (bad CSV records, kept with a reason under
    ``<target>/quarantine``), superseded by a later event, repeated, without keys, and loaded."""
    run = uuid.uuid4().hex[:12]
    work = f"{target.rstrip('/')}/{STAGING}/all-{run}"
    csv_export.typed_records(files).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    bad = parsed.where("reason is not null").select("file_name", "record_in_file", "reason")
    bad.write.parquet(f"{target.rstrip('/')}/quarantine/{run}")
    csv_export.file_starts(parsed).write.parquet(f"{work}/starts")
    good = csv_export.number_records(parsed.where("reason is null"), spark.read.parquet(f"{work}/starts"))
    latest = latest_per_transaction(events).withColumn("Transaction_ID", F.col("Transaction_ID").cast("double"))

    # one numbering for all: each source begins after the greatest number of the one before
    ends = [raw.agg(F.max(ORDER_COLUMN)).first()[0] or 0]
    ends.append(ends[0] + 1 + (good.agg(F.max(ORDER_COLUMN)).first()[0] or 0))
    rows = raw.select(ORDER_COLUMN, *DATA_COLUMNS)
    for more, number, end in ((good, ORDER_COLUMN, ends[0]), (latest, "feed_seq", ends[1])):
        rows = rows.unionByName(more.select((F.col(number) + end + 1).alias(ORDER_COLUMN), *DATA_COLUMNS))
    rows.write.parquet(f"{work}/records")
    rows = spark.read.parquet(f"{work}/records")
    load_warehouse(spark, rows, target, run_id=run)
    shared_hashes(rows, DATA_COLUMNS).write.parquet(f"{work}/shared_hashes")

    source = F.when(F.col(ORDER_COLUMN) <= ends[0], "export").when(F.col(ORDER_COLUMN) <= ends[1], "files").otherwise("feed")

    def by_source(table: DataFrame, value: Column) -> dict[str, float]:
        return {r[0]: r[1] for r in table.groupBy(source).agg(value).collect()}

    records, distinct = by_source(rows, F.count("*")), by_source(
        dedup_rows(rows, DATA_COLUMNS, ORDER_COLUMN, spark.read.parquet(f"{work}/shared_hashes")), F.count("*"))
    clean = staging_clean(spark, target)
    loaded, revenue = by_source(clean, F.count("*")), by_source(clean, F.sum("Total_Amount"))
    sent, keyed = events.agg(F.count("*"), F.count("Transaction_ID")).first()
    quarantined = {"files": bad.count()}
    superseded = {"feed": keyed - records.get("feed", 0)}
    account = []
    for name in SOURCES:
        n, first, kept = (x.get(name, 0) for x in (records, distinct, loaded))
        unnamed = sent - keyed if name == "feed" else 0
        apart = quarantined.get(name, 0), superseded.get(name, 0)
        account.append((name, n + sum(apart) + unnamed, *apart, n - first, first - kept + unnamed, kept, float(revenue.get(name) or 0.0)))
    wh.discard(spark, work)
    return spark.createDataFrame(account, ACCOUNT)


def reload_diff(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], review: str) -> DataFrame:
    """For each published table, how many rows a reload would leave alone, change, remove and add.  The rows
    that it wouldn't leave alone are written to ``<review>/<table>``, marked old or new."""
    counts = []
    for name in PUBLISH_ORDER:
        found = compare_versions(old[name], new[name], old[name].columns[0], 0.0 if name == "fact_transactions" else 1e-9)
        found.differing.write.parquet(f"{review}/{name}")
        counts.append((name, found.unchanged, found.changed, found.removed, found.added))
    return spark.createDataFrame(counts, "table_name string, unchanged long, changed long, removed long, added long")
