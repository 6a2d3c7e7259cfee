"""Bringing the published warehouse up to date with the transaction feed, without renumbering it.

A full load numbers everything anew.  This one adds to what is published:

1. The feed's current state per transaction is reduced to transactions that no earlier feed load has
   added, so loading a feed again changes nothing, and a longer feed adds only what is new.
2. Places, products and logistics that the dimensions know keep their numbers; new ones continue the
   numbering in the order of the feed.
3. Places, logistics and the fact only grow: the new version takes over their published files and
   adds one more.  Products and customers change in every load and are written anew.

Sales measures of products come from sums and counts that every load keeps, so only the first one
reads the fact.  The new version becomes current after its revenue is found equal in customers and
products; until then, and if it fails, readers see the earlier one.

A transaction keeps the state in which it was first added; later events of the same transaction don't
change the fact.  Transactions without a customer are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.expressions import parse_mdy
from tillpoint.operators.cleaning import integer_text, standardize_values, truncate_to_integers
from tillpoint.operators.keys import attach_keys, number_by_position
from tillpoint.plans.clean import BRAND_FIXES, DATE_KEY, INTEGER_COLUMNS
from tillpoint.plans.load import STAGING
from tillpoint.plans.quality import ConsistencyError
from tillpoint.plans.star import (
    GEO_KEYS,
    LOGISTICS_KEYS,
    PRODUCT_KEYS,
    conform,
    fact_transactions,
    rank_products,
)
from tillpoint.sources import warehouse as wh
from tillpoint.streaming.feed import feed_customer_totals, latest_per_transaction, upsert_customers

LOADED, SUMS = "feed_transactions", "product_sums"
LOGISTICS_NAMES = ["shipping_method", "payment_method", "order_status", "feedback_sentiment"]
PRODUCT_NAMES = ["product_category", "product_brand", "product_type"]


def clean_feed(transactions: DataFrame) -> DataFrame:
    """Feed transactions in the form of clean ones.  Nulls stay, but for amounts, which count 0."""
    rows = standardize_values(transactions, "Product_Brand", BRAND_FIXES)
    rows = integer_text(truncate_to_integers(rows, INTEGER_COLUMNS), "Zipcode")
    amount = F.greatest(F.coalesce("Total_Amount", F.lit(0.0)), F.lit(0.0))
    return rows.withColumns({"Total_Amount": amount, DATE_KEY: parse_mdy("Date")})


def new_members(dim: DataFrame, rows: DataFrame, keys: Sequence[str], key_name: str) -> DataFrame:
    """(key_name, keys) of the combinations in ``rows`` that ``dim`` lacks (NULL equals NULL), numbered
    on from its greatest key by their smallest ``feed_seq``."""
    seen = rows.groupBy(*keys).agg(F.min("feed_seq").alias("__first"))
    fresh = attach_keys(seen, dim, keys, key_name).where(F.col(key_name).isNull()).drop(key_name)
    last = dim.agg(F.max(key_name)).first()[0] or 0
    numbered = number_by_position(fresh, "__first", key_name)
    return numbered.select((F.col(key_name) + last).alias(key_name), *keys)


def product_sums(fact: DataFrame) -> DataFrame:
    """What the sales measures of products are made of, so that they can be added up."""
    return fact.groupBy("product_id").agg(
        F.sum("unit_price").alias("prices"), F.count("unit_price").alias("n_prices"), F.sum("quantity").alias("units"),
        F.sum("rating").alias("ratings"), F.count("rating").alias("n_ratings"), F.sum("total_amount").alias("revenue"))


def add_sums(*sums: DataFrame) -> DataFrame:
    both = sums[0]
    for other in sums[1:]:
        both = both.unionByName(other)
    return both.groupBy("product_id").agg(*(F.sum(c).alias(c) for c in both.columns if c != "product_id"))


def measured_products(names: DataFrame, sums: DataFrame) -> DataFrame:
    """The product dimension from (product_id, names) and the sums."""
    rows = names.join(sums, "product_id").select(
        "product_id", *PRODUCT_KEYS, F.try_divide("prices", "n_prices").alias("avg_unit_price"),
        F.col("units").alias("total_units_sold"), F.try_divide("ratings", "n_ratings").alias("avg_rating"),
        F.col("revenue").alias("total_revenue"))
    return rank_products(rows)


def load_feed(spark: SparkSession, target: str, events: DataFrame) -> str:
    """Add the transactions of the feed ``events`` to the warehouse at ``target``; returns the folder of
    the current version, which is the old one if the feed holds nothing new."""
    target = target.rstrip("/")
    current = wh.current_version(spark, target)
    if current is None:
        raise FileNotFoundError(f"no published warehouse under {target}")
    root = f"{target}/v={wh.new_stamp(current)}"
    staging = f"{target}/{STAGING}/{root.rsplit('/v=', 1)[1]}"

    latest = latest_per_transaction(events).where("Customer_ID is not null")
    folders = wh.table_folders(spark, current, LOADED)
    if folders:
        latest = latest.join(spark.read.parquet(*folders), "Transaction_ID", "left_anti")
    latest.write.parquet(f"{staging}/latest")
    latest = spark.read.parquet(f"{staging}/latest")
    if latest.isEmpty():
        wh.discard(spark, staging)
        return current
    rows = clean_feed(latest)
    old = wh.read_published(spark, target)

    def grow(name: str, members: DataFrame, schema: str) -> DataFrame:
        """Write new rows of a table that keeps its published files; returns the whole table."""
        members.write.parquet(f"{root}/{name}")
        earlier = wh.table_folders(spark, current, name)
        if earlier:
            wh.take_over(spark, root, name, earlier)
        return spark.read.schema(schema).parquet(*earlier, f"{root}/{name}")

    logistics = old["dim_logistics"].withColumnsRenamed(dict(zip(LOGISTICS_NAMES, LOGISTICS_KEYS)))
    members = new_members(logistics, rows, LOGISTICS_KEYS, "logistics_id").withColumnsRenamed(dict(zip(LOGISTICS_KEYS, LOGISTICS_NAMES)))
    logistics = grow("dim_logistics", conform(members, "dim_logistics"), wh.table_schema("dim_logistics"))
    members = new_members(old["dim_geography"], rows, GEO_KEYS, "location_id")
    geography = grow("dim_geography", conform(members, "dim_geography"), wh.table_schema("dim_geography"))
    products = old["dim_products"].select("product_id", *(F.col(a).alias(b) for a, b in zip(PRODUCT_NAMES, PRODUCT_KEYS)))
    new_members(products, rows, PRODUCT_KEYS, "product_id").write.parquet(f"{staging}/products")
    products = products.unionByName(spark.read.parquet(f"{staging}/products"))

    fact = fact_transactions(rows, geography, logistics, products)
    grow("fact_transactions", fact, wh.table_schema("fact_transactions"))
    added = spark.read.schema(wh.table_schema("fact_transactions")).parquet(f"{root}/fact_transactions")
    kept = wh.table_folders(spark, current, SUMS)
    before = spark.read.parquet(*kept) if kept else product_sums(old["fact_transactions"])
    add_sums(before, product_sums(added)).write.parquet(f"{root}/{SUMS}")
    sums = spark.read.parquet(f"{root}/{SUMS}")
    measured_products(products, sums).write.parquet(f"{root}/dim_products")
    customers = upsert_customers(old["dim_customers"], feed_customer_totals(latest))
    conform(customers, "dim_customers").write.parquet(f"{root}/dim_customers")
    grow(LOADED, latest.select("Transaction_ID"), "Transaction_ID bigint")

    by_product = sums.agg(F.sum("revenue")).first()[0]
    by_customer = spark.read.parquet(f"{root}/dim_customers").agg(F.sum("lifetime_revenue")).first()[0]
    if abs(by_product - by_customer) > 1e-9 * max(by_product, by_customer):
        raise ConsistencyError(f"revenue is {by_product} by product and {by_customer} by customer")
    wh.commit(spark, target, root)
    wh.discard(spark, staging)
    return root
