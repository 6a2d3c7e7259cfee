"""The star schema: four dimensions and the transaction fact, built from clean transactions.

Shape of the work:

* each dimension is ONE grouped aggregate over the clean rows that yields the combination's
  first position and any measures, followed by dense numbering (``operators.keys``);
* the fact is the clean rows with derived columns and three many-to-one joins that attach the
  surrogate keys; small dimensions are broadcast by adaptive execution from their measured
  size, large ones (geography can approach the fact's size) are sort-merge joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.expressions import (
    age_group,
    day_name,
    nps_category,
    order_size_bucket,
    quartile_tier,
    rating_tier,
    value_segment,
)
from tillpoint.operators.keys import attach_keys, dense_keys_by_first_seen
from tillpoint.schema import ORDER_COLUMN, STAR_TABLES

GEO_KEYS = ["City", "State", "Country", "Zipcode"]
LOGISTICS_KEYS = ["Shipping_Method", "Payment_Method", "Order_Status", "Feedback"]
PRODUCT_KEYS = ["Product_Category", "Product_Brand", "Product_Type"]
CUSTOMER_ATTRIBUTES = ["Name", "Email", "Age", "Gender", "Income", "Customer_Segment"]


def with_business_columns(clean: DataFrame) -> DataFrame:
    """Derived per-row columns: flags, calendar parts, quantity, unit price, rating class,
    cart size."""
    qty = F.col("Total_Purchases")
    return clean.withColumns({
        "is_delivered": F.col("Order_Status").eqNullSafe("Delivered").cast("long"),
        "is_cancelled": F.col("Order_Status").eqNullSafe("Cancelled").cast("long"),
        "is_same_day_shipping": F.col("Shipping_Method").eqNullSafe("Same-Day").cast("long"),
        "day_of_week": day_name("Date_Key"),
        "quarter": F.quarter("Date_Key").cast("int"),
        "quantity": qty,
        "unit_price": F.when(qty > 0, F.col("Total_Amount") / qty).otherwise(F.col("Total_Amount")),
        "nps_category": nps_category("Ratings"),
        "order_size_bucket": order_size_bucket(qty),
        "feedback_sentiment": F.col("Feedback"),
    })


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast to the published layout of ``table``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in STAR_TABLES[table]])


def dim_geography(clean: DataFrame) -> DataFrame:
    """Each distinct (City, State, Country, Zipcode), numbered 1..n in first-seen order."""
    dim = dense_keys_by_first_seen(clean, GEO_KEYS, ORDER_COLUMN, "location_id")
    return conform(dim, "dim_geography")


def dim_logistics(clean: DataFrame) -> DataFrame:
    """Each distinct (shipping, payment, status, feedback), numbered in first-seen order."""
    dim = dense_keys_by_first_seen(clean, LOGISTICS_KEYS, ORDER_COLUMN, "logistics_id")
    dim = dim.withColumnsRenamed({
        "Shipping_Method": "shipping_method", "Payment_Method": "payment_method",
        "Order_Status": "order_status", "Feedback": "feedback_sentiment"})
    return conform(dim, "dim_logistics")


def dim_products(clean: DataFrame) -> DataFrame:
    """Each distinct (category, brand, type) with its sales measures, rating tier, dense
    revenue rank within the category and a price tier over all products.

    The per-product ranks run over the product dimension, whose size is bounded by the
    catalogue (categories x brands x types), not by the number of transactions."""
    qty = F.col("Total_Purchases")
    unit_price = F.when(qty > 0, F.col("Total_Amount") / qty).otherwise(F.col("Total_Amount"))
    dim = dense_keys_by_first_seen(
        clean, PRODUCT_KEYS, ORDER_COLUMN, "product_id",
        measures=[F.avg(unit_price).alias("avg_unit_price"),
                  F.sum(qty).alias("total_units_sold"),
                  F.avg("Ratings").alias("avg_rating"),
                  F.sum("Total_Amount").alias("total_revenue")])
    return rank_products(dim)


def rank_products(dim: DataFrame) -> DataFrame:
    """The product dimension from keys, names and sales measures: adds ranks and tiers."""
    by_category = Window.partitionBy("Product_Category").orderBy(F.desc("total_revenue"))
    by_price = Window.orderBy(F.col("avg_unit_price").asc_nulls_first(), "product_id")
    dim = (dim.withColumn("rating_tier", rating_tier("avg_rating"))
              .withColumn("revenue_rank_in_category", F.dense_rank().over(by_category))
              .withColumn("__price_rank", F.row_number().over(by_price))
              .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy()))
              .withColumn("price_tier", quartile_tier("__price_rank", "__n")))
    dim = dim.withColumnsRenamed({"Product_Category": "product_category",
                                  "Product_Brand": "product_brand",
                                  "Product_Type": "product_type"})
    return conform(dim, "dim_products")


def dim_customers(clean: DataFrame) -> DataFrame:
    """One row per customer: attributes from the customer's first row in file order, lifetime
    measures, average order value, value tier and age band -- all from one grouped pass."""
    first = F.min_by(F.struct(*[F.col(a) for a in CUSTOMER_ATTRIBUTES]), F.col(ORDER_COLUMN))
    agg = (clean.groupBy("Customer_ID")
                .agg(first.alias("first"),
                     F.sum("Total_Amount").alias("lifetime_revenue"),
                     F.count(F.lit(1)).alias("lifetime_transactions"),
                     F.min("Date_Key").alias("first_purchase_date"),
                     F.max("Date_Key").alias("last_purchase_date")))
    dim = agg.select(
        F.col("Customer_ID").alias("customer_id"),
        F.col("first.Name").alias("customer_name"),
        F.col("first.Email").alias("email"),
        F.col("first.Age").alias("age"),
        F.col("first.Gender").alias("customer_gender"),
        F.col("first.Income").alias("customer_income_level"),
        F.col("first.Customer_Segment").alias("customer_segment"),
        "lifetime_revenue", "lifetime_transactions", "first_purchase_date", "last_purchase_date",
        F.when(F.col("lifetime_transactions") > 0,
               F.col("lifetime_revenue") / F.col("lifetime_transactions"))
         .otherwise(F.lit(0.0)).alias("avg_order_value"),
        value_segment("lifetime_revenue").alias("value_segment"),
        age_group(F.col("first.Age")).alias("age_group"),
    )
    return conform(dim, "dim_customers")


def fact_transactions(clean: DataFrame, geography: DataFrame, logistics: DataFrame,
                      products: DataFrame) -> DataFrame:
    """One row per clean row, with surrogate keys and the derived measures."""
    rows = with_business_columns(clean)
    log = logistics.withColumnsRenamed({
        "shipping_method": "Shipping_Method", "payment_method": "Payment_Method",
        "order_status": "Order_Status", "feedback_sentiment": "Feedback"})
    prod = products.withColumnsRenamed({"product_category": "Product_Category",
                                        "product_brand": "Product_Brand",
                                        "product_type": "Product_Type"})
    rows = attach_keys(rows, geography, GEO_KEYS, "location_id")
    rows = attach_keys(rows, log, LOGISTICS_KEYS, "logistics_id")
    rows = attach_keys(rows, prod, PRODUCT_KEYS, "product_id")
    fact = rows.select(
        F.col("Transaction_ID").alias("transaction_id"),
        F.col("Date_Key").alias("transaction_date"),
        F.col("Customer_ID").alias("customer_id"),
        "product_id", "location_id", "logistics_id", "quantity", "unit_price",
        F.col("Total_Amount").alias("total_amount"),
        F.col("Ratings").alias("rating"),
        "nps_category", "order_size_bucket", "is_delivered", "is_cancelled",
        "is_same_day_shipping", "day_of_week", "quarter")
    return conform(fact, "fact_transactions")


@dataclass
class StarSchema:
    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    geography: DataFrame
    logistics: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.customers, "dim_products": self.products,
                "dim_geography": self.geography, "dim_logistics": self.logistics,
                "fact_transactions": self.fact}


def build_star_schema(clean: DataFrame) -> StarSchema:
    geography = dim_geography(clean)
    logistics = dim_logistics(clean)
    products = dim_products(clean)
    customers = dim_customers(clean)
    fact = fact_transactions(clean, geography, logistics, products)
    return StarSchema(fact, customers, products, geography, logistics)
