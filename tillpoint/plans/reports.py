"""The dashboard reports over the published star schema.

Inputs are the fact table ``f`` and the dimensions ``p`` (products), ``l`` (logistics),
``c`` (customers), ``g`` (geography).  Every join is an inner equi-join on the dimension's id;
the optimizer picks broadcast or sort-merge from measured sizes.  Aggregates are partial on
the map side, so a hot group value never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.expressions import age_group_position, first_instant_of_month, guarded_ratio


def executive_kpis(f: DataFrame) -> DataFrame:
    """Total revenue, row count, average order value, distinct customers and mean rating."""
    return f.agg(
        F.sum("total_amount").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_tx"),
        F.try_divide(F.sum("total_amount"), F.count(F.lit(1)).cast("double")).alias("aov"),
        F.count_distinct("customer_id").alias("unique_cust"),
        F.avg("rating").cast("double").alias("avg_rating"))


def monthly_revenue(f: DataFrame) -> DataFrame:
    """Revenue per calendar month that has rows, oldest first."""
    return (f.groupBy(first_instant_of_month("transaction_date").alias("month"))
             .agg(F.sum("total_amount").alias("revenue"))
             .orderBy("month"))


def revenue_by_category(f: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue per product category, highest first."""
    return (f.join(p, "product_id")
             .groupBy(F.col("product_category").alias("category"))
             .agg(F.sum("total_amount").alias("revenue"))
             .orderBy(F.desc("revenue"), "category"))


def order_status_distribution(f: DataFrame, l: DataFrame) -> DataFrame:
    """Transactions per order status."""
    return (f.join(l, "logistics_id")
             .groupBy(F.col("order_status").alias("status"))
             .agg(F.count(F.lit(1)).alias("orders")))


def top_products(f: DataFrame, p: DataFrame, k: int = 10) -> DataFrame:
    """The k brand and product-type pairs with the highest revenue, across categories."""
    return (f.join(p, "product_id")
             .groupBy("product_brand", "product_type")
             .agg(F.sum("total_amount").alias("revenue"),
                  F.sum("quantity").alias("units_sold"),
                  F.avg("rating").cast("double").alias("avg_rating"))
             .orderBy(F.desc("revenue"), "product_brand", "product_type")
             .limit(k)
             .select(F.concat("product_brand", F.lit(" - "), "product_type").alias("product_name"),
                     "revenue", "units_sold", "avg_rating"))


def customer_kpis(c: DataFrame) -> DataFrame:
    """Mean lifetime value, VIP count, premium share and repeat-purchase rate."""
    n = F.count(F.lit(1))
    return c.agg(
        F.avg("lifetime_revenue").cast("double").alias("avg_ltv"),
        F.count_if(F.col("value_segment").isin("Platinum", "VIP")).alias("vip_cust"),
        guarded_ratio(F.count_if(F.col("customer_segment") == "Premium"), n, 100.0)
        .alias("premium_pct"),
        guarded_ratio(F.count_if(F.col("lifetime_transactions") > 1), n, 100.0)
        .alias("repeat_rate"))


def value_segmentation(c: DataFrame) -> DataFrame:
    return c.groupBy("value_segment", "customer_segment").agg(F.count(F.lit(1)).alias("cust_count"))


def revenue_by_age_group(c: DataFrame) -> DataFrame:
    """Total and mean lifetime revenue per age band, in band order, the NULL band last."""
    return (c.groupBy("age_group")
             .agg(F.sum("lifetime_revenue").alias("revenue"),
                  F.avg("lifetime_revenue").cast("double").alias("avg_ltv"))
             .orderBy(age_group_position("age_group"))
             .select("age_group", "revenue", "avg_ltv"))


def income_vs_spend(c: DataFrame, n: int = 1000) -> DataFrame:
    """Up to n paying customers, lowest customer ids first."""
    return (c.where(F.col("lifetime_revenue") > 0)
             .orderBy("customer_id")
             .limit(n)
             .select("customer_income_level", "lifetime_revenue", "lifetime_transactions",
                     "customer_segment"))


def revenue_by_gender(f: DataFrame, c: DataFrame) -> DataFrame:
    """Revenue by the gender recorded on the customer dimension.  The fact is first reduced to
    one row per customer (combined on the map side, so a customer with a huge share of the rows
    is not a skewed join key), then joined to the customers."""
    per_customer = f.groupBy("customer_id").agg(F.sum("total_amount").alias("revenue"))
    return (per_customer.join(c.select("customer_id", "customer_gender"), "customer_id")
                        .groupBy("customer_gender")
                        .agg(F.sum("revenue").alias("revenue")))


def operations_kpis(f: DataFrame) -> DataFrame:
    """Share of rows delivered, cancelled and shipped same-day (percent, NULL on no rows)."""
    n = F.count(F.lit(1))
    return f.agg(
        guarded_ratio(F.sum("is_delivered"), n, 100.0).alias("delivery_rate"),
        guarded_ratio(F.sum("is_cancelled"), n, 100.0).alias("cancel_rate"),
        guarded_ratio(F.sum("is_same_day_shipping"), n, 100.0).alias("same_day_rate"))


def avg_product_rating(p: DataFrame) -> DataFrame:
    """Unweighted mean of the products' mean ratings."""
    return p.agg(F.avg("avg_rating").cast("double").alias("p_rating"))


def category_performance(p: DataFrame) -> DataFrame:
    return (p.groupBy("product_category")
             .agg(F.sum("total_revenue").alias("total_revenue"),
                  F.avg("avg_rating").cast("double").alias("avg_rating"),
                  F.sum("total_units_sold").alias("total_units_sold")))


def shipping_by_status(f: DataFrame, l: DataFrame) -> DataFrame:
    return (f.join(l, "logistics_id")
             .groupBy("order_status", "shipping_method")
             .agg(F.count(F.lit(1)).alias("orders")))


def nps_by_category(f: DataFrame, p: DataFrame) -> DataFrame:
    return (f.join(p, "product_id")
             .groupBy("product_category", "nps_category")
             .agg(F.count(F.lit(1)).alias("volume")))


def sentiment_by_category(f: DataFrame, p: DataFrame, l: DataFrame) -> DataFrame:
    return (f.join(p, "product_id")
             .join(l, "logistics_id")
             .groupBy("product_category", "feedback_sentiment")
             .agg(F.count(F.lit(1)).alias("volume")))


def sentiment_matrix(by_category: DataFrame, sentiments: list[str] | None = None) -> DataFrame:
    """One row per category, one count column per feedback value (sorted), 0 for empty cells.

    The column set is the distinct feedback values; pass ``sentiments`` to fix it up front
    (otherwise one small distinct query over the already aggregated counts finds them)."""
    if sentiments is None:
        sentiments = sorted(r[0] for r in by_category.select("feedback_sentiment")
                            .where(F.col("feedback_sentiment").isNotNull()).distinct().collect())
    else:
        sentiments = sorted(sentiments)
    wide = (by_category.groupBy("product_category")
                       .pivot("feedback_sentiment", sentiments)
                       .agg(F.sum("volume")))
    return wide.select("product_category",
                       *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias(s)
                         for s in sentiments])
