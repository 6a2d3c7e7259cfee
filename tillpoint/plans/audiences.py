"""Choosing and classing customers for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.expressions import first_instant_of_month, trunc_to_long
from tillpoint.functions.sql_rules import register_rules
from tillpoint.operators.distinct_sketch import estimate, estimate_common, merge, summarize
from tillpoint.schema import ORDER_COLUMN
from tillpoint.streaming.feed import latest_per_transaction


def weighted_sample(rows: DataFrame, key: str, group: str, weight: str, size: int) -> DataFrame:
    """``size`` rows of each ``group`` drawn without repetition, with odds in proportion to ``weight``, and
    ``draw``, their order of drawing.  Rows without a positive weight are never drawn.

    Each row gets an exponential mark at the rate of its weight from a hash of its ``key``; the marks
    nearest to 0 win.  So reruns agree, a smaller sample begins a larger one, and each task sorts out all
    but ``size`` rows of a group before they are shuffled."""
    chance = (F.conv(F.substring(F.md5(F.col(key).cast("string").cast("binary")), 1, 13), 16, 10).cast("long") + F.lit(0.5)) / 2.0 ** 52
    marked = rows.where(F.col(weight) > 0).withColumn("__mark", F.ln(chance) / F.col(weight))
    order = Window.partitionBy(group).orderBy(F.desc("__mark"), key)
    return marked.withColumn("draw", F.row_number().over(order)).where(F.col("draw") <= size).drop("__mark")


def survey_sample(customers: DataFrame, size: int = 200) -> DataFrame:
    """Customers for a survey, likelier the more they spent."""
    rows = customers.select("customer_id", "customer_segment", "email", "lifetime_revenue")
    return weighted_sample(rows, "customer_id", "customer_segment", "lifetime_revenue", size)


def business_classes(events: DataFrame) -> DataFrame:
    """The business classes of every feed transaction, by the rules that analysts call in SQL."""
    register_rules(events.sparkSession)
    orders = latest_per_transaction(events).select(
        F.col("Transaction_ID").alias("transaction_id"), trunc_to_long("Customer_ID").alias("customer"), "Ratings", "Total_Purchases",
        "Age", F.greatest(F.coalesce("Total_Amount", F.lit(0.0)), F.lit(0.0)).alias("amount"))
    spent = orders.groupBy("customer").agg(F.sum("amount").alias("spent"))
    return orders.join(spent, "customer", "left").selectExpr(
        "transaction_id", "nps_category(cast(cast(Ratings AS BIGINT) AS DOUBLE)) AS nps_category",
        "order_size_bucket(Total_Purchases) AS order_size_bucket",
        "age_group(CASE WHEN Age < 18 THEN 18D WHEN Age > 100 THEN 100D ELSE Age END) AS age_group", "value_segment(spent) AS value_segment")


def audience_summaries(fact: DataFrame, products: DataFrame) -> DataFrame:
    """(month, category, summary) of the customers who bought from a category in a month."""
    bought = fact.select("product_id", "customer_id", first_instant_of_month("transaction_date").alias("month"))
    bought = bought.join(products.select("product_id", F.col("product_category").alias("category")), "product_id")
    return summarize(bought.where("month is not null and category is not null"), ["month", "category"], "customer_id")


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated sizes of each two audiences, and how many customers they share, from their summaries.

    There are as many pairs as the result has rows; months and categories bound them."""
    a, b = (summaries.select(*(F.col(c).alias(f"{c}_{side}") for c in summaries.columns)) for side in "ab")
    first = (F.col("month_a") < F.col("month_b")) | ((F.col("month_a") == F.col("month_b")) & (F.col("category_a") < F.col("category_b")))
    pairs = a.join(b, first).withColumn("union", merge(F.col("summary_a"), F.col("summary_b")))
    sizes = [F.round(estimate(F.col(f"summary_{side}"))).cast("long").alias(f"customers_{side}_est") for side in "ab"]
    both = F.round(estimate_common(F.col("summary_a"), F.col("summary_b"), F.col("union"))).cast("long")
    return pairs.select("month_a", "category_a", "month_b", "category_b", *sizes, both.alias("both_est"))


PROFILE = ["country", "state", "city", "age_group", "customer_gender"]


def anonymous_release(customers: DataFrame, clean: DataFrame, smallest: int = 10) -> DataFrame:
    """Customer profiles in which at least ``smallest`` customers share each place, age band and gender.

    Customers of smaller groups lose their city, then their state, then their country, and are grouped
    anew among themselves each time; those still in a small group at the end are left out.  A customer's
    place is that of their first transaction.  Nulls count as equal.

    Customers are counted for each profile first, so the rounds only handle distinct profiles."""
    first = F.min_by(F.struct("Country", "State", "City"), ORDER_COLUMN).alias("at")
    places = clean.groupBy(F.col("Customer_ID").alias("customer_id")).agg(first)
    rows = (customers.join(places, "customer_id")
                     .select(F.struct(F.col("at.Country").alias("country"), F.col("at.State").alias("state"), F.col("at.City").alias("city"),
                                      "age_group", "customer_gender").alias("profile"),
                             "customer_segment", "value_segment", "lifetime_transactions"))
    groups = rows.groupBy("profile").agg(F.count("*").alias("n")).withColumn("shown", F.col("profile")).withColumn("small", F.lit(True))
    for removed in (None, "city", "state", "country"):
        if removed:
            nothing = F.lit(None).cast("string")
            groups = groups.withColumn("shown", F.when(F.col("small"), F.col("shown").withField(removed, nothing)).otherwise(F.col("shown")))
        together = F.sum("n").over(Window.partitionBy("small", "shown"))
        groups = groups.withColumn("small", F.col("small") & (together < smallest))
    return (rows.join(groups.where("not small").select("profile", "shown"), "profile")
                .select(*(f"shown.{c}" for c in PROFILE), "customer_segment", "value_segment", "lifetime_transactions"))
