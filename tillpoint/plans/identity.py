"""Entity resolution over the raw export: customer numbers that belong together, and brand
spellings that are one brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.expressions import trunc_to_long
from tillpoint.operators.graph import connected_components, star_edges
from tillpoint.operators.similarity import similar_pairs


def customer_identity_clusters(raw: DataFrame) -> DataFrame:
    """Customer numbers linked by a shared e-mail (trimmed, lower-cased, non-empty) or phone,
    transitively: (customer_id, cluster_id = smallest id in the cluster, cluster_size)."""
    rows = raw.where(F.col("Customer_ID").isNotNull()).select(
        trunc_to_long("Customer_ID").alias("customer_id"),
        F.lower(F.trim(F.col("Email"))).alias("email"), F.col("Phone"))
    email = rows.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "customer_id", F.concat(F.lit("e:"), F.col("email")).alias("contact"))
    phone = rows.where(F.col("Phone").isNotNull()).select(
        "customer_id", F.concat(F.lit("p:"), F.col("Phone").cast("string")).alias("contact"))
    edges = star_edges(email.unionByName(phone), "customer_id", "contact")
    nodes = rows.select(F.col("customer_id").alias("node")).distinct()
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
                .select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
                        "cluster_size"))


def brand_spelling_groups(raw: DataFrame, column: str = "Product_Brand", k: int = 2) -> DataFrame:
    """Groups of spellings whose trimmed, lower-cased forms are linked by Levenshtein distance
    at most k (transitively); each value of a group of two or more values with the group's
    most common value (ties to the smallest) as canonical and its own row count."""
    counts = (raw.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("form", F.lower(F.trim("value"))))
    pairs = similar_pairs(counts.select("form"), "form", k)
    comp = connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")),
                                counts.select(F.col("form").alias("node")))
    grouped = counts.join(comp.withColumnRenamed("node", "form"), "form")
    best = grouped.groupBy("component").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("best"),
        F.count(F.lit(1)).alias("values"))
    return (grouped.join(best, "component")
                   .where(F.col("values") >= 2)
                   .select(F.col("value").alias("brand_value"),
                           F.col("best.value").alias("canonical"), "n"))


def household_revenue(clusters: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime revenue and transactions per resolved household (cluster of customer numbers
    sharing an e-mail or phone), for households of two or more customers in the dimension."""
    joined = clusters.select("customer_id", "cluster_id").join(
        customers.select("customer_id", "lifetime_revenue", "lifetime_transactions"),
        "customer_id")
    return (joined.groupBy("cluster_id")
                  .agg(F.count(F.lit(1)).alias("customers"),
                       F.sum("lifetime_revenue").alias("lifetime_revenue"),
                       F.sum("lifetime_transactions").alias("lifetime_transactions"))
                  .where(F.col("customers") >= 2))
