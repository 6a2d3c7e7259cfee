"""All dashboard results in one run, and the raw-export profile report, as long tables.

``dashboard_refresh`` evaluates the seventeen results behind the executive, customer and
operations pages from the published warehouse in a single Spark job: each result is reshaped
to (page, report, item, metric, value) rows and the results are unioned, so the scans of the
shared tables are planned together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.plans import profiling, reports
from tillpoint.plans.star import StarSchema


def _long(df: DataFrame, page: str, report: str, keys: list[str]) -> DataFrame:
    """(page, report, item, metric, value): one row per numeric cell; the item names the
    row by its key columns joined with ' | '."""
    measures = [f.name for f in df.schema.fields
                if f.name not in keys and isinstance(f.dataType, T.NumericType)]
    item = (F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("(all)"))
                                 for k in keys]) if keys else F.lit(""))
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                         F.col(m).cast("double").alias("value"))
                                for m in measures]))
    return df.select(F.lit(page).alias("page"), F.lit(report).alias("report"),
                     item.alias("item"), cells.alias("c")).select(
        "page", "report", "item", "c.metric", "c.value")


def dashboard_refresh(s: StarSchema) -> DataFrame:
    f, p, l, c = s.fact, s.products, s.logistics, s.customers
    parts = [
        _long(reports.executive_kpis(f), "executive", "executive_kpis", []),
        _long(reports.monthly_revenue(f), "executive", "monthly_revenue", ["month"]),
        _long(reports.revenue_by_category(f, p), "executive", "revenue_by_category", ["category"]),
        _long(reports.order_status_distribution(f, l), "executive", "order_status_distribution",
              ["status"]),
        _long(reports.top_products(f, p), "executive", "top_products", ["product_name"]),
        _long(reports.customer_kpis(c), "customer", "customer_kpis", []),
        _long(reports.value_segmentation(c), "customer", "value_segmentation",
              ["value_segment", "customer_segment"]),
        _long(reports.revenue_by_age_group(c), "customer", "revenue_by_age_group", ["age_group"]),
        _long(reports.income_vs_spend(c).withColumn("point", F.monotonically_increasing_id()),
              "customer", "income_vs_spend", ["point", "customer_income_level",
                                                  "customer_segment"]),
        _long(reports.revenue_by_gender(f, c), "customer", "revenue_by_gender",
              ["customer_gender"]),
        _long(reports.operations_kpis(f), "operations", "operations_kpis", []),
        _long(reports.avg_product_rating(p), "operations", "avg_product_rating", []),
        _long(reports.category_performance(p), "operations", "category_performance",
              ["product_category"]),
        _long(reports.shipping_by_status(f, l), "operations", "shipping_by_status",
              ["order_status", "shipping_method"]),
        _long(reports.nps_by_category(f, p), "operations", "nps_by_category",
              ["product_category", "nps_category"]),
        _long(reports.sentiment_by_category(f, p, l), "operations", "sentiment_by_category",
              ["product_category", "feedback_sentiment"]),
        _long(reports.sentiment_matrix(reports.sentiment_by_category(f, p, l)), "operations", "sentiment_matrix",
              ["product_category"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_profile_report(spark: SparkSession, raw: DataFrame, order_col: str) -> DataFrame:
    """Head, schema, nulls, duplicates, cardinalities, value counts and numeric summary of a
    raw table as one long table (section, column, metric, value as text).  In ``value_counts`` the
    metric is the counted value, ``(null)`` for missing ones, and the value its count."""
    ex = [order_col]

    def as_text(df: DataFrame, section: str, col: str | None, metric_cols: list[str]) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                             F.col(m).cast("string").alias("value"))
                                    for m in metric_cols]))
        column = F.col(col) if col else F.lit(None).cast("string")
        return df.select(F.lit(section).alias("section"), column.alias("column"),
                         cells.alias("c")).select("section", "column", "c.metric", "c.value")

    head = profiling.profile_head(raw, order_col, 5)
    head_cols = [c for c in raw.columns if c != order_col]
    # The schema, value-count and numeric profiles compute their statistics when built;
    # they are independent jobs, so they are submitted concurrently.
    with ThreadPoolExecutor(max_workers=3) as pool:
        schema_f = pool.submit(profiling.profile_schema, spark, raw, ex)
        counts_f = pool.submit(profiling.profile_value_counts, raw, ex, 20)
        numeric_f = pool.submit(profiling.profile_numeric, spark, raw, ex)
        schema, counts, numeric = schema_f.result(), counts_f.result(), numeric_f.result()
    nulls = (schema.select("column", (F.col("rows") - F.col("non_null")).alias("nulls"))
                   .where(F.col("nulls") > 0))
    parts = [
        as_text(head.withColumn("row", F.col(order_col).cast("string")), "head", "row", head_cols),
        as_text(schema, "schema", "column", ["position", "type", "non_null", "rows"]),
        as_text(nulls, "nulls", "column", ["nulls"]),
        as_text(profiling.profile_duplicates(raw, ex), "duplicates", None, ["duplicates"]),
        as_text(profiling.profile_cardinality(raw, ex), "cardinality", "column", ["n_distinct"]),
        counts.select(F.lit("value_counts").alias("section"), "column",
                      F.coalesce("value", F.lit("(null)")).alias("metric"), F.col("n").cast("string").alias("value")),
        as_text(numeric, "numeric", "column",
                ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
    ]
    return reduce(DataFrame.unionByName, parts)
