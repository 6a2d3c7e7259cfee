"""Analyses over the star schema beyond the dashboard: growth, cohorts, intervals, rollups,
cubes, scores, associations and smoothing.

Per-customer sequences are first reduced to one row per (customer, day) or (customer, month)
with map-side partial aggregation, so a window over one customer's history holds at most one
row per calendar day or month -- bounded by the calendar, not by that customer's row count
(one house account may hold a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.expressions import first_instant_of_month, guarded_ratio
from tillpoint.operators.ranking import quantile_score


def _month(col: str = "transaction_date"):
    return first_instant_of_month(col)


def _seconds(ts):
    """Seconds since the epoch of a TIMESTAMP_NTZ wall-clock value (no time zone involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_date(F.to_date(ts)).cast("double") * 86400.0
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def monthly_revenue_growth(f: DataFrame) -> DataFrame:
    """Revenue per month with the previous calendar month's revenue and the growth in percent
    (NULL when the previous month has no rows or zero revenue)."""
    m = f.groupBy(_month().alias("month")).agg(F.sum("total_amount").alias("revenue"))
    prev = m.select(F.col("month").alias("prev_month"), F.col("revenue").alias("prev_revenue"))
    prev_of = F.add_months(F.to_date("month"), -1).cast("timestamp_ntz")
    return (m.join(prev, prev_of == F.col("prev_month"), "left")
             .select("month", "revenue", "prev_revenue",
                     F.when(F.col("prev_revenue") != 0,
                            F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue"))
                            / F.col("prev_revenue")).alias("growth_pct"))
             .orderBy("month"))


def nps_score_by_category(f: DataFrame, p: DataFrame) -> DataFrame:
    """Promoters, passives, detractors and net promoter score per category and overall (the
    row with a NULL category)."""
    rows = f.join(p.select("product_id", "product_category"), "product_id")
    out = rows.rollup("product_category").agg(
        F.count_if(F.col("nps_category") == "Promoter").alias("promoters"),
        F.count_if(F.col("nps_category") == "Passive").alias("passives"),
        F.count_if(F.col("nps_category") == "Detractor").alias("detractors"),
        F.count(F.lit(1)).alias("total"))
    return out.withColumn("nps", guarded_ratio(F.col("promoters") - F.col("detractors"),
                                               F.col("total"), 100.0))


def cohort_retention(f: DataFrame, c: DataFrame) -> DataFrame:
    """Customers active per (acquisition month, activity month), against cohort size."""
    cohorts = c.select("customer_id", first_instant_of_month("first_purchase_date")
                       .alias("cohort_month"))
    active = f.select("customer_id", _month().alias("activity_month")).distinct()
    per_cell = (active.join(cohorts, "customer_id")
                      .groupBy("cohort_month", "activity_month")
                      .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = ((F.year("activity_month") - F.year("cohort_month")) * 12
                    + F.month("activity_month") - F.month("cohort_month")).cast("int")
    return (per_cell.join(sizes, "cohort_month")
                    .select("cohort_month", "activity_month", months_since.alias("months_since"),
                            "active_customers", "cohort_size",
                            guarded_ratio(F.col("active_customers"), F.col("cohort_size"), 100.0)
                            .alias("retention_pct")))


def customer_repeat_intervals(f: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive purchases of customers with at least
    two rows.  Repeated dates give gaps of 0, so the longest gap is taken over distinct
    purchase instants (one row per customer and instant)."""
    per_instant = (f.groupBy("customer_id", "transaction_date")
                    .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = per_instant.withColumn(
        "gap", (_seconds("transaction_date") - _seconds(F.lag("transaction_date").over(w)))
        / 86400.0)
    return (gaps.groupBy("customer_id")
                .agg(F.sum("n").alias("transactions"),
                     F.min("transaction_date").alias("first"),
                     F.max("transaction_date").alias("last"),
                     F.max("gap").alias("max_gap"))
                .where(F.col("transactions") >= 2)
                .select("customer_id", "transactions",
                        ((_seconds("last") - _seconds("first")) / 86400.0
                         / (F.col("transactions") - 1)).alias("mean_gap_days"),
                        F.coalesce(F.col("max_gap"), F.lit(0.0)).alias("max_gap_days")))


def customer_monthly_running_revenue(f: DataFrame) -> DataFrame:
    """Revenue per customer and active month, with the running total up to that month."""
    m = (f.groupBy("customer_id", _month().alias("month"))
          .agg(F.sum("total_amount").alias("revenue")))
    w = (Window.partitionBy("customer_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def top_products_per_category(p: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest revenue in each category (ties by product id).
    Runs over the product dimension, whose size is bounded by the catalogue."""
    w = Window.partitionBy("product_category").orderBy(F.desc("total_revenue"), "product_id")
    return (p.withColumn("rank", F.row_number().over(w).cast("int"))
             .where(F.col("rank") <= k)
             .select("product_category", "rank", "product_id", "product_brand", "product_type",
                     "total_revenue"))


def revenue_rollup_geography(f: DataFrame, g: DataFrame) -> DataFrame:
    """Revenue and orders per city, state, country and in total (rolled-up columns NULL)."""
    rows = f.join(g.select("location_id", "Country", "State", "City"), "location_id")
    out = rows.rollup("Country", "State", "City").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.grouping_id().alias("gid"))
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return out.select(level.alias("level"), "Country", "State", "City", "revenue", "orders")


def revenue_cube_logistics(f: DataFrame, l: DataFrame) -> DataFrame:
    """Revenue and orders for every subset of (shipping, payment, status); ``grouping`` has
    bit 4/2/1 set when shipping/payment/status is rolled up."""
    rows = f.join(l.select("logistics_id", "shipping_method", "payment_method", "order_status"),
                  "logistics_id")
    out = rows.cube("shipping_method", "payment_method", "order_status").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return out.select("grouping", "shipping_method", "payment_method", "order_status",
                      "revenue", "orders")


def brand_share_in_category(f: DataFrame, p: DataFrame, min_share_pct: float = 20.0) -> DataFrame:
    """Brands holding at least ``min_share_pct`` percent of their category's revenue."""
    pairs = (f.join(p.select("product_id", "product_category", "product_brand"), "product_id")
              .groupBy("product_category", "product_brand")
              .agg(F.sum("total_amount").alias("revenue")))
    # (category, brand) pairs are bounded by the catalogue, so this window is small.
    total = F.sum("revenue").over(Window.partitionBy("product_category"))
    return (pairs.withColumn("share_pct", guarded_ratio(F.col("revenue"), total, 100.0))
                 .where(F.col("share_pct") >= min_share_pct))


def customers_never_delivered(f: DataFrame, c: DataFrame) -> DataFrame:
    """Customers with no delivered transaction."""
    delivered = f.where(F.col("is_delivered") == 1).select("customer_id").distinct()
    return (c.join(delivered, "customer_id", "left_anti")
             .select("customer_id", "lifetime_transactions", "lifetime_revenue",
                     "last_purchase_date"))


def customer_rfm_scores(f: DataFrame, c: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer by ordinal rank (ties by
    customer id): recency descending, the other two ascending."""
    latest = f.agg(F.max("transaction_date")).first()[0]
    latest_col = F.lit(latest.isoformat(sep=" ") if latest else None).cast("timestamp_ntz")
    base = (c.select("customer_id",
                     ((_seconds(latest_col) - _seconds("last_purchase_date")) / 86400.0)
                     .alias("recency_days"),
                     F.col("lifetime_transactions").alias("frequency"),
                     F.col("lifetime_revenue").alias("monetary")))
    r = quantile_score(base, "recency_days", "customer_id", buckets, descending=True)
    fq = quantile_score(base, "frequency", "customer_id", buckets)
    m = quantile_score(base, "monetary", "customer_id", buckets)
    return (base.withColumns({"r_score": r.cast("int"), "f_score": fq.cast("int"),
                              "m_score": m.cast("int")})
                .withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                            F.col("f_score").cast("string"),
                                            F.col("m_score").cast("string"))))


# Ordinal coding of the income levels for correlation.
INCOME_LEVELS = {"Low": 1, "Medium": 2, "High": 3}


def income_spend_correlation(c: DataFrame) -> DataFrame:
    """Pearson correlation of income level (Low 1, Medium 2, High 3) with lifetime revenue,
    per customer segment and overall (NULL segment row)."""
    level = None
    for name, v in INCOME_LEVELS.items():
        cond = F.col("customer_income_level") == name
        level = F.when(cond, F.lit(float(v))) if level is None else level.when(cond, F.lit(float(v)))
    # a customer without either number is left out of the measures, not of the segments
    spend = F.col("lifetime_revenue").cast("double")
    rows = c.select("customer_segment", F.when(spend.isNotNull(), level).alias("x"),
                    F.when(level.isNotNull(), spend).alias("y"))
    out = rows.rollup("customer_segment").agg(
        F.count("x").alias("n"), F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    corr = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
                  & ~F.isnan(F.col("r")), F.col("r"))
    return out.select("customer_segment", "n", corr.alias("correlation"))


def weekday_quarter_revenue(f: DataFrame) -> DataFrame:
    return (f.groupBy("quarter", "day_of_week")
             .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
             .withColumn("avg_order_value", guarded_ratio(F.col("revenue"), F.col("orders"))))


def payment_mix_by_country(f: DataFrame, g: DataFrame, l: DataFrame) -> DataFrame:
    pairs = (f.join(g.select("location_id", "Country"), "location_id")
              .join(l.select("logistics_id", "payment_method"), "logistics_id")
              .groupBy("Country", "payment_method")
              .agg(F.count(F.lit(1)).alias("orders")))
    # (country, payment method) pairs are few: a small window.
    total = F.sum("orders").over(Window.partitionBy("Country"))
    return pairs.withColumn("share_pct", guarded_ratio(F.col("orders"), total, 100.0))


def sales_velocity(f: DataFrame) -> DataFrame:
    """Units sold per distinct calendar day on which the product sold."""
    per_day = (f.groupBy("product_id", F.to_date("transaction_date").alias("day"))
                .agg(F.sum("quantity").alias("units")))
    return (per_day.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("active_days"), F.sum("units").alias("units"))
                   .withColumn("units_per_active_day",
                               guarded_ratio(F.col("units"), F.col("active_days"))))


def shipping_status_association(f: DataFrame, l: DataFrame) -> DataFrame:
    """Chi-square statistic, degrees of freedom and Cramer's V of shipping method against
    order status, from the contingency table (whose size is levels x levels)."""
    cells = (f.join(l.select("logistics_id", "shipping_method", "order_status"), "logistics_id")
              .groupBy("shipping_method", "order_status").agg(F.count(F.lit(1)).alias("o")))
    # Over all r x k cells, sum (o - e)^2 / e = n * (sum o^2 / (row total * col total) - 1);
    # unobserved cells add nothing to the second sum, so only observed cells are needed.
    everything = Window.partitionBy()  # the contingency table is levels x levels: small
    t = (cells.withColumn("rt", F.sum("o").over(Window.partitionBy("shipping_method")))
              .withColumn("ct", F.sum("o").over(Window.partitionBy("order_status")))
              .withColumn("n", F.sum("o").over(everything)))
    out = t.agg(F.first("n").alias("n"),
                F.sum((F.col("o") / F.col("rt")) * (F.col("o") / F.col("ct"))).alias("s"),
                F.count_distinct("shipping_method").alias("r"),
                F.count_distinct("order_status").alias("k"))
    chi = F.col("n") * (F.col("s") - F.lit(1.0))
    dof = ((F.col("r") - 1) * (F.col("k") - 1)).cast("long")
    m = F.least(F.col("r") - 1, F.col("k") - 1)
    return out.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      chi.alias("chi_square"), dof.alias("dof"),
                      F.when(m > 0, F.sqrt(F.greatest(chi, F.lit(0.0)) / (F.col("n") * m)))
                      .alias("cramers_v"))


def daily_revenue_moving_average(f: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue for every day from the first to the last transaction day (0 on days
    without rows) and its trailing mean over the last ``days`` days within the range.
    The calendar has one row per day of the range, so its window is bounded by the span."""
    daily = (f.groupBy(F.to_date("transaction_date").alias("day"))
              .agg(F.sum("total_amount").alias("revenue")))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return (calendar.join(daily, "day", "left")
                    .select("day", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))
                    .withColumn("avg_7d", F.avg("revenue").over(w)))


def first_vs_repeat_revenue(f: DataFrame, c: DataFrame) -> DataFrame:
    """Monthly revenue and orders split between first purchases (the transaction date equals
    the customer's first purchase date) and repeat purchases."""
    # One row per (customer, purchase instant) before the join: bounded by the calendar per
    # customer, and combined on the map side for a customer with very many rows.
    per_instant = (f.groupBy("customer_id", "transaction_date")
                    .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n")))
    rows = per_instant.join(c.select("customer_id", "first_purchase_date"), "customer_id")
    is_first = F.col("transaction_date") == F.col("first_purchase_date")
    return (rows.groupBy(_month().alias("month"))
                .agg(F.sum(F.when(is_first, F.col("revenue")).otherwise(0.0))
                     .alias("first_revenue"),
                     F.sum(F.when(~is_first, F.col("revenue")).otherwise(0.0))
                     .alias("repeat_revenue"),
                     F.sum(F.when(is_first, F.col("n")).otherwise(0)).cast("long")
                     .alias("first_orders"),
                     F.sum(F.when(~is_first, F.col("n")).otherwise(0)).cast("long")
                     .alias("repeat_orders"),
                     F.count_distinct(F.when(is_first, F.col("customer_id")))
                     .alias("new_customers")))


def approx_distinct_customers_by_month(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative error ``rsd``)."""
    return (f.groupBy(_month().alias("month"))
             .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est")))


def common_customers(f: DataFrame) -> DataFrame:
    """Every pair of products with common customers: how many bought each and how many both.

    Purchases are reduced to distinct (customer, product) first, so even a customer with a large
    share of all rows brings no more pairs than the catalogue has."""
    bought = f.select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    a = bought.select("customer_id", F.col("product_id").alias("product_a"))
    b = bought.select("customer_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "customer_id").where("product_a < product_b")
              .groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both")))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("n").alias(f"customers_{side}")), f"product_{side}")
    return pairs


def products_bought_together(f: DataFrame) -> DataFrame:
    """Every pair of products with common customers, and its lift over chance."""
    everyone = f.agg(F.count_distinct("customer_id")).first()[0]
    lift = (F.col("customers_both") * F.lit(float(everyone))
            / (F.col("customers_a").cast("double") * F.col("customers_b")))
    return common_customers(f).select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                                      lift.alias("lift"))


def product_recommendations(f: DataFrame, size: int = 5) -> DataFrame:
    """Up to ``size`` products for every customer that they haven't bought, each with the purchase
    most like it.  Two products are alike by the share of common customers among those of either.

    A customer with n products needs only the n + size - 1 products most like each of them: at most
    n - 1 of those are bought already, and the others come before anything further down."""
    bought = f.select("customer_id", "product_id").where("customer_id is not null and product_id is not null").distinct()
    alike = F.col("customers_both") / (F.col("customers_a") + F.col("customers_b") - F.col("customers_both"))
    both_ways = F.explode(F.array(*(F.struct(F.col(x).alias("because_of"), F.col(y).alias("product_id"))
                                    for x, y in (("product_a", "product_b"), ("product_b", "product_a")))))
    near = (common_customers(f).select((-alike).alias("far"), both_ways.alias("pair")).groupBy("pair.because_of")
            .agg(F.array_sort(F.collect_list(F.struct("far", "pair.product_id"))).alias("near")))
    owned = bought.groupBy("customer_id").agg(F.count("*").cast("int").alias("n"))
    found = (bought.withColumnRenamed("product_id", "because_of").join(owned, "customer_id").join(near, "because_of")
                   .select("customer_id", "because_of", F.explode(F.slice("near", F.lit(1), F.col("n") + size - 1)).alias("x"))
                   .groupBy("customer_id", "x.product_id").agg(F.min(F.struct("x.far", "because_of")).alias("best"))
                   .join(bought, ["customer_id", "product_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy("best.far", "product_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
                 .select("customer_id", "rank", "product_id", "best.because_of", (-F.col("best.far")).alias("score")))
