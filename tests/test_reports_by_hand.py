"""Reports on a few made-up rows worked out by hand, and estimates within their stated error."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillpoint.plans import jobs, profiling, reports
from tillpoint.schema import DATA_COLUMNS, NUMERIC_COLUMNS
from tillpoint.sources.tables import read_retail_raw

CUSTOMERS = "customer_id long, age_group string, lifetime_revenue double, customer_income_level string, lifetime_transactions long, customer_segment string"


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([
        (9, "65+", 10.0, "Low", 1, "New"), (2, "<25", 5.0, "High", 2, "Regular"), (3, "25-34", 0.0, "Low", 1, "New"),
        (1, "<25", 7.0, None, 3, "Premium"), (5, None, 4.0, "Medium", 1, "New"), (4, "35-49", 2.0, "Low", 1, "New")], CUSTOMERS)


def test_revenue_by_age_group_is_in_band_order(customers):
    assert [tuple(r) for r in reports.revenue_by_age_group(customers).collect()] == [
        ("<25", 12.0, 6.0), ("25-34", 0.0, 0.0), ("35-49", 2.0, 2.0), ("65+", 10.0, 10.0), (None, 4.0, 4.0)]


def test_income_vs_spend_takes_the_first_paying_customers(customers):
    assert [tuple(r) for r in reports.income_vs_spend(customers, 3).collect()] == [
        (None, 7.0, 3, "Premium"), ("High", 5.0, 2, "Regular"), ("Low", 2.0, 1, "New")]


def test_sentiment_matrix_fills_empty_cells(spark):
    counts = spark.createDataFrame([("Books", "Good", 3), ("Books", "Bad", 1), ("Grocery", "Good", 2), ("Grocery", None, 9)],
                                   "product_category string, feedback_sentiment string, volume long")
    found = reports.sentiment_matrix(counts)
    assert found.columns == ["product_category", "Bad", "Good"]
    assert sorted(map(tuple, found.collect())) == [("Books", 1, 3), ("Grocery", 0, 2)]


def test_profile_head_is_in_file_order(spark):
    rows = spark.createDataFrame([(i, f"v{i}") for i in (7, 3, 9, 1, 4, 8, 2)], "record_no long, v string").repartition(3)
    assert [tuple(r) for r in profiling.profile_head(rows, "record_no", 5).collect()] == [(1, "v1"), (2, "v2"), (3, "v3"), (4, "v4"), (7, "v7")]


def test_dashboard_has_all_seventeen_results(spark, data_dir):
    found = jobs.dashboard_refresh_job(spark, f"{data_dir}/sf0.001")
    assert found.select("report").distinct().count() == 17
    cells = found.where("report = 'sentiment_matrix'").agg(F.sum("value")).first()[0]
    assert cells == found.where("report = 'sentiment_by_category'").agg(F.sum("value")).first()[0]


def test_estimates_are_within_their_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = read_retail_raw(spark, folder).select(*DATA_COLUMNS).toPandas()
    for r in jobs.approx_profile_cardinality_job(spark, folder).collect():
        assert r["n_distinct_est"] == pytest.approx(raw[r["column"]].nunique(), rel=0.05), r["column"]
    values = {c: sorted(raw[c].dropna()) for c in NUMERIC_COLUMNS}
    found = jobs.approx_numeric_quantiles_job(spark, folder).collect()
    assert len(found) == 5 * len(NUMERIC_COLUMNS)
    for r in found:
        own = values[r["column"]]
        low, high = bisect_left(own, r["value"]), bisect_right(own, r["value"])
        assert low < high and low - 0.01 * len(own) <= r["q"] * len(own) <= high + 0.01 * len(own)
    brands = Counter(raw["Product_Brand"].dropna())
    top = {r["product_brand"]: r["n_est"] for r in jobs.approx_top_brands_job(spark, folder).collect()}
    total = sum(brands.values())
    assert {b for b, n in brands.items() if n >= 0.05 * total} <= top.keys() <= {b for b, n in brands.items() if n >= 0.04 * total}
    assert all(abs(n - brands[b]) <= 0.01 * total for b, n in top.items())
    exact = jobs.fact_transactions_job(spark, folder).groupBy(F.date_trunc("month", "transaction_date").cast("timestamp_ntz").alias("month"))
    exact = {r[0]: r[1] for r in exact.agg(F.countDistinct("customer_id")).collect()}
    found = {r["month"]: r["customers_est"] for r in jobs.approx_distinct_customers_by_month_job(spark, folder).collect()}
    assert found == {m: pytest.approx(n, rel=0.05) for m, n in exact.items()}
