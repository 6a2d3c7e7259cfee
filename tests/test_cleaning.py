"""The hand-checked pipeline fixture: eight raw rows whose cleaned values, dimensions and
reports were worked out by hand from the cleaning and modelling rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import dedup_rows, shared_hashes
from tillpoint.plans import reports
from tillpoint.plans.clean import clean_transactions
from tillpoint.plans.star import build_star_schema
from tillpoint.schema import RAW_SCHEMA

# record_no, Transaction_ID, Customer_ID, Age, Customer_Segment, Date, Total_Purchases,
# Total_Amount, Product_Brand, Order_Status, Ratings; other columns hold one constant.
FIXTURE = [
    (1, 101, 1, 15, "New", "1/1/2023", 1, 100, "Whirepool", "Delivered", 5),
    (2, 101, 1, 15, "New", "1/1/2023", 1, 100, "Whirepool", "Delivered", 5),
    (3, 102, 1, 40, "Premium", "1/2/2023", 4, 4900, "Whirlpool", "Delivered", 4),
    (4, 103, 2, 120, "Premium", "1/3/2023", 0, 500, "Mitsubhisi", "Cancelled", 3),
    (5, 103, 3, 30, "Regular", "4/1/2023", 11, -20, "Sony", "Shipped", 1),
    (6, 104, 4, None, None, "junk", None, None, None, None, None),
    (7, None, 5, 50, "New", "5/1/2023", 2, 900, "Sony", "Pending", 2),
    (8, 105, None, 50, "New", "5/1/2023", 2, 900, "Sony", "Pending", 2),
]


def _raw(spark):
    rows = []
    for (rec, txn, cust, age, seg, date, qty, total, brand, status, rating) in FIXTURE:
        d = {f.name: None for f in RAW_SCHEMA.fields}
        d.update({"record_no": rec, "Transaction_ID": None if txn is None else float(txn),
                  "Customer_ID": None if cust is None else float(cust),
                  "Age": None if age is None else float(age), "Customer_Segment": seg,
                  "Date": date, "Total_Purchases": None if qty is None else float(qty),
                  "Total_Amount": None if total is None else float(total),
                  "Product_Brand": brand, "Order_Status": status,
                  "Ratings": None if rating is None else float(rating)})
        for f in RAW_SCHEMA.fields:
            if d[f.name] is None and f.name not in (
                    "Transaction_ID", "Customer_ID", "Age", "Customer_Segment", "Date",
                    "Total_Purchases", "Total_Amount", "Product_Brand", "Order_Status",
                    "Ratings") and not (rec == 6):
                d[f.name] = 1.0 if f.dataType.simpleString() == "double" else "x"
            if rec == 6 and d[f.name] is None and f.name not in (
                    "Age", "Customer_Segment", "Total_Purchases", "Total_Amount",
                    "Product_Brand", "Order_Status", "Ratings", "Date",
                    "Transaction_ID", "Customer_ID"):
                d[f.name] = 1.0 if f.dataType.simpleString() == "double" else "x"
        rows.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    clean = clean_transactions(_raw(spark)).cache()
    return clean, build_star_schema(clean)


def test_clean_rows_and_fills(star):
    clean, _ = star
    rows = {r["record_no"]: r for r in clean.collect()}
    assert sorted(rows) == [1, 3, 4, 5, 6]          # exact copy and keyless rows dropped
    r6 = rows[6]
    assert r6["Age"] == 35.0
    assert r6["Customer_Segment"] == "Premium"
    assert r6["Date_Key"] == dt.datetime(2023, 1, 2, 12, 0)
    assert r6["Total_Purchases"] == 2.5
    assert r6["Total_Amount"] == 300.0
    assert r6["Product_Brand"] == "Whirlpool"        # the spelling fix runs before the mode
    assert r6["Order_Status"] == "Delivered"
    assert r6["Ratings"] == 3
    assert rows[1]["Age"] == 18.0 and rows[4]["Age"] == 100.0
    assert rows[5]["Total_Amount"] == 0.0
    assert rows[4]["Product_Brand"] == "Mitsubishi"


def test_unit_prices_and_days(star):
    _, s = star
    f = s.fact.orderBy("transaction_id", "customer_id").collect()
    assert [r["unit_price"] for r in f] == [100.0, 1225.0, 500.0, 0.0, 120.0]
    assert f[4]["day_of_week"] == "Monday"


def test_customers(star):
    _, s = star
    c = {r["customer_id"]: r for r in s.customers.collect()}
    assert (c[1]["age"], c[1]["customer_segment"], c[1]["lifetime_revenue"],
            c[1]["value_segment"]) == (18.0, "New", 5000.0, "Platinum")
    assert (c[2]["age"], c[2]["lifetime_revenue"], c[2]["value_segment"]) == (100.0, 500.0, "Silver")
    assert (c[3]["lifetime_revenue"], c[3]["value_segment"]) == (0.0, "Bronze")
    assert (c[4]["age"], c[4]["customer_segment"], c[4]["lifetime_revenue"]) == (35.0, "Premium", 300.0)


def test_products(star):
    _, s = star
    p = {r["product_brand"]: r for r in s.products.collect()}
    assert (p["Whirlpool"]["product_id"], p["Whirlpool"]["total_revenue"],
            p["Whirlpool"]["revenue_rank_in_category"], p["Whirlpool"]["rating_tier"],
            p["Whirlpool"]["price_tier"]) == (1, 5300.0, 1, "Good", "Mid-Range")
    assert (p["Mitsubishi"]["product_id"], p["Mitsubishi"]["rating_tier"],
            p["Mitsubishi"]["price_tier"]) == (2, "Average", "Luxury")
    assert (p["Sony"]["product_id"], p["Sony"]["rating_tier"], p["Sony"]["price_tier"]) == (
        3, "Poor", "Budget")


def test_reports(star):
    _, s = star
    q1 = reports.executive_kpis(s.fact).first()
    assert (q1.total_revenue, q1.total_tx, q1.aov, q1.unique_cust) == (5800.0, 5, 1160.0, 4)
    assert q1.avg_rating == pytest.approx(3.2)
    q6 = reports.customer_kpis(s.customers).first()
    assert (q6.avg_ltv, q6.vip_cust, q6.premium_pct, q6.repeat_rate) == (1450.0, 1, 50.0, 25.0)
    q11 = reports.operations_kpis(s.fact).first()
    assert (q11.delivery_rate, q11.cancel_rate) == (60.0, 20.0)
    assert reports.avg_product_rating(s.products).first().p_rating == pytest.approx(8 / 3)


def test_empty_fact_gives_null_rates(star, spark):
    _, s = star
    empty = s.fact.limit(0)
    row = reports.operations_kpis(empty).first()
    assert row.delivery_rate is None and row.cancel_rate is None and row.same_day_rate is None
    kpi = reports.executive_kpis(empty).first()
    assert kpi.total_revenue is None and kpi.total_tx == 0 and kpi.aov is None


def test_only_rows_with_a_shared_hash_are_grouped(spark):
    columns = ["a", "b", "x"]
    rows = [(5, "u", None, 0.0), (3, "u", None, -0.0), (4, None, "u", 0.0), (9, None, None, None), (7, None, None, None),
            (1, "v", "w", 1.5), (2, "v", "w", 2.5)]
    df = spark.createDataFrame(rows, "n long, a string, b string, x double")
    shared = shared_hashes(df, columns)
    assert shared.count() == 2  # one of 3, 4 and 5, where nulls don't count, and one of 7 and 9
    found = dedup_rows(df, columns, "n", shared)
    assert sorted(r["n"] for r in found.collect()) == [1, 2, 3, 4, 7]
    assert sorted(map(str, found.collect())) == sorted(map(str, dedup_rows(df, columns, "n").collect()))
