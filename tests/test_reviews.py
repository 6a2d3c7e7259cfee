"""Review jobs against results worked out by hand or in plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import mean

import pytest

from tillpoint.plans.analytics import products_bought_together
from tillpoint.plans.profiling import export_drift
from tillpoint.plans.quality import amount_total_mismatch, month_label_disagreement
from tillpoint.schema import RAW_SCHEMA


def _rows(spark, schema, rows):
    rows = [{"record_no": i} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_totals_far_above_price(spark):
    cases = [(2.0, 3.0, 61.0), (2.0, 3.0, 60.0), (2.0, 0.0, 99.0), (None, 1.0, 99.0), (-1.0, -1.0, 99.0), (1.0, 1.0, None)]
    raw = _rows(spark, RAW_SCHEMA, [{"record_no": i, "Amount": a, "Total_Purchases": q, "Total_Amount": t, "products": "", "Product_Type": ""}
                                    for i, (a, q, t) in enumerate(cases)])
    assert [tuple(r) for r in amount_total_mismatch(raw).collect()] == [(0, None, 6.0, 61.0, 61.0 / 6)]


def test_month_labels(spark):
    cases = [("March", "3/1/2024"), (" mARCH ", "03/09/2024"), (" mARCH ", "4/1/2024"), ("March", "4/2/2024"),
             ("Mar ", "3/1/2024"), (None, "3/1/2024"), ("May", "2/30/2024"), ("May", None)]
    raw = _rows(spark, RAW_SCHEMA, [{"record_no": i, "Month": m, "Date": d} for i, (m, d) in enumerate(cases)])
    assert sorted(map(tuple, month_label_disagreement(raw).collect())) == [("Mar ", "March", 1), ("March", "April", 2)]


def test_pairs_of_products(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(9), rng.randrange(6)) for _ in range(40)] + [(100, p) for p in range(6) for _ in range(50)]
    buyers = defaultdict(set)
    for customer, product in rows:
        buyers[product].add(customer)
    n = len({c for c, _ in rows})
    want = {(a, b): (len(buyers[a]), len(buyers[b]), k, k * n / len(buyers[a]) / len(buyers[b]))
            for a, b in combinations(sorted(buyers), 2) if (k := len(buyers[a] & buyers[b]))}
    got = products_bought_together(spark.createDataFrame(rows, "customer_id long, product_id long")).collect()
    assert {(r[0], r[1]): pytest.approx(tuple(r)[2:]) for r in got} == want


def test_drift_of_new_records(spark):
    old = _rows(spark, RAW_SCHEMA, [{"City": "Rome", "Age": 20.0}, {"City": None, "Age": 30.0}])
    new = _rows(spark, RAW_SCHEMA, [{"City": "rome", "Age": 25.0, "Email": "a"}, {"City": "Rome", "Age": 31.0},
                                    {"City": "rome", "Age": None}, {"City": None, "Age": 20.0, "Year": 1.0}])
    old, new = old.drop("record_no"), new.drop("record_no")
    got = {r["column"]: tuple(r)[1:] for r in export_drift(spark, old, new).collect()}
    assert len(got) == 30
    assert got["City"] == (50.0, 25.0, 2, 50.0) and got["Age"] == (0.0, 25.0, 1, 25.0)
    assert got["Email"] == (100.0, 75.0, 1, 25.0) and got["Year"] == (100.0, 75.0, 1, 25.0)
    none = {r["column"]: tuple(r)[1:] for r in export_drift(spark, old, new.limit(0)).collect()}
    assert len(none) == 30 and none["City"] == (50.0, None, 0, None)
