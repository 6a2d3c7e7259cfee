"""Orders over time and customers for campaigns, against plain versions."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillpoint.functions import expressions
from tillpoint.functions.sql_rules import register_rules
from tillpoint.plans import audiences, jobs, orders
from tillpoint.schema import DATA_COLUMNS
from tillpoint.sources.tables import read_retail_feed


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def feed(spark, folder):
    """Events without redeliveries, by transaction and in order."""
    seen, by_transaction = set(), defaultdict(list)
    for r in sorted(read_retail_feed(spark, folder).collect(), key=lambda r: r["feed_seq"]):
        if (key := tuple(r[c] for c in DATA_COLUMNS)) not in seen and r["Transaction_ID"] is not None:
            seen.add(key)
            by_transaction[int(r["Transaction_ID"])].append(r)
    return {t: sorted(rows, key=lambda r: (r["arrived_at"], r["feed_seq"])) for t, rows in by_transaction.items()}


def test_combinable_orders(spark, folder, feed):
    waits = []
    for t, rows in feed.items():
        first = rows[0]
        until = next((r["arrived_at"] for r in rows if r["Order_Status"] in orders.SENT), datetime.max)
        waits.append((t, [first[c] for c in ("Customer_ID", "Address", "City", "Zipcode")], first["arrived_at"], until))
    want = set()
    for a in waits:
        for b in waits:
            if a[0] < b[0] and None not in a[1] and a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3]):
                end = min(a[3], b[3])
                want.add((a[0], b[0], int(a[1][0]), max(a[2], b[2]), None if end == datetime.max else end))
    assert set(map(tuple, jobs.combinable_orders_job(spark, folder).collect())) == want


def test_order_backlog(spark, folder, feed):
    events = [r["arrived_at"] for r in read_retail_feed(spark, folder).collect()]
    midnight = datetime.combine(min(events).date(), datetime.min.time()) + timedelta(1)
    want = {}
    while midnight <= max(events) + timedelta(1):
        waiting = defaultdict(list)
        for rows in feed.values():
            status, since = rows[0]["Order_Status"], rows[0]["arrived_at"]
            for r in rows:
                if r["arrived_at"] < midnight and r["Order_Status"] != status:
                    status, since = r["Order_Status"], r["arrived_at"]
            if since < midnight and status not in orders.FINISHED:
                waiting[status].append((midnight - since).total_seconds() / 3600)
        want |= {((midnight - timedelta(1)).date(), s): (len(h), sum(h) / len(h), max(h)) for s, h in waiting.items()}
        midnight += timedelta(1)
    found = {(r["day"], r["order_status"]): (r["orders"], r["mean_hours"], r["max_hours"]) for r in jobs.order_backlog_by_day_job(spark, folder).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_segment_at_purchase(spark, folder):
    history = defaultdict(list)
    for r in jobs.customer_segment_history_job(spark, folder).collect():
        history[r["customer_id"]].append(r)
    rows = jobs.feed_segment_at_purchase_job(spark, folder).collect()
    assert len(rows) > 100
    for r in rows:
        held = [h for h in history[r["customer_id"]] if h["valid_from"].date() <= r["day"]]
        best = max(held, key=lambda h: h["version"], default=None)
        assert (r["customer_segment"], r["segment_since"]) == ((best["customer_segment"], best["valid_from"]) if best else (None, None))


def test_rules_in_sql_equal_the_columns(spark):
    register_rules(spark)
    values = [None, -1.0, 0.0, 1.0, 2.0, 2.5, 3.0, 4.0, 10.0, 11.0, 18.0, 24.0, 25.0, 34.0, 49.0, 64.0, 65.0, 100.0, 499.0, 500.0, 2000.0, 5000.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    for name in ("nps_category", "order_size_bucket", "value_segment"):
        assert rows.where(~F.expr(f"{name}(x)").eqNullSafe(getattr(expressions, name)("x"))).count() == 0, name
    ages = rows.where("x is null or x between 0 and 100")
    assert ages.where(~F.expr("age_group(x)").eqNullSafe(expressions.age_group("x"))).count() == 0


def test_business_classes(spark, folder):
    found = jobs.feed_business_classes_job(spark, folder)
    latest = {r["Transaction_ID"]: r for r in jobs.feed_transactions_upsert_job(spark, folder).collect()}
    spent = Counter()
    for r in latest.values():
        if r["Customer_ID"] is not None:
            spent[int(r["Customer_ID"])] += max(r["Total_Amount"] or 0.0, 0.0)
    rows = found.collect()
    assert len(rows) == len(latest)
    for r in rows:
        sent = latest[r["transaction_id"]]
        total = spent[int(sent["Customer_ID"])] if sent["Customer_ID"] is not None else 0
        assert r["value_segment"] == ("Platinum" if total >= 5000 else "Gold" if total >= 2000 else "Silver" if total >= 500 else "Bronze")
        assert (r["age_group"] is None) == (sent["Age"] is None)


def test_sample_favours_weight_and_can_be_repeated(spark):
    rows = spark.range(20_000).select("id", F.lit("a").alias("g"), F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("w"))
    rows = rows.union(spark.createDataFrame([(-1, "b", 0.0), (-2, "b", None), (-3, "b", 2.0)], "id long, g string, w double"))
    found = [tuple(r) for r in audiences.weighted_sample(rows, "id", "g", "w", 2_000).orderBy("g", "draw").collect()]
    assert [r[:2] for r in found if r[1] == "b"] == [(-3, "b")]
    heavy = sum(r[2] == 3.0 for r in found) / 2_000
    assert 0.70 < heavy < 0.78  # 0.75 at first, a little less as heavy rows run out
    assert found[:50] == [tuple(r) for r in audiences.weighted_sample(rows.repartition(7), "id", "g", "w", 50).where("g = 'a'").orderBy("draw").collect()]
    mark = lambda i: math.log((int(hashlib.md5(str(i).encode()).hexdigest()[:13], 16) + 0.5) / 2 ** 52) / (3.0 if i % 2 == 0 else 1.0)
    assert [r[0] for r in found[:50]] == sorted(range(20_000), key=mark, reverse=True)[:50]
