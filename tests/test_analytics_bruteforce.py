"""Analyses checked against straightforward pandas computations on the same small tables."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from tillpoint.plans import analytics, jobs, quality


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return jobs.star_from_folder(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def fact_pd(star):
    return star.fact.toPandas()


@pytest.fixture(scope="module")
def cust_pd(star):
    return star.customers.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_repeat_intervals(star, fact_pd):
    got = {r["customer_id"]: r for r in analytics.customer_repeat_intervals(star.fact).collect()}
    want = {}
    for cid, g in fact_pd.groupby("customer_id"):
        ts = np.sort(g["transaction_date"].values)
        if len(ts) < 2:
            continue
        gaps = np.diff(ts).astype("timedelta64[s]").astype(float) / 86400.0
        want[cid] = (len(ts), (ts[-1] - ts[0]).astype("timedelta64[s]").astype(float) / 86400.0
                     / (len(ts) - 1), gaps.max())
    assert set(got) == set(want)
    for cid, (n, mean, mx) in want.items():
        r = got[cid]
        assert r["transactions"] == n and _close(r["mean_gap_days"], mean) \
            and _close(r["max_gap_days"], mx)


def test_rfm_scores(star, fact_pd, cust_pd):
    got = {r["customer_id"]: r["rfm"] for r in
           analytics.customer_rfm_scores(star.fact, star.customers).collect()}
    latest = fact_pd["transaction_date"].max()
    c = cust_pd.copy()
    c["recency"] = (latest - c["last_purchase_date"]).dt.total_seconds() / 86400.0
    n = len(c)

    def score(order):
        return {cid: 1 + (5 * k) // n for k, cid in enumerate(order)}
    r = score(c.sort_values(["recency", "customer_id"], ascending=[False, True]).customer_id)
    f = score(c.sort_values(["lifetime_transactions", "customer_id"]).customer_id)
    m = score(c.sort_values(["lifetime_revenue", "customer_id"]).customer_id)
    want = {cid: f"{r[cid]}{f[cid]}{m[cid]}" for cid in c.customer_id}
    assert got == want


def test_cohort_retention(star, fact_pd, cust_pd):
    got = {(r["cohort_month"], r["activity_month"]): (r["active_customers"], r["cohort_size"])
           for r in analytics.cohort_retention(star.fact, star.customers).collect()}
    c = cust_pd.assign(cohort=cust_pd["first_purchase_date"].dt.to_period("M"))
    f = fact_pd.assign(month=fact_pd["transaction_date"].dt.to_period("M")).merge(
        c[["customer_id", "cohort"]], on="customer_id")
    active = f.groupby(["cohort", "month"])["customer_id"].nunique()
    size = c.groupby("cohort")["customer_id"].nunique()
    want = {(k[0].to_timestamp().to_pydatetime(), k[1].to_timestamp().to_pydatetime()):
            (v, size[k[0]]) for k, v in active.items()}
    assert got == want


def test_segment_history(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    clean = jobs.clean_from_folder(spark, folder).toPandas()
    got = {(r["customer_id"], r["version"]): (r["customer_segment"], r["valid_from"],
                                             r["valid_to"], r["is_current"])
           for r in quality.customer_segment_history(jobs.clean_from_folder(spark, folder)).collect()}
    want = {}
    for cid, g in clean.sort_values(["Date_Key", "record_no"]).groupby("Customer_ID", sort=False):
        runs = []
        for seg, d in zip(g["Customer_Segment"], g["Date_Key"]):
            if not runs or runs[-1][0] != seg:
                runs.append((seg, d.to_pydatetime()))
        for i, (seg, d) in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            want[(cid, i + 1)] = (seg, d, nxt, nxt is None)
    assert got == want


def test_daily_moving_average(star, fact_pd):
    got = analytics.daily_revenue_moving_average(star.fact).toPandas().sort_values("day")
    daily = fact_pd.groupby(fact_pd["transaction_date"].dt.date)["total_amount"].sum()
    days = pd.date_range(min(daily.index), max(daily.index), freq="D").date
    rev = pd.Series([daily.get(d, 0.0) for d in days], index=days)
    avg = rev.rolling(7, min_periods=1).mean()
    assert list(got["day"]) == list(days)
    assert np.allclose(got["revenue"], rev.values) and np.allclose(got["avg_7d"], avg.values)


def test_segment_history_with_tiny_chunks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    clean = jobs.clean_from_folder(spark, folder)
    whole = {tuple(r) for r in quality.customer_segment_history(clean).collect()}
    chunked = {tuple(r) for r in quality.customer_segment_history(clean, chunk_rows=3).collect()}
    assert whole == chunked


def test_household_revenue(spark, data_dir, cust_pd):
    from tillpoint.plans import identity
    folder = f"{data_dir}/sf0.001"
    clusters = identity.customer_identity_clusters(jobs.read_retail_raw(spark, folder)).toPandas()
    got = {r["cluster_id"]: (r["customers"], r["lifetime_revenue"], r["lifetime_transactions"])
           for r in jobs.household_revenue_job(spark, folder).collect()}
    m = clusters.merge(cust_pd, on="customer_id")
    g = m.groupby("cluster_id").agg(n=("customer_id", "size"), rev=("lifetime_revenue", "sum"),
                                    tx=("lifetime_transactions", "sum"))
    want = {cid: (int(r.n), r.rev, int(r.tx)) for cid, r in g.iterrows() if r.n >= 2}
    assert set(got) == set(want)
    for cid, (n, rev, tx) in want.items():
        assert got[cid][0] == n and got[cid][2] == tx and _close(got[cid][1], rev)


def test_segment_history_of_one_busy_customer(spark):
    """Many rows a day in several chunks, unknown segments among them, against a plain walk."""
    rng = random.Random(4)
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 5)]
    rows = [(1, rng.choice(days), n, rng.choice(["New", "New", "Regular", None])) for n in range(200)]
    rows += [(2, days[0], 900, None), (3, days[1], 901, "New")]
    clean = spark.createDataFrame(
        rows, "Customer_ID long, Date_Key timestamp_ntz, record_no long, Customer_Segment string")
    want = []
    for customer in (1, 2, 3):
        runs = []
        for _, day, _, segment in sorted((r for r in rows if r[0] == customer), key=lambda r: r[1:3]):
            if not runs or runs[-1][0] != segment:
                runs.append((segment, day))
        ends = [day for _, day in runs[1:]] + [None]
        want += [(customer, n, segment, day, end, end is None)
                 for n, ((segment, day), end) in enumerate(zip(runs, ends), 1)]
    found = quality.customer_segment_history(clean, chunk_rows=16).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == want
