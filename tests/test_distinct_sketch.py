"""Estimated sizes and overlaps of made-up and real audiences against exact counts."""

from itertools import combinations

from pyspark.sql import functions as F

from tillpoint.operators.distinct_sketch import estimate, estimate_common, merge, summarize
from tillpoint.plans import jobs


def test_large_sets_within_the_stated_error(spark):
    a = spark.range(60_000).select(F.lit("a").alias("g"), "id")
    b = spark.range(40_000, 140_000).select(F.lit("b").alias("g"), "id")
    rows = {r["g"]: r["summary"] for r in summarize(a.union(b).union(a), ["g"], "id").collect()}
    both = spark.createDataFrame([(rows["a"], rows["b"])], "a array<long>, b array<long>")
    union = merge(F.col("a"), F.col("b"))
    found = both.select(estimate(F.col("a")), estimate(F.col("b")), estimate(union), estimate_common(F.col("a"), F.col("b"), union)).first()
    assert all(abs(x - exact) <= 0.05 * of for x, exact, of in zip(found, (60_000, 100_000, 140_000, 20_000), (60_000, 100_000, 140_000, 140_000)))


def test_small_audiences_are_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    star = jobs.star_from_folder(spark, folder)
    category = {r["product_id"]: r["product_category"] for r in star.products.collect()}
    sets = {}
    for r in star.fact.select("product_id", "customer_id", "transaction_date").collect():
        sets.setdefault((r["transaction_date"].replace(day=1), category[r["product_id"]]), set()).add(r["customer_id"])
    want = {(*a, *b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)}
    for _ in range(2):  # worked out, then read from what was written
        assert {tuple(r[:4]): tuple(r[4:]) for r in jobs.audience_overlap_job(spark, folder).collect()} == want
