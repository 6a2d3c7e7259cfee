"""Models checked on held-out rows."""

from pyspark.sql import functions as F

from tillpoint.plans import jobs


def test_rating_prediction_beats_majority(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = jobs.read_retail_raw(spark, folder).where(F.col("Ratings").isNotNull())
    labels = raw.select("record_no", F.col("Ratings").cast("long").alias("label"))
    test = labels.where(F.col("record_no") % 5 == 0)
    train = labels.where(F.col("record_no") % 5 != 0)
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    base = test.where(F.col("label") == majority).count() / test.count()
    pred = jobs.rating_prediction_job(spark, folder)
    scored = test.join(pred, "record_no")
    assert scored.count() == test.count()
    accuracy = scored.where(F.col("label") == F.col("predicted_rating")).count() / test.count()
    assert accuracy >= base + 0.15, (accuracy, base)
    assert pred.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0


def test_segments_cover_every_customer(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    seg = jobs.customer_kmeans_segments_job(spark, folder)
    customers = jobs.star_from_folder(spark, folder).customers
    assert seg.count() == customers.count() == seg.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_loyalty_probabilities(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = jobs.loyalty_prediction_job(spark, folder)
    bad = out.where((F.col("buy_again_probability") < 0) | (F.col("buy_again_probability") > 1))
    assert bad.count() == 0
    assert out.count() == jobs.star_from_folder(spark, folder).customers.count()
