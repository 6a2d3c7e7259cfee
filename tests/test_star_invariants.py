import pytest
from pyspark.sql import functions as F

from tillpoint.plans import jobs, quality


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_star_invariants(spark, folder):
    s = jobs.star_from_folder(spark, folder)
    clean = jobs.clean_from_folder(spark, folder)
    checks = quality.consistency_checks(spark, clean, s.tables())
    assert all(r["passed"] for r in checks.collect())
    for dim, key in ((s.products, "product_id"), (s.geography, "location_id"),
                     (s.logistics, "logistics_id")):
        ids = sorted(r[0] for r in dim.select(key).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_first_seen_order(spark, folder):
    clean = jobs.clean_from_folder(spark, folder)
    geo = jobs.star_from_folder(spark, folder).geography
    first = (clean.groupBy("City", "State", "Country", "Zipcode")
                  .agg(F.min("record_no").alias("first")))
    joined = geo.join(first, ["City", "State", "Country", "Zipcode"]).orderBy("first")
    assert [r["location_id"] for r in joined.collect()] == list(range(1, geo.count() + 1))


def test_segment_history_versions(spark, folder):
    h = jobs.customer_segment_history_job(spark, folder)
    c = jobs.star_from_folder(spark, folder).customers
    assert h.where("is_current").count() == c.count()
    bad = h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from")))
    assert bad.count() == 0


def test_sql_over_registered_views(spark, folder):
    from tillpoint.plans import reports
    from tillpoint.plans.load import ensure_warehouse
    from tillpoint.sources.warehouse import register_views
    names = register_views(spark, ensure_warehouse(spark, folder), prefix="wh_")
    assert sorted(names) == sorted("wh_" + n for n in (
        "dim_customers", "dim_products", "dim_geography", "dim_logistics", "fact_transactions"))
    by_sql = spark.sql("SELECT sum(total_amount) AS r, count(*) AS n FROM wh_fact_transactions").first()
    kpi = reports.executive_kpis(jobs.star_from_folder(spark, folder).fact).first()
    assert by_sql["n"] == kpi["total_tx"]
    assert abs(by_sql["r"] - kpi["total_revenue"]) <= 1e-6 * abs(kpi["total_revenue"])


def test_failing_check_keeps_previous_version(spark, folder, scratch, monkeypatch):
    import os
    import tempfile

    from tillpoint.plans import load
    from tillpoint.plans.quality import CHECK_SCHEMA, ConsistencyError
    from tillpoint.sources import warehouse
    from tillpoint.sources.tables import read_retail_raw

    target = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    first, _ = load.load_warehouse(spark, read_retail_raw(spark, folder), target)
    assert warehouse.current_version(spark, target) == first

    def failing(spark_, clean, tables):
        return spark_.createDataFrame([("fact_rows", 1.0, 2.0, False)], CHECK_SCHEMA)
    monkeypatch.setattr(load, "consistency_checks", failing)
    with pytest.raises(ConsistencyError):
        load.load_warehouse(spark, read_retail_raw(spark, folder), target)
    assert warehouse.current_version(spark, target) == first
    assert os.path.isdir(first)
