from pyspark.sql import functions as F

from tillpoint.plans.analytics import income_spend_correlation, shipping_status_association


def test_segment_without_known_income_stays(spark):
    rows = [("New", None, 5.0), ("Regular", "Low", 1.0), ("Regular", "High", 3.0), ("Regular", "High", None)]
    c = spark.createDataFrame(rows, "customer_segment string, customer_income_level string, lifetime_revenue double")
    got = {r["customer_segment"]: (r["n"], r["correlation"]) for r in income_spend_correlation(c).collect()}
    assert got["New"] == (0, None) and got["Regular"][0] == 2 and got[None][0] == 2
    assert abs(got["Regular"][1] - 1) < 1e-9


def test_association_by_hand(spark):
    # 2 x 2 table 10, 20 / 30, 40: chi-square = 100 (10*40 - 20*30)^2 / (30 * 70 * 40 * 60)
    cells = [(1, "A", "x", 10), (2, "A", "y", 20), (3, "B", "x", 30), (4, "B", "y", 40)]
    l = spark.createDataFrame([c[:3] for c in cells], "logistics_id int, shipping_method string, order_status string")
    f = spark.createDataFrame([(c[0], c[3]) for c in cells], "logistics_id int, n int")
    f = f.select("logistics_id", F.explode(F.sequence(F.lit(1), "n")))
    r = shipping_status_association(f, l).first()
    assert r["n"] == 100 and r["dof"] == 1
    assert abs(r["chi_square"] - 100 * (10 * 40 - 20 * 30) ** 2 / (30 * 70 * 40 * 60)) < 1e-9
