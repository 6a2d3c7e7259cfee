import random

from tillpoint.operators.ranking import quantile_score


def test_quantile_score_matches_ordinal_rank(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.choice([1, 1, 1, 2, 3, 5, 8, 8, 13]))) for i in range(1, 238)]
    df = spark.createDataFrame(rows, "id long, m double")
    for desc in (False, True):
        got = {r["id"]: r["s"] for r in
               df.select("id", quantile_score(df, "m", "id", 5, descending=desc).alias("s"))
                 .collect()}
        order = sorted(rows, key=lambda r: ((-r[1] if desc else r[1]), r[0]))
        n = len(order)
        want = {r[0]: 1 + (5 * k) // n for k, r in enumerate(order)}
        assert got == want


def test_scores_of_fewer_rows_than_scores(spark):
    for n in range(1, 7):
        df = spark.createDataFrame([(i, float(i)) for i in range(n)], "id long, m double")
        got = df.select("id", quantile_score(df, "m", "id", 5).alias("s")).orderBy("id").collect()
        assert [r["s"] for r in got] == [1 + 5 * k // n for k in range(n)]
