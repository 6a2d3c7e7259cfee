import random

from pyspark.sql import functions as F

from tillpoint.operators.keys import dense_keys_by_first_seen, number_by_position


def test_numbering_across_many_blocks(spark):
    rnd = random.Random(2)
    positions = rnd.sample(range(0, 5000), 400)
    df = spark.createDataFrame([(p,) for p in positions], "pos long")
    got = {r["pos"]: r["k"] for r in number_by_position(df, "pos", "k", block_width=7).collect()}
    assert got == {p: i + 1 for i, p in enumerate(sorted(positions))}


def test_first_seen_keys_with_nulls_and_repeats(spark):
    rows = [(5, "b", None), (1, "a", "x"), (3, "b", None), (2, "a", "x"), (9, "c", "y"),
            (4, None, None), (8, None, None)]
    df = spark.createDataFrame(rows, "rec long, k1 string, k2 string")
    dim = dense_keys_by_first_seen(df, ["k1", "k2"], "rec", "id",
                                   measures=[F.count(F.lit(1)).alias("n")], block_width=2)
    got = {(r["k1"], r["k2"]): (r["id"], r["n"]) for r in dim.collect()}
    assert got == {("a", "x"): (1, 2), ("b", None): (2, 2), (None, None): (3, 2), ("c", "y"): (4, 1)}
