"""Product suggestions and anonymous profiles against plain versions, on small rows and sample tables."""

import random
from collections import Counter, defaultdict

import pytest

from tillpoint.plans import jobs
from tillpoint.plans.analytics import product_recommendations
from tillpoint.plans.audiences import PROFILE, anonymous_release


def test_suggestions(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(30), min(rng.randrange(25), rng.randrange(25))) for _ in range(160)]
    rows += [(100, p) for p in range(18)] * 2 + [(101, 77), (None, 3)]
    owned, buyers = defaultdict(set), defaultdict(set)
    for customer, product in rows:
        if customer is not None:
            owned[customer].add(product)
            buyers[product].add(customer)
    want = []
    for customer, has in owned.items():
        best = []
        for product in set(buyers) - has:
            score, because = min((-len(buyers[product] & buyers[p]) / len(buyers[product] | buyers[p]), p) for p in has)
            if score < 0:
                best.append((score, product, because))
        want += [(customer, i + 1, product, because, -score) for i, (score, product, because) in enumerate(sorted(best)[:5])]
    got = product_recommendations(spark.createDataFrame([r for r in rows if r[0] is not None], "customer_id long, product_id long"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert got.limit(0).count() == product_recommendations(got.limit(0)).count() == 0


def plain_release(people, smallest):
    """people: (profile, rest)."""
    out = []
    for removed in (None, 2, 1, 0):
        people = [(tuple(None if i == removed else x for i, x in enumerate(p)), rest) for p, rest in people]
        sizes = Counter(p for p, _ in people)
        out += [(*p, *rest) for p, rest in people if sizes[p] >= smallest]
        people = [(p, rest) for p, rest in people if sizes[p] < smallest]
    return out


@pytest.mark.parametrize("smallest", [3, 10])
def test_release(spark, smallest):
    rng = random.Random(4)
    people = [((rng.choice(["UK", "USA", None]), rng.choice("ab"), rng.choice(["x", "y", "z", None]),
                rng.choice(["<25", "65+", None]), rng.choice(["Male", "Male", "Male", "Female"])), ("New", "Gold", i)) for i in range(150)]
    people.append((("Chile", "c", "q", "35-49", "Other"), ("New", "Gold", 999)))
    customers = spark.createDataFrame([(i, *p[3:], *rest) for i, (p, rest) in enumerate(people)],
                                      "customer_id long, age_group string, customer_gender string, customer_segment string, "
                                      "value_segment string, lifetime_transactions long")
    clean = [(i, 2 * i, *p[:3]) for i, (p, _) in enumerate(people)] + [(i, 1000 + i, "later", None, "later") for i in range(90)]
    clean = spark.createDataFrame(clean, "Customer_ID long, record_no long, Country string, State string, City string")
    got = [tuple(r) for r in anonymous_release(customers, clean, smallest).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_release(people, smallest)))


def test_on_sample_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    released = jobs.anonymous_customer_release_job(spark, folder)
    assert released.groupBy(PROFILE).count().where("count < 10").count() == 0 < released.count()
    found = jobs.product_recommendations_job(spark, folder)
    assert found.dtypes == [("customer_id", "bigint"), ("rank", "int"), ("product_id", "bigint"), ("because_of", "bigint"), ("score", "double")]
    bought = jobs.fact_transactions_job(spark, folder).select("customer_id", "product_id")
    assert found.join(bought, ["customer_id", "product_id"]).count() == 0 < found.count()
