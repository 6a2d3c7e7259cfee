"""Version comparison against a plain multiset version, and the load from all sources."""

import random
from collections import Counter

from tillpoint.operators.versions import compare_versions
from tillpoint.plans import jobs
from tillpoint.schema import PUBLISH_ORDER


def plain(old, new):
    old, new = Counter(old), Counter(new)
    same = old & new
    old, new = (Counter(r[0] for r in (side - same).elements()) for side in (old, new))
    changed = sum((old & new).values())
    return sum(same.values()), changed, sum(old.values()) - changed, sum(new.values()) - changed


def test_copies_pair_off(spark):
    rng = random.Random(5)
    make = lambda n: [(rng.choice([None, *range(30)]), rng.choice(["a", "b", None]), rng.choice([1.0, None])) for _ in range(n)]
    old, more = make(200), make(60)
    new = rng.sample(old, 150) + more
    tables = [spark.createDataFrame(rows, "id int, t string, x double") for rows in (old, new)]
    found = compare_versions(*tables, "id")
    assert (found.unchanged, found.changed, found.removed, found.added) == plain(old, new)
    differing = Counter(r["version"] for r in found.differing.collect())
    assert differing == {"old": found.changed + found.removed, "new": found.changed + found.added}
    back = compare_versions(*reversed(tables), "id")
    assert (back.unchanged, back.changed, back.removed, back.added) == (found.unchanged, found.changed, found.added, found.removed)
    again = compare_versions(tables[0], tables[0], "id")
    assert (again.unchanged, again.changed, again.removed, again.added) == (200, 0, 0, 0) and again.differing.count() == 0


def test_close_doubles_are_equal(spark):
    old = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, 4.0)], "id int, x double")
    new = spark.createDataFrame([(1, 1.0 + 1e-12), (2, 2.1), (3, None), (5, 5.0)], "id int, x double")
    found = compare_versions(old, new, "id", 1e-9)
    assert (found.unchanged, found.changed, found.removed, found.added) == (2, 1, 1, 1)


def test_every_record_of_all_sources_is_accounted_for(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    account = jobs.all_sources_load_job(spark, folder).collect()
    assert [r["source"] for r in account] == ["export", "files", "feed"]
    for r in account:
        assert r["received"] == sum(r[c] for c in ("quarantined", "superseded", "repeated", "keyless", "loaded")) and r["loaded"] > 0
    diff = {r["table_name"]: r for r in jobs.warehouse_reload_diff_job(spark, folder).collect()}
    assert list(diff) == PUBLISH_ORDER
    fact, old = diff["fact_transactions"], jobs.fact_transactions_job(spark, folder).count()
    assert fact["unchanged"] + fact["changed"] + fact["removed"] == old
    assert fact["unchanged"] + fact["changed"] + fact["added"] == sum(r["loaded"] for r in account)
