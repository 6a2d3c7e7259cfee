"""Joins on time against all pairs of made-up rows."""

import random
from datetime import datetime, timedelta

from tillpoint.operators.temporal import as_of_join, overlapping_pairs

BASE = datetime(2025, 1, 1)


def test_as_of_join(spark):
    rng = random.Random(3)
    hour = lambda: BASE + timedelta(hours=rng.randint(0, 200))
    history = [(rng.choice([1, 1, 1, 2, None]), hour(), v, rng.choice(["a", "b", None])) for v in range(150)] + [(1, None, 999, "z")]
    events = [(i, rng.choice([1, 1, 1, 2, 3, None]), hour()) for i in range(200)] + [(200, 1, None), (201, 1, BASE - timedelta(1))]
    want = []
    for i, key, at in events:
        known = [h for h in history if at and key is not None and h[0] == key and h[1] and h[1] <= at]
        best = max(known, key=lambda h: (h[1], h[2]), default=(None,) * 4)
        want.append((i, key, at, best[3], best[1]))
    found = as_of_join(spark.createDataFrame(events, "id int, k int, at timestamp_ntz"),
                       spark.createDataFrame(history, "k int, since timestamp_ntz, version int, segment string"),
                       "k", "at", "since", ["segment", "since"], version="version")
    assert found.columns == ["id", "k", "at", "segment", "since"]
    assert sorted(map(tuple, found.collect())) == want


def test_overlapping_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        begin = BASE + timedelta(hours=rng.randint(0, 300))
        rows.append((i, rng.choice([1, 1, 2, None]), rng.choice(["x", "y"]), begin,
                     rng.choice([None, begin, begin + timedelta(hours=rng.randint(1, 90)), begin + timedelta(hours=24)])))
    far = datetime.max
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] is not None and a[1:3] == b[1:3]:
                begin, end = max(a[3], b[3]), min(a[4] or far, b[4] or far)
                if begin < end:
                    want.add((*a[1:3], a[0], b[0], begin, None if end == far else end))
    found = overlapping_pairs(spark.createDataFrame(rows, "id int, k int, place string, b timestamp_ntz, e timestamp_ntz"),
                              ["k", "place"], "id", "b", "e").collect()
    assert len(found) == len(want)
    assert {(r["k"], r["place"], *sorted((r["first"], r["second"])), r["begin"], r["end"]) for r in found} == want
