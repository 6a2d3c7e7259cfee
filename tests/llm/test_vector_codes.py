"""Vector codes against a plain version on made-up vectors."""
import hashlib
import math
import random

import numpy as np
import pytest

from tillpoint.llm.jobs import vector_code_table
from tillpoint.llm.vector_codes import far_points, nearest_entries, quantize

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def brute(rows, parts=8, entries=16, rounds=6):
    kept = [(v, [math.floor(4096 * x) for x in e], label) for v, e, label in rows
            if e is not None and all(x is not None and math.isfinite(x) for x in e)]
    width = len(kept[0][1]) // parts
    cut = {v: [tuple(e[p * width:(p + 1) * width]) for p in range(parts)] for v, e, _ in kept}
    books = [[cut[v][p] for v in sorted(cut)[:entries]] for p in range(parts)]
    near = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            groups = [[] for _ in books[p]]
            for own in cut.values():
                groups[near(p, own[p])[1]].append(own[p])
            new.append([tuple(sum(c) // len(g) for c in zip(*g)) if g else e for g, e in zip(groups, books[p])])
        books = new
    found = {v: [near(p, x) for p, x in enumerate(own)] for v, own in cut.items()}
    total = {}
    for v, _, label in kept:
        total[label] = total.get(label, 0) + sum(d for d, _ in found[v])
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((v, "".join(f"{k:02x}" for _, k in found[v]), sum(d for d, _ in found[v]), total[label], digest) for v, _, label in kept)


@pytest.mark.parametrize("count", [300, 5])
def test_against_a_plain_version(spark, count):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.1) for _ in range(16)] for _ in range(20)]
    grid = lambda x: round(x * 64) / 64  # on a coarse grid, so that distances tie
    rows = [(i, [float(np.float32(grid(x + rng.gauss(0, 0.02)))) for x in rng.choice(centres)], rng.choice([1, 1, 2, None]))
            for i in rng.sample(range(10_000), count)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 2), (-4, [math.inf] + [0.0] * 15, None), (-5, [], 1), (-6, [0.5], 1)]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], SCHEMA)
    assert sorted(map(tuple, vector_code_table(table).collect())) == brute(rows)


def test_pivots_spare_distances_and_keep_ties():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-40, 40, (2_000, 3)), rng.integers(-40, 40, (16, 3))
    entries[9] = entries[4]
    pivots = far_points(entries[None], 4)[0]
    length = lambda a: np.sqrt((a ** 2).sum(axis=-1)).astype(np.float32)
    found, least, tried = nearest_entries(parts, length(parts[:, None] - pivots), entries, length(pivots[:, None] - entries))
    exact = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (found == exact.argmin(axis=1)).all() and (least == exact.min(axis=1)).all()
    assert tried < exact.size / 2


def test_nothing_to_code(spark):
    coded, books = quantize(spark.createDataFrame([(1, None, 1, "a")], SCHEMA))
    assert coded.collect() == [] and books.entries.size == 0
    assert vector_code_table(spark.createDataFrame([], SCHEMA)).collect() == []
