import random

from tillpoint.operators.graph import connected_components
from tillpoint.operators.similarity import similar_pairs


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 300))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(400, 440)]        # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    all_nodes = set(nodes) | {x for e in edges for x in e}
    want = {n: find(n) for n in all_nodes}
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"),
                               spark.createDataFrame([(n,) for n in nodes], "node long"))
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_similarity_join_is_exact(spark):
    words = ["whirlpool", "whirepool", "whirlpol", "whrlpool", "mitsubishi", "mitsubhisi",
             "sony", "soni", "sonyy", "lumora", "lumor", "ab", "a", "", "xyz", "zyx"]
    got = {(r["a"], r["b"]) for r in similar_pairs(
        spark.createDataFrame([(w,) for w in words], "w string"), "w", 2).collect()}
    want = {(a, b) for a in words for b in words if a < b and _levenshtein(a, b) <= 2}
    assert got == want
