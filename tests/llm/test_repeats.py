"""Removal of repeated passages against a brute-force version on made-up texts."""
import hashlib
import random

import numpy as np
import pytest

from tillpoint.llm import repeats
from tillpoint.llm.jobs import repeat_counts
from tillpoint.llm.repeats import remove_repeats


def brute(docs):
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                first[data[i:i + 50]] = min(doc, first.get(data[i:i + 50], doc))
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc is not None and first[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\x01" * 50
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [16_000_000, 4_000])
def test_against_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    make = lambda n: "".join(rng.choices("abcd é\nA", k=n))
    shared = [make(n) for n in (49, 50, 51, 90, 400)]
    texts = [make(rng.randint(0, 60)) + "".join(rng.choice(shared) + make(rng.randint(0, 30)) for _ in range(rng.randint(0, 4)))
             for _ in range(60)]
    texts += [texts[5]] * 6 + [None, "", "x" * 49, "x" * 50, "x" * 130, "y" * 200, "x" * 60, shared[4].lower()]
    rng.shuffle(texts)
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, shared[4])]
    found = repeat_counts(remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))).collect()
    assert sorted(map(tuple, found), key=str) == brute(docs)


def test_common_line_in_different_surroundings_is_spread(spark, monkeypatch):
    """Made-up texts around one line: no task sorts most of the strings."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(repeats, "NAME_STRINGS", 200)
    monkeypatch.setattr(repeats, "SHARD_STRINGS", 1_000)
    sort = repeats._later_copies

    def bounded(shard):
        held = sum(len(t) - 49 for t in shard["text"].to_pylist() if t)
        assert held <= 1_000, held
        return sort(shard)

    monkeypatch.setattr(repeats, "_later_copies", bounded)
    rng = random.Random(4)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line = make(49)
    docs = [(i, make(40) + line + make(40)) for i in range(300)] + [(400 + i, make(30) + line * 4) for i in range(5)]
    found = repeat_counts(remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))).collect()
    assert sorted(map(tuple, found), key=str) == brute(docs)


def test_cleaned_text_and_removed_ranges(spark):
    """Made-up texts; the second repeats 60 bytes, the third also half of a two-byte character."""
    passage = "".join(chr(97 + i * i % 23) for i in range(60))
    docs = [(1, passage + "é"), (2, "new " + passage + " end"), (3, passage + "è"), (None, passage)]
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {r["doc_id"]: ([tuple(s) for s in r["removed"]], bytes(r["kept"]), r["text"]) for r in rows}
    assert found == {1: ([], (passage + "é").encode(), passage + "é"), 2: ([(4, 64)], b"new  end", "new  end"),
                     3: ([(0, 61)], b"\xa8", "\ufffd"), None: ([], passage.encode(), passage)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_factors_against_all_pairs():
    """Sorted made-up strings with few letters, so that many begin alike."""
    rng = random.Random(7)
    strings = sorted("".join(rng.choices("ab", k=50)) if rng.random() < 0.6 else "ab" * 25 for _ in range(200))
    ids = [rng.randrange(40) for _ in strings]
    alike = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 50)
    keys = [np.array([int.from_bytes(s[k:k + 8].encode()) for s in strings], np.uint64) for k in repeats._PLACES]
    common = repeats._common(keys)
    assert common.tolist() == [0, *map(alike, strings, strings[1:])]
    want = [max((alike(s, t) for t, j in zip(strings, ids) if j < i), default=0) for s, i in zip(strings, ids)]
    assert repeats.previous_factors(np.array(ids), common).tolist() == want
