"""License signatures against a plain version on made-up texts."""
import random
import re

from tillpoint.llm.jobs import license_labels
from tillpoint.llm.license_rules import STRENGTHS, rules
from tillpoint.llm.licenses import PHRASES, find_licenses


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
               if words[i:i + len(phrase.split())] == phrase.split()]
    found = []
    for i in range(len(words)):
        for rank, _, label, expression in rules():
            if hit := re.match(expression, " ".join(words[i:i + 24])):
                found.append((i, i + len(hit[0].split()), rank, label))
                break
    kept = [f for f in found if not any(o != f and o[0] <= f[0] and o[1] >= f[1] and o[2] <= f[2] for o in found)]
    return len(words), phrases, kept, max([list(STRENGTHS.values())[f[2]] for f in found], default=0.0)


def test_against_a_plain_version(spark):
    rng = random.Random(6)
    pieces = ["GNU General Public License", "version 3", "v2.0", "Apache License", "Apache-2.0", "CC BY", "-SA 4.0", "MIT", " license.", "mit Öl",
              "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
              "SPDX-License-Identifier: ", "LGPLv3", "redistribute it and/or modify it under the terms of the", "neither the name of the shop nor "
              "the names of its contributors", "All rights reserved", "\n", "é", "as published by the Free Software Foundation, either", "Licensed under the"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "commit license", "mit licenses", "MIT-LICENSE", "cc-by", "ccby", "mit\x00license", "mit license", "CC BY " * 20_000]
    docs = [*enumerate(texts), (None, "mit license"), (3, texts[3])]
    table = spark.createDataFrame([(*d, "kept", "gone") for d in docs], "doc_id long, text string, _words string, score string")
    rows = find_licenses(table).collect()
    long = len("CC BY " * 20_000)
    for r in rows:
        if len(r["text"] or "") < long:
            found = r["n_words"], [tuple(p) for p in r["phrases"]], [tuple(f) for f in r["licenses"]], r["score"]
            assert found == brute(r["text"]), r["text"]
    assert len(rows) == len(docs) and {r["_words"] for r in rows} == {"kept"}
    assert [len(r["phrases"]) for r in rows if r["n_words"] == 40_000] == [20_000]


def test_labels(spark):
    texts = ["Licensed under the Apache License, Version 2.0. Not under the MIT License; the mit license is short.", "x", None]
    rows = license_labels(find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()
    assert [tuple(r) for r in rows] == [(0, 18, 3, 3, 14, "apache,mit", "apache,apache-2.0,mit", 1.0), (1, 1, 0, None, None, "", "", 0.0),
                                        (2, 0, 0, None, None, "", "", 0.0)]


def test_rules_begin_with_a_plain_word_and_every_kind_has_a_strength():
    for rank, word, _, expression in rules():
        assert re.match(rf"\^\(\?:{word}(?![a-z0-9])", expression) and rank < len(STRENGTHS)


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
