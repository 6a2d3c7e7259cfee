"""Fill-in-the-middle against a plain version on made-up texts."""
import hashlib
import random
import re

import pytest

from tillpoint.llm import infill
from tillpoint.llm.infill import restore, to_infill


def brute(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("slice_bytes", [1 << 21, 40])
def test_outputs_and_round_trip(spark, slice_bytes):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abZé𝄞\n <>SPM1_", k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "a", "<P>", "x<S>", "<M", ">", "<", "P>", "long words " * 30_000, "é" * 500] * 2
    docs = [*enumerate(texts), (None, "some text"), (-5, "some text"), (3, texts[3])]
    docs_with_more = spark.createDataFrame([(*d, "kept", "kept", "kept") for d in docs],
                                           "doc_id long, text string, form string, _whole string, _form string").coalesce(2)
    rows = restore(to_infill(docs_with_more, slice_bytes=slice_bytes), slice_bytes=slice_bytes).collect()
    assert sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows), key=str) == sorted(
        ((d, *brute(d, t)) for d, t in docs), key=str)
    assert all(r["restored"] == (r["text"] or "") and r["_whole"] == r["_form"] == "kept" for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert restore(to_infill(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
