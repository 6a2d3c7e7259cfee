"""Licenses named or quoted in texts, found by ordered signatures.

A text is read as words: A-Z in lower case, cut at every ASCII character that is no letter or digit.
The signatures (``license_rules``) are a few hundred regular expressions over words.  Each has a
keyword, its first word, and is tried only where that word stands, on the words from there on; so
the work grows with the keywords in a text and not with its length times the number of signatures.

At each place the first signature in order that fits wins.  Places overlap, since a notice holds the
name of its license; a place goes if another of the same or a stronger kind covers it.

Beside that, ``phrases`` gives all places of the four ``PHRASES``, whatever covers them.

A null or empty text has no words and no license.  Every row gets a result, repeated rows equal ones;
an empty table gives an empty result.  Other columns pass through, except those called like an
output column, which are replaced.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.expressions import unused
from tillpoint.llm.license_rules import SPAN, STRENGTHS, rules

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MADE = ["n_words", "phrases", "licenses", "score"]


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    small = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(small, F.lit(WORD), F.lit(0))


def _signatures() -> dict[str, list[dict]]:
    """For each keyword its signatures in order."""
    by_word: dict[str, list[dict]] = {}
    for rank, word, label, expression in rules():
        by_word.setdefault(word, []).append({"rank": rank, "label": label, "expression": expression})
    return by_word


def _keyword_places(words: Column, keywords: list[str]) -> Column:
    """array<struct<at, word, ahead>>: each keyword, and the words from it on as one string."""
    marked = F.transform(words, lambda w, i: F.when(w.isin(keywords), i))
    return F.transform(F.filter(marked, lambda i: i.isNotNull()), lambda i: F.struct(
        i.alias("at"), F.get(words, i).alias("word"), F.array_join(F.slice(words, i + 1, F.lit(SPAN)), " ").alias("ahead")))


def _fitting(place: Column, signatures: Column) -> Column:
    """struct<start, stop, rank, label> of the first signature that fits at a place, or null."""
    def fit(signature: Column) -> Column:
        found = F.regexp_substr(place["ahead"], signature["expression"])
        size = F.length(found) - F.length(F.replace(found, F.lit(" "), F.lit(""))) + 1
        return F.struct(place["at"].alias("start"), (place["at"] + size).alias("stop"), signature["rank"].alias("rank"),
                        signature["label"].alias("label"))

    return F.get(F.filter(F.transform(F.element_at(signatures, place["word"]), fit), lambda f: f["stop"].isNotNull()), F.lit(0))


def _uncovered(found: Column) -> Column:
    """Places, in order of their start, that none of the same or a stronger kind covers.  One that
    covers another begins less than ``SPAN`` words before it, so only that many are compared."""
    def covered(f: Column, i: Column) -> Column:
        before = F.slice(found, F.greatest(i - SPAN, F.lit(0)) + 1, F.least(i, F.lit(SPAN)))
        return F.exists(before, lambda b: (b["stop"] >= f["stop"]) & (b["rank"] <= f["rank"]))

    return F.filter(found, lambda f, i: ~covered(f, i))


def find_licenses(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``; ``phrases``, an array of (start, label); ``licenses``, an array of
    (start, stop, rank, label); and ``score``, how sure the best of these is, 0 without any.  Starts
    and stops count words from 0, and ranks are those of ``STRENGTHS``."""
    kept = [c for c in docs.columns if c not in MADE]
    words, places, found = (unused(name, kept) for name in ("_words", "_places", "_found"))
    by_word = _signatures()
    signatures = F.from_json(F.lit(json.dumps(by_word)), "map<string, array<struct<rank: int, label: string, expression: string>>>")
    rows = docs.select(*kept, words_of(F.col(text)).alias(words))
    rows = rows.select("*", _keyword_places(F.col(words), list(by_word)).alias(places))

    def named(place: Column) -> Column:
        label = F.lit(None).cast("string")
        for name, short in PHRASES.items():
            label = F.when(F.concat(place["ahead"], F.lit(" ")).startswith(f"{name} "), short).otherwise(label)
        return F.struct(place["at"].alias("start"), label.alias("label"))

    rows = rows.select(*kept, F.size(words).cast("long").alias("n_words"),
                       F.filter(F.transform(places, named), lambda p: p["label"].isNotNull()).alias("phrases"),
                       F.filter(F.transform(places, lambda p: _fitting(p, signatures)), lambda f: f.isNotNull()).alias(found))
    strength = F.array(*map(F.lit, STRENGTHS.values()))
    best = F.array_min(F.transform(found, lambda f: f["rank"]))
    return rows.select(*kept, "n_words", "phrases", _uncovered(F.col(found)).alias("licenses"),
                       F.coalesce(F.get(strength, best), F.lit(0.0)).alias("score"))
