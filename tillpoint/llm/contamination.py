"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is contained in a document when at least ``least`` of its distinct five-word shingles
occur there.  A short item and a long document have a tiny Jaccard similarity, so the search asks
for containment: each item is indexed under the smallest hashes of its own set, and a document is
a candidate if it holds one of them.  Items are partitioned by size (powers of two); each
partition indexes as many hashes as its largest item may miss, plus one, so that a contained item
always shares one, and skips documents too short to hold its smallest item.  Candidates are
confirmed on the full shingle sets.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, in lower case.  A text with fewer than five words has its whole sequence as one
shingle; a null or empty text has none, contains nothing and is contained in nothing.  Rows
without an id are left out of the search.  Repeated rows give one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.expressions import let
from tillpoint.llm.staging import stage

WORDS = 5
LEAST = 0.8


def word_shingles(text: str | Column, words: int = WORDS) -> Column:
    """Hashes of the text's word shingles, in order, repeats included."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    each = F.transform(F.split(F.lower(trimmed), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))

    def roll(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(words))))

    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(let(each, roll))


def contained_items(docs: DataFrame, items: DataFrame, *, least: float = LEAST) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) for each item of ``items`` (item_id,
    text) that a document of ``docs`` (doc_id, text) contains; ``n_shingles`` is the item's."""
    items = (items.where("item_id is not null")
                  .select("item_id", F.array_sort(F.array_distinct(word_shingles("text"))).alias("item"))
                  .where(F.size("item") > 0).distinct())
    upper = F.pow(F.lit(2), F.floor(F.log2(F.size("item"))) + 1) - 1
    items = stage(items.withColumns({
        "sketch": (upper - F.ceil(upper * least) + 1).cast("int"),
        "shortest": F.ceil((upper + 1) / 2 * least).cast("int")}))
    # the index is a written table, so Spark knows its size and broadcasts it only if it is small
    index = stage(items.select("item_id", "shortest", F.explode(F.slice("item", 1, F.col("sketch"))).alias("hash")))

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    hashed = docs.select("doc_id", word_shingles("text").alias("all"))
    candidates = stage(hashed.select("doc_id", F.size("all").alias("length"), F.explode("all").alias("hash"))
                             .join(index, "hash").where("length >= shortest")
                             .select("doc_id", "item_id").distinct())
    texts = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.select("doc_id", word_shingles("text").alias("all"))
    n, shared = F.size("item"), F.size(F.array_intersect("item", "all"))
    return (candidates.join(items.select("item_id", "item"), "item_id").join(sets, "doc_id")
                      .select("doc_id", "item_id", n.cast("long").alias("n_shingles"),
                              shared.cast("long").alias("n_shared"))
                      .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
                      .where(F.col("n_shared") >= F.col("n_shingles") * least).distinct())
