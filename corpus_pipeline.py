"""From raw documents to a training mix, in five stages.

``STAGES`` lists (name, function).  Each function takes (spark, documents, folder) and returns the
documents that it keeps, in the columns of ``documents``; the last one adds what the mix takes
from each.  ``run`` applies them in order to the documents of a folder, writing each stage's
result to the shared folder before the next one reads it.

Write a stage's result before you call the next stage: that removes the tables which this one needed
on the way.  Columns that a stage doesn't look at pass through whatever they are called; what the mix
adds gets an underscore before its name where a document's column has that name.  An empty table
gives an empty result in every stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.contamination import contained_items
from tillpoint.llm.expressions import unused
from tillpoint.llm.languages import UNDETERMINED, identify, learn
from tillpoint.llm.mixing import mix_sources
from tillpoint.llm.near_duplicates import near_duplicates
from tillpoint.llm.secrets import redact, scan_secrets
from tillpoint.llm.staging import release, stage, staged
from tillpoint.sources.tables import read_table

CLEAR_LANGUAGE = 0.5
COPY_PERCENT = 80

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_on_the_way: list[str] = []


def looks_at(*used: str) -> Callable[[Stage], Stage]:
    """A stage that looks at the columns ``used`` only; it sees the others under names that can't
    clash with its own."""
    def wrap(apply: Stage) -> Stage:
        @wraps(apply)
        def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
            release(spark, _on_the_way)
            before = staged()
            names = {c: c if c in used else f"c{i}" for i, c in enumerate(docs.columns)}
            result = apply(spark, docs.toDF(*names.values()), folder)
            added = [c for c in result.columns if c not in names.values()]
            _on_the_way[:] = [t for t in staged() if t not in before]
            return result.select(*(F.col(new).alias(old) for old, new in names.items()),
                                 *(F.col(c).alias(unused(c, docs.columns)) for c in added))
        return run_stage
    return wrap


@looks_at("doc_id", "text", "lang")
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; text without letters, and text
    that no language explains better than all others together, goes."""
    judged = identify(docs, learn(docs))
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= CLEAR_LANGUAGE)).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a written number ``_row``, which tells rows apart whose ids do not."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()))


@looks_at("doc_id", "text")
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% or more of its word shingles: the one with
    the smallest id, or any where none has an id."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), percent=COPY_PERCENT)
    groups = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


@looks_at("text")
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, with or without an id."""
    rows = numbered(docs)
    leaks = contained_items(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


@looks_at("text", "source", "n_chars")
def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets that look live by a mark, in each row its own; widely copied examples stay."""
    live = F.filter("spans", lambda s: s["live"])
    rows = scan_secrets(docs, keep=docs.columns).withColumn("_live", live)
    text = F.when(F.size("_live") > 0, redact(F.col("text"), F.col("_live"))).otherwise(F.col("text"))
    return rows.withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("_live") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


@looks_at("doc_id", "text", "source")
def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix takes, one row for each reading, in training order."""
    mixed = mix_sources(docs).select("*", F.posexplode("times").alias("reading", "position"))
    return mixed.drop("times").orderBy("position", "doc_id")


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("training_mix", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, before = read_table(spark, folder, "documents"), []
    for _, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder))
        release(spark, before)
        before = staged()[-1:]
    return STAGES[-1][1](spark, docs, folder)
