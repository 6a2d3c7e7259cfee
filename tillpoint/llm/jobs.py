"""The operators of this subpackage applied to the tables of a folder: each function takes
(spark, folder) and returns the whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.chats import maximal_chats
from tillpoint.llm.contamination import contained_items
from tillpoint.llm.context_tree import score_texts
from tillpoint.llm.hamming import nearest_codes, sign_codes
from tillpoint.llm.infill import restore, to_infill
from tillpoint.llm.languages import identify, learn
from tillpoint.llm.licenses import find_licenses
from tillpoint.llm.mixing import mix_sources
from tillpoint.llm.near_duplicates import near_duplicates
from tillpoint.llm.repeats import remove_repeats
from tillpoint.llm.secrets import KINDS, scan_secrets, span_list
from tillpoint.llm.staging import stage
from tillpoint.llm.vector_codes import quantize
from tillpoint.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """Fold of a row, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones have, in how many runs, and the digest of the rest."""
    return repeat_counts(remove_repeats(read_table(spark, folder, "documents")))


def repeat_counts(cleaned: DataFrame) -> DataFrame:
    """Sizes and digest of what ``remove_repeats`` returns."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (cleaned.select("doc_id", "kept", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"))
                   .select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                           "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = learn(docs.where("not held_out"))
    return identify(docs, model, keep=["doc_id", "held_out"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts, positions and how many look live.

    A document's source stands for both the repository and the owner of what it holds."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("key"))

    def number_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document for a mix of the sources, in training order."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs).withColumn("position", F.get("times", F.lit(0)))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "position", "times")
                 .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("train", F.coalesce(fold("doc_id", 7) != 2, F.lit(True)))
    return score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The longest logged form of every conversation, rendered as chat text."""
    return maximal_chats(read_table(spark, folder, "conversations"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours by sign codes for every fiftieth embedding, among all of them."""
    codes = sign_codes(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where(F.col("id") % 50 == 0)).withColumnRenamed("query_id", "vec_id")


def document_infill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and the digest of what comes back from it."""
    made = restore(to_infill(read_table(spark, folder, "documents").select("doc_id", "text")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product quantisation codes of all embeddings, with the error of each and of its label."""
    return vector_code_table(read_table(spark, folder, "embeddings"))


def vector_code_table(vectors: DataFrame) -> DataFrame:
    """Codes of (vec_id, embedding, label) in hexadecimal digits, their errors, and the digest of the
    codebooks."""
    coded, books = quantize(vectors.select("vec_id", "embedding", "label"))
    coded = stage(coded)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_labels(find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")))


def license_labels(found: DataFrame) -> DataFrame:
    """Numbers, first and last place, and labels of what ``find_licenses`` returns."""
    def labels(*places: str) -> Column:
        every = F.concat(*(F.transform(p, lambda x: x["label"]) for p in places))
        return F.array_join(F.array_sort(F.array_distinct(every)), ",")

    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels("phrases").alias("base_labels"),
                        labels("phrases", "licenses").alias("labels"), "score")
