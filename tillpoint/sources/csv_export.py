"""Parsing the CSV export: one input row per file (its name and whole text), one output row per
record, with missing-value tokens as NULL and malformed records set aside with a reason.

The work per file runs in one task with built-in regular-expression functions (no Python per
row): the text is split into records (a quoted field may span lines), each record into fields,
quotes are removed, and fields are typed by the header's column names.  Files are independent,
so the job scales with the number of files; a file's size is bounded by the export's fixed
records-per-file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.schema import RAW_COLUMNS

# Texts that mean "no value" in the export (whole field, after removing quotes).
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "n/a", "null", "NULL", "None", "#N/A", "<NA>",
               "-NaN", "-nan", "#NA", "#N/A N/A", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]

# One field: a quoted field (doubled quotes inside, may span lines) or plain text up to the next
# comma or line end.  A quote opens a field only at its start; anywhere else it is text.
# Possessive quantifiers keep the Java regex engine from backtracking.
FIELD = r'(?:"(?:[^"]++|"")*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
RECORD = FIELD + r"(?:," + FIELD + r")*+"
# Fields are matched in "," + record, so every match consumes its leading comma and an empty
# first field is not skipped.
FIELD_IN_RECORD = r",(" + FIELD + r")"

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

BOM = "﻿"


def _unquote(field: Column) -> Column:
    """Strip the outer quotes of a quoted field and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', ""),
                             '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _null_if_token(value: Column) -> Column:
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def unquoted_fields(fields: Column, missing: bool = False) -> Column:
    """Fields without their quotes; with ``missing``, tokens for no value become NULL."""
    return F.transform(fields, lambda f: _null_if_token(_unquote(f)) if missing else _unquote(f))


def split_records(files: DataFrame, name_col: str = "file_name", text_col: str = "content"
                  ) -> DataFrame:
    """(file_name, record_in_file, header, fields): one row per non-blank record after the
    header, numbered 1.. in file order; fields are unquoted text, NULL for missing tokens."""
    text = F.regexp_replace(F.col(text_col), "^" + BOM, "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), 0), lambda r: r != F.lit(""))
    with_records = files.select(F.col(name_col).alias("file_name"), records.alias("records"))
    header = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.element_at("records", 1)),
                             F.lit(FIELD_IN_RECORD), 1), _unquote)
    # header and body are split before exploding, so an exploded record row carries only the
    # header, never the array of all the file's records
    split = with_records.select("file_name", header.alias("header"),
                                F.slice("records", 2, 1 << 30).alias("body"))
    exploded = split.select("file_name", "header",
                            F.posexplode("body").alias("pos", "record"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD_IN_RECORD), 1)
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("long").alias("record_in_file"), "header",
        F.transform(fields, lambda f: _null_if_token(_unquote(f))).alias("fields"))


def typed_records(files: DataFrame, name_col: str = "file_name", text_col: str = "content"
                  ) -> DataFrame:
    """All records with their typed columns and ``reason`` (NULL for a good record,
    'field_count' or 'unparsable_number:<column>' otherwise)."""
    return type_records(split_records(files, name_col, text_col))


def type_records(recs: DataFrame) -> DataFrame:
    """``split_records`` with typed columns and ``reason``."""
    cols = {}
    bad_number = None
    for name, dtype in RAW_COLUMNS:
        idx = F.array_position("header", F.lit(name))
        text = F.when(idx > 0, F.try_element_at("fields", idx.cast("int")))
        if dtype.simpleString() == "double":
            ok = text.isNull() | text.rlike(DECIMAL)
            cols[name] = F.when(text.rlike(DECIMAL), text.cast("double"))
            cond = F.when(~ok, F.lit(f"unparsable_number:{name}"))
            bad_number = cond if bad_number is None else F.coalesce(bad_number, cond)
        else:
            cols[name] = text
    wrong_count = (F.size("fields") != F.size("header")) | (F.size("header") != len(RAW_COLUMNS))
    reason = F.when(wrong_count, F.lit("field_count")).otherwise(bad_number)
    return recs.select("file_name", "record_in_file", reason.alias("reason"),
                       *[c.alias(n) for n, c in cols.items()])


def ingest_export_files(files: DataFrame, name_col: str = "file_name",
                        text_col: str = "content") -> tuple[DataFrame, DataFrame]:
    """(good records: file_name, record_in_file and the 30 typed columns;
    quarantine: file_name, record_in_file, reason)."""
    typed = typed_records(files, name_col, text_col)
    good = typed.where(F.col("reason").isNull()).drop("reason")
    bad = typed.where(F.col("reason").isNotNull()).select("file_name", "record_in_file", "reason")
    return good, bad


def file_starts(records: DataFrame) -> DataFrame:
    """(file_name, part, start): how many records come before each file, by code point of its
    name, among the files of its ``part``; parts are in the same order.  The result must be
    written before it is used, since parts are fixed by the sort."""
    sizes = records.groupBy("file_name").agg(F.max("record_in_file").alias("n"))
    placed = sizes.orderBy("file_name").withColumn("part", F.spark_partition_id())
    ahead = Window.partitionBy("part").orderBy("file_name")
    return placed.select("file_name", "part", "n", (F.sum("n").over(ahead) - F.col("n")).alias("start"))


def number_records(records: DataFrame, starts: DataFrame) -> DataFrame:
    """``records`` with ``record_no``, their position over all files, from written ``file_starts``."""
    parts = starts.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("first"))
    places = starts.join(parts, "part").select("file_name", (F.col("first") + F.col("start")).alias("before"))
    return records.join(places, "file_name").withColumn("record_no", F.col("before") + F.col("record_in_file")).drop("before")


def ingest_counts(typed: DataFrame) -> DataFrame:
    """Good and bad record counts per file."""
    return typed.groupBy("file_name").agg(F.count_if(F.col("reason").isNull()).alias("good"),
                                          F.count_if(F.col("reason").isNotNull()).alias("bad"))


def read_export_folder(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every CSV export file under ``path`` (any depth): (good records, quarantine).
    Each file is read whole as one row, so a record may span lines; file_name is the path."""
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("value").alias("content")))
    return ingest_export_files(files)
