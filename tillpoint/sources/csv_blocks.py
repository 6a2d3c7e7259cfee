"""Reading CSV export files block by block, so that a file of any size is parsed by many tasks.

Spark cuts files into blocks at line ends, but a quoted field may hold line ends, so a block can begin
inside a field.  Whether it does depends on all text before it.  It is found in two scans, each over
the lines of a block and then over the blocks of a file, of which only one small row each is gathered:

1. Backwards: is the next quote that could close a field followed by a comma or a line end?  A field
   whose quote is not closed that way was never quoted, and the quote is text.
2. Forwards: a line, read from outside or from inside a quoted field, ends outside or inside one.  The
   last line that ends alike from both, and the number of lines after it that turn one into the other,
   give the state at any line.

Lines that belong together become one text, which is split like a whole file; a running count numbers
the records.  The result is that of parsing whole files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.sources.csv_export import BOM, FIELD_IN_RECORD, RECORD, type_records, unquoted_fields

# All expressions are for one line without its final "\n"; a "\r" ends a record too.
_REST = r'"(?:[^"]++|"")*+\z'  # a quoted field that the line doesn't close
_WHOLE = r'(?>"(?:[^"]++|"")*+"(?=[,\r]|\z)|(?!' + _REST + r')[^,\r]*+)'
_OPENS = r"(?:" + _WHOLE + r"[,\r])*+" + _REST
_INSIDE = r'^(?:[^"]++|"")*+'
CLOSED, NOT_CLOSED = 1, 0


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, block, line, text): the lines of all files under ``path``, numbered within their
    block in the order of the file."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    start = F.col("_metadata.file_block_start")
    text = F.when(start == 0, F.regexp_replace("value", "^" + BOM, "")).otherwise(F.col("value"))
    return lines.select(F.col("_metadata.file_path").alias("file_name"), start.alias("block"),
                        F.monotonically_increasing_id().alias("line"), text.alias("text"))


def _over_blocks(blocks: DataFrame, value: Column, name: str) -> DataFrame:
    return blocks.select("file_name", "block", value.alias(name))


def quoted_starts(lines: DataFrame) -> DataFrame:
    """``lines`` with ``inside``: whether the line begins inside a quoted field."""
    in_block = Window.partitionBy("file_name", "block").orderBy("line")
    later = in_block.rowsBetween(1, Window.unboundedFollowing)
    so_far, before = in_block.rowsBetween(Window.unboundedPreceding, 0), in_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy("file_name").orderBy("block")

    closes = F.when(F.col("text").rlike(_INSIDE + r'"(?=[,\r]|\z)'), CLOSED).when(~F.col("text").rlike(_INSIDE + r"\z"), NOT_CLOSED)
    lines = lines.withColumns({
        "closes": closes, "opens": F.col("text").rlike("^" + _OPENS),
        "reopens": F.col("text").rlike(_INSIDE + r'"[,\r]' + _OPENS)})
    first = lines.groupBy("file_name", "block").agg(F.min_by("closes", F.when(F.col("closes").isNotNull(), F.col("line"))).alias("closes"))
    ahead = F.first("closes", ignorenulls=True).over(blocks.rowsBetween(1, Window.unboundedFollowing))
    lines = lines.join(_over_blocks(first, ahead, "ahead"), ["file_name", "block"])
    closed = F.coalesce(F.first("closes", ignorenulls=True).over(later), "ahead", F.lit(NOT_CLOSED)) == CLOSED

    from_outside = F.col("opens") & closed
    from_inside = F.when(F.col("closes").isNull(), closed).when(F.col("closes") == CLOSED, F.col("reopens") & closed).otherwise(from_outside)
    lines = lines.withColumns({"from_outside": from_outside, "from_inside": from_inside})
    lines = lines.withColumn("turns", F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("long")).over(so_far))
    fixed = F.when(F.col("from_outside") == F.col("from_inside"), F.struct(F.col("from_outside").alias("state"), "turns"))
    lines = lines.withColumn("fixed", fixed)

    def state(fixed: Column, turns: Column, begin: Column) -> Column:
        """State after ``turns`` turns in all, of which those after the last fixed state count."""
        odd = (turns - F.coalesce(fixed["turns"], F.lit(0))) % 2 == 1
        return F.coalesce(fixed["state"], begin) != odd

    # each block maps both states at its begin to one at its end, like a long line
    ends = lines.groupBy("file_name", "block").agg(
        F.max_by("fixed", F.when(F.col("fixed").isNotNull(), F.col("line"))).alias("fixed"), F.max("turns").alias("turns"))
    total = ends.withColumn("all", F.sum((F.col("turns") - F.coalesce("fixed.turns", F.lit(0)))).over(blocks))
    last = F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed.state", F.col("all").alias("upto"), (F.col("turns") - F.col("fixed.turns")).alias("own"))),
                  ignorenulls=True).over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    total = total.withColumn("last", last).withColumn("previous", F.lag("all").over(blocks))
    turned = F.coalesce("previous", F.lit(0)) - F.coalesce(F.col("last.upto") - F.col("last.own"), F.lit(0))
    begin = F.coalesce("last.state", F.lit(False)) != (turned % 2 == 1)
    lines = lines.join(_over_blocks(total, begin, "begin"), ["file_name", "block"])
    inside = state(F.last("fixed", ignorenulls=True).over(before), F.coalesce(F.lag("turns").over(in_block), F.lit(0)), F.col("begin"))
    return lines.select("file_name", "block", "line", "text", inside.alias("inside"))


def _running(rows: DataFrame, count: Column, order: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``count`` over all rows of the file up to each."""
    in_block = Window.partitionBy("file_name", "block").orderBy(order)
    ahead = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file_name", "block").agg(F.sum(count).alias("n"))
    sizes = _over_blocks(sizes, F.coalesce(F.sum("n").over(ahead), F.lit(0)), "_before")
    return rows.join(sizes, ["file_name", "block"]).withColumn(name, F.col("_before") + F.sum(count).over(in_block)).drop("_before")


def split_lines(lines: DataFrame) -> DataFrame:
    """(file_name, record_in_file, header, fields) of ``lines``, as ``csv_export.split_records`` gives
    them for whole files."""
    lines = _running(quoted_starts(lines), F.when(F.col("inside"), 0).otherwise(1), "line", "part")
    parts = lines.groupBy("file_name", "part").agg(
        F.min("block").alias("block"), F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x["text"]), "\n")
    parts = parts.select("file_name", "part", "block", F.filter(F.regexp_extract_all(text, F.lit(RECORD), 0), lambda r: r != "").alias("records"))
    parts = _running(parts, F.size("records"), "part", "upto").where(F.size("records") > 0)
    records = parts.select("file_name", (F.col("upto") - F.size("records")).alias("before"), F.posexplode("records").alias("pos", "record"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD_IN_RECORD), 1)
    records = records.select("file_name", (F.col("before") + F.col("pos")).cast("long").alias("record_in_file"), fields.alias("fields"))
    headers = records.where("record_in_file = 0").select("file_name", unquoted_fields(F.col("fields")).alias("header"))
    return records.where("record_in_file > 0").join(headers, "file_name").select(
        "file_name", "record_in_file", "header", unquoted_fields(F.col("fields"), missing=True).alias("fields"))


def read_export_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All CSV export files under ``path``: (good records, quarantine), as
    ``csv_export.ingest_export_files`` gives them.  ``spark.sql.files.maxPartitionBytes`` sets the size
    of a block."""
    typed = type_records(split_lines(read_lines(spark, path)))
    return (typed.where("reason is null").drop("reason"),
            typed.where("reason is not null").select("file_name", "record_in_file", "reason"))
