"""Secrets in texts, told from copied examples by who owns them across the corpus.

Four kinds of span are found, each from left to right without overlaps:

* ``assign``: a password, secret, token or API key being assigned a value of 8 or more characters;
* ``access``: an access key id (``AKIA`` and capitals or digits, 16 or more characters);
* ``hex``: 32 or more lower-case hexadecimal digits;
* ``key``: any other run of 20 or more key characters with capitals, small letters and digits.

The secret values are then counted over the whole corpus by distinct repository and owner.  A
value held by ``example_owners`` or more owners, or by ``example_repositories`` or more
repositories, is a widely copied example; one held by fewer belongs to somebody and looks live.
The first three kinds are always reported; a ``key`` span only where its value looks live.

Positions count characters (code points) from 0, ends exclusive.  A null or empty text has no
spans.  Owners that are null count as one owner.  Every row gets a result, repeated rows equal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillpoint.llm.expressions import let, running, unused
from tillpoint.llm.staging import stage

KINDS = ("assign", "access", "hex", "key")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "key": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}


def _spans(text: Column, kind: str) -> Column:
    """array<struct<start, kind, end, value>> of one kind; ``kind`` is the position in KINDS.

    The text before each match and the matches themselves alternate, so running lengths give
    the positions."""
    pattern = PATTERNS[kind]
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running(F.zip_with(found, gaps, lambda m, g: F.length(g) + F.length(m)), lambda a, b: a + b)
        spans = F.zip_with(found, F.slice(ends, 2, F.size(found)), lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), m.alias("value")))
        return F.when(F.size(found) > 0, spans).otherwise(empty)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def find_spans(text: Column) -> Column:
    """All candidate spans of a text; the value of an assignment is what is assigned."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.transform(_spans(text, "assign"), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.regexp_extract(s["value"], ASSIGN, 2).alias("value")))
    assigned = F.filter(assigned, lambda s: F.length(s["value"]) >= 8)
    mixed = F.filter(_spans(text, "key"), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]")
                     & s["value"].rlike("[a-z]"))
    return F.concat(assigned, _spans(text, "access"), _spans(text, "hex"), mixed)


def scan_secrets(docs: DataFrame, *, text: str = "text", owner: str = "source",
                 repository: str = "source", keep: list[str] | None = None,
                 example_owners: int = 3, example_repositories: int = 5) -> DataFrame:
    """The columns ``keep`` (by default ``doc_id``) of every row and ``spans``: an array of
    (start, kind, end, live), ordered by start and then by kind.  Where a kept column is called
    ``spans``, the array gets an underscore before its name."""
    kept = keep or ["doc_id"]
    rows = stage(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_kept"),
                             F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                             find_spans(F.col(text)).alias("found")))
    each = (rows.select("_row", "owner", "repository", F.explode("found").alias("s"))
                .select("_row", "owner", "repository", "s.start", "s.kind", "s.end",
                        F.sha2("s.value", 256).alias("hash")))
    named = [F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("owner", "repository")]
    spread = (each.select("hash", named[0].alias("owner"), named[1].alias("repository")).distinct()
                  .groupBy("hash").agg(F.countDistinct("owner").alias("owners"),
                                       F.countDistinct("repository").alias("repositories")))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    # Spans of kind ``key`` don't overlap each other: one that overlaps a later span overlaps the next.
    key, order = KINDS.index("key"), W.partitionBy("_row").orderBy("start", "kind")
    reached = F.max(F.when(F.col("kind") < key, F.col("end"))).over(order.rowsBetween(W.unboundedPreceding, -1))
    alone = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.lead("start", 1, 2**31 - 1).over(order) >= F.col("end"))
    judged = (each.join(spread, "hash").select("_row", "start", "kind", "end", live.alias("live"), alone.alias("alone"))
                  .where((F.col("kind") < key) | (F.col("live") & F.col("alone")))
                  .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("found")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    return (rows.select("_row", "_kept").join(judged, "_row", "left")
                .select("_kept.*", F.coalesce("found", none).alias(unused("spans", kept))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    def pieces(wide: Column) -> Column:  # four bytes a character, so that places are found at once
        reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
        return F.zip_with(reached, starts, lambda a, b: F.when(
            b >= a, F.decode(F.substring(wide, 4 * a + 1, 4 * (b - a)), "UTF-32")))

    return F.when(text.isNotNull(), F.array_join(let(F.encode(text, "UTF-32"), pieces), mark))
