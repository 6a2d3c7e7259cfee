"""Chat formatting: logged snapshots of growing conversations collapse to the longest ones.

A chat that is logged after every turn leaves many prefixes of itself.  Every turn gets a digest of
all turns up to it; a conversation whose final digest is met inside a longer conversation is a
prefix of that one and goes, as do copies of a conversation (the smallest id stays).  What is left
is rendered, each turn as ``<|im_start|>role``, the text and ``<|im_end|>``.

The digest of a prefix is the exclusive or of its turns' hashes, each with its turn number, so it
can be gathered in pieces: turns are cut into parts of ``PART`` turn numbers, and a conversation of
any length is spread over tasks and comes out as one row for each part.

Rows without a conversation id or turn number belong to no conversation and are left out.
Repeated rows count once.  A null role or text is rendered as an empty one but differs from it
in a comparison.  The marks of the template are broken up where a text holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PART = 1_000
_DIGEST = ("n", "h1", "h2")


def _xor(column: str, over: W | None = None) -> Column:
    total = F.bit_xor(column)
    return F.coalesce(total.over(over) if over is not None else total, F.lit(0).cast("long"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, n, h1, h2, last): digest of every turn prefix; ``last`` marks the whole."""
    parts = turns.groupBy("conv_id", "part").agg(
        F.count("*").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    ahead = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy("conv_id")
    parts = parts.select("conv_id", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("n0"),
                         _xor("h1", ahead).alias("x1"), _xor("h2", ahead).alias("x2"),
                         F.sum("n").over(whole).alias("total"))
    upto = W.partitionBy("conv_id", "part").orderBy("turn")
    rows = turns.select("conv_id", "part", F.count("*").over(upto).alias("n"),
                        _xor("h1", upto).alias("h1"), _xor("h2", upto).alias("h2"))
    return (rows.join(parts, ["conv_id", "part"])
                .select("conv_id", (F.col("n") + F.col("n0")).alias("n"), F.col("h1").bitwiseXOR(F.col("x1")).alias("h1"),
                        F.col("h2").bitwiseXOR(F.col("x2")).alias("h2"), "total")
                .withColumn("last", F.col("n") == F.col("total")))


def maximal_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text) of the conversations in ``turns`` (conv_id, turn, role, text)
    that no longer one begins with; ``n_turns`` counts the turns of the part."""
    turns = (turns.select("conv_id", "turn", "role", "text").where("conv_id is not null and turn is not null")
                  .distinct().withColumn("part", F.floor(F.col("turn") / PART)))
    content = [F.col("turn"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = turns.select("conv_id", "part", "turn", F.xxhash64(*content).alias("h1"),
                          F.xxhash64(F.lit("second"), *content).alias("h2"))
    prefixes = _prefixes(hashed)
    wholes = prefixes.where("last").groupBy(*_DIGEST).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where("not last").select(*_DIGEST).distinct()
    longest = wholes.join(inner, list(_DIGEST), "left_anti").select("conv_id")

    clean = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = lambda t: F.concat(F.lit("<|im_start|>"), clean(t["role"]), F.lit("\n"), clean(t["text"]), F.lit("<|im_end|>\n"))
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return (turns.join(longest, "conv_id").groupBy("conv_id", "part").agg(rows.alias("rows"))
                 .select("conv_id", "part", F.size("rows").cast("long").alias("n_turns"),
                         F.array_join(F.transform("rows", turn), "").alias("text")))
