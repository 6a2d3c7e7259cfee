"""Removing passages that an earlier document already has, by longest previous factors.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a document with a
smaller id.  Sorted suffixes tell: the nearest suffixes of earlier documents before and after a
suffix in that order have the longest beginnings in common with it.  Where one of the two is
``LENGTH`` bytes long, the string is a later copy.

One suffix array over a whole corpus would not fit anywhere, so it is built in shards:

1. Every string of ``LENGTH`` bytes is named by its smallest ``ANCHOR``-byte hash.  Equal strings
   have equal names, and neighbours mostly share theirs.  Names that only one document has are
   dropped; that is most of the text.
2. Runs of strings with one name go, as text, to the shard of their name.  Documents are handled in
   blocks of about ``BLOCK_BYTES``, and a block sends equal runs once, for their first document,
   so a passage costs one run for each block, however many documents have it.
   A name that may have more than ``NAME_STRINGS`` strings, such as that of a line which many
   documents have in different surroundings, is spread: its strings go one by one to the shard of
   their own hash, equal ones again once for each block.
3. Each shard sorts its suffixes and returns what to remove.  There is one shard for every
   ``SHARD_STRINGS`` bytes of text, so even if all strings went to the shards, none would hold
   many more than that.

Whole copies of an earlier text are told by their SHA-256 beforehand: all of such a text goes, and
it takes no part in the rest.  Other strings are compared byte by byte.  A null text counts as empty.
Documents shorter than ``LENGTH`` stay whole.  Rows without an id are neither removed from nor
compared with; rows that repeat an id are not compared with each other.  An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillpoint.llm.words import EXACT_BYTES, hash_spans, mix, text_slices

LENGTH, ANCHOR = 50, 20
BLOCK_BYTES, SLICE_BYTES = 16_000_000, 1 << 19
NAME_STRINGS, SHARD_STRINGS = 100_000, 500_000
_ROUNDED = 64
_PLACES = (*range(0, LENGTH - 8, 8), LENGTH - 8)  # eight bytes from each of these make up a string
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_RANGE = "block long, row int, start int, stop int"


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one name: first start, number of starts, name and text number."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    grams = np.arange(len(data) - ANCHOR + 1)
    low, span, window = hash_spans(data, grams, grams + ANCHOR, EXACT_BYTES), 1, LENGTH - ANCHOR + 1
    while span < window:
        step = min(span, window - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:count] == text[LENGTH - 1:]
    new = np.r_[True, (low[1:] != low[:-1]) | (text[1:count] != text[:count - 1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    sizes = np.diff(np.r_[first, count])
    keep = whole[first]
    first, sizes = first[keep], sizes[keep]
    return first, sizes, low[first], text[first]


def _numbered(block: pa.Table) -> pa.Table:
    """The block's documents in a fixed order, so that a row number names one."""
    block = block.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    return block.append_column("row", pa.array(np.arange(len(block), dtype=np.int32)))


def _names(block: pa.Table, copies: pa.Table) -> pa.Table:
    """Distinct names of a block, with ``load``: twice the number of strings that have them, in whole
    ``_ROUNDED`` (mostly 0, which takes little room), and one more if several documents do."""
    names, owners, strings = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rest = block.filter(pc.invert(pc.is_in(block["digest"], copies["digest"].combine_chunks())))
    ids = rest["doc_id"].to_numpy()
    for first, data, offsets in text_slices(_column(rest, "text"), SLICE_BYTES):
        _, size, name, text = _runs(data, offsets)
        names.append(name)
        strings.append(size)
        owners.append(ids[first + text])
    names, owners = np.concatenate(names), np.concatenate(owners)
    order = np.argsort(names, kind="stable")
    names, owners, strings = names[order], owners[order], np.concatenate(strings)[order]
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][:len(names)])
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first) if len(first) else first > 0
    strings = np.add.reduceat(strings, first) if len(first) else strings
    return pa.table({"block": pa.array(np.full(len(first), block["block"][0].as_py())),
                     "name": names[first].view(np.int64), "load": strings // _ROUNDED * 2 + several})


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if len(table) else pa.array([], table[name].type)


def _pieces(data: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many spans one after another, and their offsets, gathered slice by slice."""
    ends = np.r_[0, np.cumsum(lengths)]
    out, a = np.empty(ends[-1], np.uint8), 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + SLICE_BYTES, "right")) - 1)
        out[ends[a]:ends[b]] = data[np.repeat(start[a:b] - ends[a:b], lengths[a:b]) + np.arange(ends[a], ends[b])]
        a = b
    return out, ends


def _for_first(name: np.ndarray, content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each run belongs to the first document that has an equal one."""
    order = np.lexsort((ids, content, name))
    new = np.r_[True, (name[order][1:] != name[order][:-1]) | (content[order][1:] != content[order][:-1])][:len(name)]
    out = np.empty(len(name), bool)
    out[order] = ids[order] == ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of the string at each start."""
    out, step = np.empty(len(start), np.int64), SLICE_BYTES // LENGTH
    for a in range(0, len(start), step):
        pieces, ends = _pieces(data, start[a:a + step], np.full(len(start[a:a + step]), LENGTH))
        out[a:a + step] = hash_spans(pieces, ends[:-1], ends[1:], EXACT_BYTES).view(np.int64)
    return out


def _send(block: pa.Table, shared: pa.Table, shards: int) -> pa.Table:
    """Runs with shared names: each distinct one as text for its first document; for the others,
    which copy that one, and for whole copies, what to remove (``text`` is null)."""
    here = block["block"][0].as_py()
    block = _numbered(block)
    is_copy = pc.is_in(block["digest"], _column(shared, "digest").drop_null())
    copies, block = block.filter(is_copy), block.filter(pc.invert(is_copy))
    wanted = np.sort(_column(shared, "name").drop_null().to_numpy().view(np.uint64))
    spread = _column(shared.filter(pc.fill_null(shared["spread"], False)), "name").to_numpy()
    ids, numbers = block["doc_id"].to_numpy(), block["row"].to_numpy()
    found, whole, base = [], [np.zeros(0, np.uint8)], 0
    for first, data, offsets in text_slices(_column(block, "text"), SLICE_BYTES):
        start, size, name, text = _runs(data, offsets)
        at = np.searchsorted(wanted, name)
        hit = wanted[np.minimum(at, len(wanted) - 1)] == name if len(wanted) else np.zeros(len(name), bool)
        start, size, name, text = start[hit], size[hit], name[hit], text[hit]
        content = hash_spans(data, start, start + size + LENGTH - 1, EXACT_BYTES)
        found.append(np.stack([name.view(np.int64), content.view(np.int64), base + start, size, first + text, start - offsets[text]]))
        whole.append(data)
        base += len(data)
    name, content, start, size, row, place = np.concatenate(found, axis=1) if found else np.zeros((6, 0), np.int64)
    data = np.concatenate(whole)
    leads = _for_first(name, content, ids[row])
    # strings of a name to be spread are told apart one by one, and equal ones are sent once too
    cut = np.flatnonzero(leads & np.isin(name, spread))
    item, shift = np.repeat(cut, size[cut]), np.arange(size[cut].sum()) - np.repeat(np.cumsum(size[cut]) - size[cut], size[cut])
    strings = _hashes(data, start[item] + shift)
    start, row, place, size, key, leads = (np.r_[np.delete(x, cut), y] for x, y in (
        (start, start[item] + shift), (row, row[item]), (place, place[item] + shift), (size, np.ones(len(item), np.int64)),
        (name, strings), (leads, _for_first(strings, strings, ids[row[item]]))))
    lengths = np.where(leads, size + LENGTH - 1, 0)
    pieces, ends = _pieces(data, start, lengths)
    texts = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(pieces)])
    texts = pc.if_else(pa.array(leads), texts, pa.scalar(None, pa.large_binary())).cast(pa.binary())
    stop = place + size + LENGTH - 1
    # copies next to each other in a document become one range
    order = np.r_[np.flatnonzero(leads), np.flatnonzero(~leads)[np.lexsort((place[~leads], row[~leads]))]]
    row, place, stop, leads = row[order], place[order], stop[order], leads[order]
    joined = np.r_[False, ~leads[1:] & ~leads[:-1] & (row[1:] == row[:-1]) & (place[1:] <= stop[:-1])][:len(row)]
    first = np.flatnonzero(~joined)
    last = np.r_[first[1:], len(row)][:len(first)] - 1
    kept = order[first]
    shard = (mix(key[kept].view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    shard = np.where(leads[first], shard, numbers[row[first]] % shards).astype(np.int32)
    runs = _table(here, numbers[row[first]], place[first], stop[last], shard, ids[row[first]], texts.take(pa.array(kept)))
    sizes = pc.binary_length(copies["text"]).to_numpy()
    anywhere = (copies["row"].to_numpy() % shards).astype(np.int32)
    whole = _table(here, copies["row"].to_numpy(), np.zeros(len(copies)), sizes, anywhere, copies["doc_id"].to_numpy(),
                   pa.nulls(len(copies), pa.binary()))
    return pa.concat_tables([runs, whole])


def _table(block: int, row: np.ndarray, start: np.ndarray, stop: np.ndarray, shard: np.ndarray,
           doc_id: np.ndarray, text: pa.Array) -> pa.Table:
    return pa.table({"block": np.full(len(row), block), "row": row.astype(np.int32), "start": start.astype(np.int32),
                     "stop": stop.astype(np.int32), "shard": shard, "doc_id": doc_id, "text": text})


def _common(keys: list[np.ndarray]) -> np.ndarray:
    """Bytes, up to ``LENGTH``, that each sorted suffix has in common with the one before it."""
    common, open_ = np.zeros(len(keys[0]), np.uint8), np.ones(len(keys[0]), bool)
    open_[:1] = False
    for place, key in zip(_PLACES, keys):
        differ = key ^ np.r_[key[:1], key[:-1]]
        same = np.full(len(key), 8, np.uint8)
        for byte in range(8):
            same -= differ >> np.uint64(8 * byte) > 0
        common[open_] = place + same[open_]
        open_ &= differ == 0
    return common


def previous_factors(ids: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Longest beginning that each of the sorted suffixes has in common with one of a smaller id.

    ``common`` is what each has in common with the one before it.  A suffix looks back to the nearest
    smaller id by jumps: where the one it looks at is no smaller, it goes on from where that one looks."""
    longest = np.zeros(len(ids), np.uint8)
    for back in (False, True):
        own = ids[::-1] if back else ids
        least = np.r_[0, common[:0:-1]].astype(np.uint8) if back else common.copy()
        at, todo = np.arange(len(own)) - 1, np.arange(1, len(own))
        while len(todo):
            seen = at[todo]
            todo = todo[(seen >= 0) & (own[seen] >= own[todo])]
            seen = at[todo]
            least[todo], at[todo] = np.minimum(least[todo], least[seen]), at[seen]
        found = np.where(at >= 0, least, 0)
        longest = np.maximum(longest, found[::-1] if back else found)
    return longest


def _later_copies(shard: pa.Table) -> pa.Table:
    """Suffix order of the shard's strings; ranges of those that an earlier document has, and the
    ranges that were known before."""
    columns = ["block", "row", "start", "stop"]
    known = shard.filter(pc.is_null(shard["text"])).select(columns)
    shard = shard.filter(pc.is_valid(shard["text"]))
    if not len(shard):
        return known
    texts = _column(shard, "text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets) - LENGTH + 1
    item = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    shift = np.arange(len(item)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = (offsets[:-1] - offsets[0])[item] + shift
    eight = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | data[k:len(data) - 7 + k]
    order = np.lexsort([eight[at + k] for k in reversed(_PLACES)])
    factor = np.empty(len(item), np.uint8)
    common = _common([eight[at[order] + k] for k in _PLACES])
    factor[order] = previous_factors(shard["doc_id"].to_numpy()[item[order]], common)
    copied = factor >= LENGTH
    begins = np.flatnonzero(copied & np.r_[True, ~copied[:-1] | (item[1:] != item[:-1])])
    ends = np.flatnonzero(copied & np.r_[~copied[1:] | (item[1:] != item[:-1]), True])
    owner = item[begins]
    start = shard["start"].to_numpy()[owner]
    found = pa.table({"block": shard["block"].to_numpy()[owner], "row": shard["row"].to_numpy()[owner],
                      "start": (start + shift[begins]).astype(np.int32),
                      "stop": (start + shift[ends] + LENGTH).astype(np.int32)})
    return pa.concat_tables([known, found])


def _cut(block: pa.Table, ranges: pa.Table) -> pa.Table:
    """What goes from each document of a block, and what is left."""
    by_row: dict[int, list[tuple[int, int]]] = {}
    for row, a, b in zip(*(ranges[c].to_pylist() for c in ("row", "start", "stop"))):
        by_row.setdefault(row, []).append((a, b))
    removed, kept = [], []
    block = _numbered(block)
    for row, text in enumerate(block["text"]):
        data, spans = text.as_py().encode(), []
        for a, b in sorted(by_row.get(row, ())):
            if spans and a <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(spans[-1]["stop"], b)
            else:
                spans.append({"start": a, "stop": b})
        starts, stops = [s["start"] for s in spans], [s["stop"] for s in spans]
        removed.append(spans)
        kept.append(b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])))
    return pa.table({"doc_id": block["doc_id"], "removed": pa.array(removed, _SPANS), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, removed, kept, text) for every row of ``docs`` (doc_id, text).

    ``removed`` has the byte ranges (start, stop) that go, in order and apart from each other;
    ``kept`` is the rest, byte by byte.  ``text`` is the rest as text, where a character that a
    range parts is replaced by U+FFFD."""
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    block, digest = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.xxhash64("doc_id", "text").alias("digest")
    rows = named.select(block, "doc_id", digest, "text")
    long = named.where(F.octet_length("text") >= LENGTH).select(block, "doc_id", digest, F.unhex(F.sha2("text", 256)).alias("sha"))
    copies = (long.join(long.groupBy("sha").agg(F.min("doc_id").alias("first")), "sha")
                  .where("doc_id > first").select("block", "digest"))
    names = rows.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(
        _names, "block long, name long, load long")
    same = W.partitionBy("name")
    strings = (F.sum(F.shiftright("load", 1)).over(same) + F.count("*").over(same)) * _ROUNDED
    shared = (names.withColumn("shared", (F.count("*").over(same) > 1) | (F.col("load") % 2 == 1))
                   .withColumn("spread", strings > NAME_STRINGS)
                   .where("shared").select("block", "name", "spread", F.lit(None).cast("long").alias("digest")))
    shared = shared.unionByName(copies, allowMissingColumns=True)
    shards = total // SHARD_STRINGS + 1
    sent = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        lambda texts, known: _send(texts, known, shards), _RANGE + ", shard int, doc_id long, text binary")
    ranges = sent.groupBy("shard").applyInArrow(_later_copies, _RANGE)
    cut = rows.groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        _cut, "doc_id long, removed array<struct<start int, stop int>>, kept binary")
    unnamed = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), F.array().cast("array<struct<start:int,stop:int>>").alias("removed"),
        text.cast("binary").alias("kept"))
    return cut.unionByName(unnamed).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
