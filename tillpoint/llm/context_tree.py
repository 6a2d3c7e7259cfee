"""Scoring texts with a language model: context-tree weighting over bytes.

A byte is coded as eight binary decisions.  Each decision has a Krichevsky-Trofimov estimate for
every context of 0 to ``DEPTH`` preceding bytes, and the weighting mixes the depths: a context keeps
its own estimate as far as it explains the training texts better than its longer contexts do.
Where the training texts never had a longer context, the mix ends at the one before.

The counts come from all training texts and grow with them, so the tree is never in one place:

* Documents are dealt into blocks of about ``BLOCK_BYTES``.  A block asks once for each of its
  distinct contexts with their next byte, and for each of its distinct words.
* Contexts that agree in their nearest three bytes form a branch; tasks weigh whole branches.
* What holds the branches together, the contexts of up to two bytes, has at most 65,536 rows of 256
  numbers.  It is worked out on Spark's driver and sent to the tasks.
* The price of each context and byte goes back to the blocks that asked for it.

A plain word model with add-one smoothing learns from the same texts; its counts reach the blocks in
the same way.  It needs few texts to know common words, where the context tree still has to learn how
they are spelled.  So the score averages three models of a text: the context tree, the word model, and
one that averages both anew for each word.  As in the word model, all unknown words count as one there,
and the white space between words is free.

A-Z are lower-cased.  Every text has one end token (and end byte), so a null or empty text scores
the end alone.  Without training texts every bit costs log10(2) and every word is unknown.
Repeated rows are scored alike and count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillpoint.llm.staging import stage
from tillpoint.llm.words import hash_spans, text_slices, word_spans

DEPTH, BRANCH = 5, 3
BLOCK_BYTES, SLICE_BYTES = 32_000_000, 1 << 19
WEIGHED_ROWS, TALLIED_ROWS = 100_000, 500_000
_U = np.uint64
_LOWER = np.arange(256, dtype=_U)
_LOWER[65:91] += _U(32)


def context_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end: the preceding bytes, nearest first, and the byte itself
    as one number; and where each text's numbers begin.  Before a text, and as its end, stands
    byte 0."""
    sizes = np.diff(offsets)
    begins = np.r_[0, np.cumsum(sizes + 1)]
    symbols = np.zeros(begins[-1], _U)
    symbols[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[data]
    place = np.arange(len(symbols)) - np.repeat(begins[:-1], sizes + 1)
    codes = symbols.copy()
    for back in range(1, DEPTH + 1):
        before = symbols[:-back] << _U(8 * (DEPTH + 1 - back))
        codes[back:] |= np.where(place[back:] >= back, before, _U(0))
    return codes, begins[:-1]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, taken 8 further on, where it is exact to ten digits."""
    y = x + 8
    steps = np.prod([x + k for k in range(8)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(steps)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov estimation gives to a sequence with these counts."""
    some = (zeros + ones) > 0
    out = np.zeros(zeros.shape)
    a, b = zeros[some], ones[some]
    out[some] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - np.log(np.pi) - _log_gamma(a + b + 1)
    return out


def _weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of a context, and the share that its own estimate keeps."""
    both = np.logaddexp(own, below)
    return both - np.log(2), np.exp(own - both)


def _bits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones seen at each of the 255 inner nodes (1 to 255) of the byte's code tree."""
    tree = np.concatenate([np.zeros_like(counts), counts], axis=1)
    for node in range(255, 0, -1):
        tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
    return tree[:, 0::2], tree[:, 1::2]


class Trunk:
    """The mix over contexts of up to two bytes.  At each node of the byte's code tree the
    probability of a one is ``fixed`` + ``open`` * what the branch says, or ``fixed`` + ``open`` *
    ``own`` where the branch has seen nothing."""

    def __init__(self, codes: np.ndarray, n: np.ndarray, nodes: np.ndarray, below: np.ndarray):
        """``n`` of each context and byte; log probability ``below`` of each context and node."""
        self.contexts, at = np.unique(codes >> 8, return_inverse=True)
        deep, under, middle = (np.zeros((rows, 256)) for rows in (len(self.contexts), len(self.contexts), 256))
        deep[at, codes & 255] = n
        under[np.searchsorted(self.contexts, nodes >> 8), nodes & 255] = below
        nearest = self.contexts >> 8
        np.add.at(middle, nearest, deep)
        counts = [_bits(x) for x in (middle.sum(axis=0, keepdims=True), middle, deep)]
        ahead = [(ones + 0.5) / (zeros + ones + 1) for zeros, ones in counts]
        seen = [zeros + ones > 0 for zeros, ones in counts]
        weighted, keep2 = _weigh(_estimate(*counts[2]), under)
        under = np.zeros((256, 256))
        np.add.at(under, nearest, weighted)
        weighted, keep1 = _weigh(_estimate(*counts[1]), under)
        _, keep0 = _weigh(_estimate(*counts[0]), weighted.sum(axis=0, keepdims=True))
        # from the longest context to the shortest, each mixes in what the longer ones say
        fixed, left = keep2 * ahead[2], 1 - keep2
        for keep, own, longer in ((keep1[nearest], ahead[1][nearest], seen[2]), (keep0, ahead[0], seen[1][nearest])):
            fixed = np.where(longer, keep * own + (1 - keep) * fixed, own)
            left = np.where(longer, (1 - keep) * left, 0)
        self.fixed, self.open, self.own = (x.astype(np.float32) for x in (fixed, left, ahead[2]))


def _levels(codes: np.ndarray, n: np.ndarray, node: np.ndarray, taken: np.ndarray) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """For one bit of the bytes, from the longest context to the branch's own: its estimate for each
    code, the share that keeps it, and whether it was seen; then the first code and the weighted
    log probability of each node at the branch."""
    levels, below, first = [], None, None
    for depth in range(DEPTH, BRANCH - 1, -1):
        longer = first
        _, first, at = np.unique(codes >> (8 * (DEPTH + 1 - depth)) << 8 | node, return_index=True, return_inverse=True)
        zeros, ones = (np.bincount(at, n * x, len(first)) for x in (1 - taken, taken))
        weighted, keep = _estimate(zeros, ones), np.ones(len(first))
        if longer is not None:
            weighted, keep = _weigh(weighted, np.bincount(at[longer], below, len(first)))
        levels.append((((ones + 0.5) / (zeros + ones + 1))[at], keep[at], (zeros + ones > 0)[at]))
        below = weighted
    return levels, first, below


def _bit_nodes(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Node of the code tree and branch taken there, for each of the eight bits of each byte."""
    symbols = codes & 255
    for bit in range(8):
        yield (256 + symbols) >> (8 - bit), (symbols >> (7 - bit)) & 1


def weigh_branches(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability that whole branches, given as distinct codes and their counts, assign to
    each two-byte context and node."""
    nodes, found = [], []
    for node, taken in _bit_nodes(codes):
        _, first, weighted = _levels(codes, n, node, taken)
        nodes.append(codes[first] >> (8 * (DEPTH - 1)) << 8 | node[first])
        found.append(weighted)
    distinct, at = np.unique(np.concatenate(nodes), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(found), len(distinct))


def price_codes(codes: np.ndarray, n: np.ndarray, trunk: Trunk) -> np.ndarray:
    """Log10 probability of each code's byte after its context; the codes make up whole branches."""
    row, price = np.searchsorted(trunk.contexts, codes >> (8 * (DEPTH - 1))), np.zeros(len(codes))
    for node, taken in _bit_nodes(codes):
        one, seen = 0.5, False
        for own, keep, some in _levels(codes, n, node, taken)[0]:
            one, seen = np.where(seen, keep * own + (1 - keep) * one, own), some
        one = trunk.fixed[row, node] + trunk.open[row, node] * np.where(seen, one, trunk.own[row, node])
        price += np.log10(np.where(taken, one, 1 - one))
    return price


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of sorted rows (key, n), cut between branches."""
    codes, n = np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        codes, n = np.r_[codes, batch.column(0).to_numpy()], np.r_[n, batch.column(1).to_numpy()]
        if len(codes) >= WEIGHED_ROWS:
            branch = codes >> (8 * (DEPTH + 1 - BRANCH))
            cut = int(np.searchsorted(branch, branch[-1]))
            if cut:
                yield codes[:cut], n[:cut]
                codes, n = codes[cut:], n[cut:]
    if len(codes):
        yield codes, n


def _context_prices(counts: DataFrame) -> DataFrame:
    """(key, price) of each context and byte in ``counts`` (key, n), seen in training or not."""
    branch = F.shiftright("key", 8 * (DEPTH + 1 - BRANCH))
    branches = counts.repartition(branch).sortWithinPartitions("key")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _whole_branches(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, weigh_branches(codes, n))], ["node", "below"])

    short = F.shiftright("key", 8 * (DEPTH - 1)) * 256 + F.col("key") % 256
    seen = counts.groupBy(short.alias("code")).agg(F.sum("n").alias("n")).toArrow()
    below = branches.mapInArrow(weigh, "node long, below double").groupBy("node").agg(F.sum("below").alias("below")).toArrow()
    trunk = counts.sparkSession.sparkContext.broadcast(Trunk(
        *(seen[c].to_numpy() for c in ("code", "n")), *(below[c].to_numpy() for c in ("node", "below"))))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _whole_branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(price_codes(codes, n, trunk.value))], ["key", "price"])

    return branches.mapInArrow(price, "key long, price double")


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts (keys, numbers) in order, with the sums of their numbers."""
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _add(parts: list[tuple[np.ndarray, np.ndarray]], part: tuple[np.ndarray, np.ndarray]) -> None:
    """Keep one more part; small ones are summed up before they take much room."""
    parts.append(part)
    if sum(len(keys) for keys, _ in parts[1:]) > max(len(parts[0][0]), TALLIED_ROWS):
        parts[:] = [_tally(parts)]


def _trained(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with how often they occur where ``train`` is set."""
    found, n = np.unique(keys[train], return_counts=True)
    others = np.unique(keys[~train])
    return _tally([(found, n), (others, np.zeros(len(others), np.int64))])


def _ask(block: pa.Table) -> pa.Table:
    """Distinct words and contexts of a block with their number in its training texts."""
    words, contexts = ([(np.zeros(0, _U), np.zeros(0, np.int64))] for _ in range(2))
    train = block["train"].combine_chunks().to_numpy(zero_copy_only=False).astype(bool)
    for first, data, offsets in text_slices(block["text"].combine_chunks(), SLICE_BYTES):
        flags = train[first:first + len(offsets) - 1]
        starts, ends, firsts = word_spans(data, offsets)
        _add(words, _trained(hash_spans(data, starts, ends), np.repeat(flags, np.diff(firsts))))
        _add(contexts, _trained(context_codes(data, offsets)[0], np.repeat(flags, np.diff(offsets) + 1)))
    tables = []
    for context, parts in ((False, words), (True, contexts)):
        keys, n = _tally(parts)
        tables.append(pa.table({"block": np.full(len(keys), block["block"][0].as_py()), "context": np.full(len(keys), context),
                                "key": keys.view(np.int64), "n": n}))
    return pa.concat_tables(tables)


def _average(*scores: np.ndarray) -> np.ndarray:
    """Log10 of the mean of probabilities given by their log10."""
    return np.logaddexp.reduce([x * np.log(10) for x in scores]) / np.log(10) - np.log10(len(scores))


def _judge(texts: pa.Table, answers: pa.Table, ended: int, smoothed: int) -> pa.Table:
    """Numbers of tokens, and log10 probabilities under the word model and the average of all, of a
    block's texts.  ``ended`` training texts had an end token; ``smoothed`` divides the words' counts."""
    context = answers["context"].to_numpy()
    keys, values = answers["key"].to_numpy().view(_U), answers["value"].to_numpy()
    lists = []
    for part in (np.flatnonzero(~context), np.flatnonzero(context)):
        part = part[np.argsort(keys[part])]
        lists.append((keys[part], values[part]))
    (words, n), (codes, price) = lists
    parts = [np.zeros((4, 0))]
    for _, data, offsets in text_slices(texts["text"].combine_chunks(), SLICE_BYTES):
        starts, ends, firsts = word_spans(data, offsets)
        count = n[np.searchsorted(words, hash_spans(data, starts, ends))] if len(starts) else np.zeros(0)
        count = np.insert(count, firsts[1:], ended)
        found, begins = context_codes(data, offsets)
        # a token's bytes reach up to the next token; those before the first word belong to it
        order, tokens = np.arange(len(begins)), np.diff(firsts) + 1
        first = firsts[:-1] + order
        places = np.insert(starts + np.repeat(order, tokens - 1), firsts[1:], begins + np.diff(offsets))
        places[first] = begins
        by_word = np.log10(count + 1) - np.log10(smoothed)
        by_context = np.add.reduceat(price[np.searchsorted(codes, found)], places)
        base, tree, both = (np.add.reduceat(x, first) for x in (by_word, by_context, _average(by_word, by_context)))
        parts.append(np.stack([tokens, np.add.reduceat(count > 0, first, dtype=np.int64), base,
                               _average(base, tree, both) if ended else tree]))
    tokens, known, base, score = np.concatenate(parts, axis=1)
    return pa.table({"id": texts["id"], "train": texts["train"], "n_tokens": tokens.astype(np.int64),
                     "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", train: str = "train") -> DataFrame:
    """(key, train, n_tokens, n_known, train_tokens, base_score, score) for every row; rows whose
    ``train`` column is true are what both models learn from."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).alias("text"))
    total, ended = (x or 0 for x in rows.agg(F.sum(F.octet_length("text")), F.count_if("train")).first())
    deal = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(total // BLOCK_BYTES + 1))
    rows = rows.withColumn("block", deal)
    asked = stage(rows.groupBy("block").applyInArrow(_ask, "block long, context boolean, key long, n long"))
    words, contexts = asked.where("not context"), asked.where("context")
    counts = words.groupBy("key").agg(F.sum("n").alias("n"))
    seen, vocabulary = (x or 0 for x in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    tokens = seen + ended
    smoothed = tokens + vocabulary + (ended > 0) + 1
    words = words.select("block", "context", "key", F.sum("n").over(W.partitionBy("key")).cast("double").alias("value"))
    prices = _context_prices(stage(contexts.groupBy("key").agg(F.sum("n").alias("n"))))
    contexts = contexts.join(prices, "key").select("block", "context", "key", F.col("price").alias("value"))

    kind = rows.schema["id"].dataType.simpleString()
    judged = stage(rows.groupBy("block").cogroup(words.unionByName(contexts).groupBy("block")).applyInArrow(
        lambda texts, answers: _judge(texts, answers, ended, smoothed),
        f"id {kind}, train boolean, n_tokens long, n_known long, base_score double, score double"))
    return judged.select(F.col("id").alias(key), "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
