"""Language identification: word first, then shorter and shorter character n-grams.

A known word counts with its log frequency in each language.  An unknown word backs off to its
longest character n-grams that the model knows.  The language with the highest total wins; its
score is its share of the total likelihood (0 to 1).

Text that is null or has no letter is ``und`` with score 0.  A model learned from no rows calls
every text ``und``.  Equal totals go to the first language by code point.  Repeated rows are
judged alike; other columns pass through ``identify`` unchanged unless they are called
``lang_pred`` or ``score``, which it replaces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_CACHE_NUMBERS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and n-grams, kept only for the languages that have them.

    Entry i of ``entries`` has the log frequencies ``logs[starts[i]:starts[i + 1]]`` in the languages
    ``where[...]`` of the same places; in every other language it has ``unseen[kind]``, where kind is 0
    for words and n for n-grams of n letters.  N-grams carry a leading ``n:``, so that they never meet a
    word."""

    languages: tuple[str, ...]
    entries: pa.Array
    starts: np.ndarray
    where: np.ndarray
    logs: np.ndarray
    unseen: np.ndarray
    longest: int


def learn(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
          texts_per_language: int = 2_000, longest: int = 5) -> LanguageModel:
    """Fit a model on a bounded sample of labelled rows.

    About ``texts_per_language`` rows of each language are taken by a hash of ``key``, so reruns
    agree.  Every word of the sample and every n-gram of it (1 to ``longest`` letters) counts."""
    rows = labelled.select(F.col(key).alias("k"), F.col(lang).alias("l"), F.col(text).alias("t"))
    rows = rows.where("l is not null and t is not null")
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        none = np.zeros(0, np.int64)
        return LanguageModel((), pa.array([], pa.string()), np.zeros(1, np.int64), none, none, np.zeros((longest + 1, 0)), longest)
    share = F.create_map(*(F.lit(x) for name, n in sizes.items()
                           for x in (name, int(min(1.0, texts_per_language / n) * 1_000_000))))
    sample = rows.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < share[F.col("l")])
    counted = (sample.select("l", "t").mapInArrow(_count_words, "l string, w string, n long")
                     .groupBy("l", "w").agg(F.sum("n").alias("n")))
    parts = (counted.mapInArrow(lambda batches: _count_grams(batches, longest), "l string, w string, n long")
                    .groupBy("l", "w").agg(F.sum("n").alias("n")))
    return _frequencies(counted.unionAll(parts), languages, longest)


def _frequencies(counts: DataFrame, languages: tuple[str, ...], longest: int) -> LanguageModel:
    """The model of these counts, with one added to each; n-grams are compared with those of their own
    length."""
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("l")) - 1
    kind = F.when(F.substring("w", 2, 1) == ":", F.substring("w", 1, 1)).otherwise("0")
    table = counts.select("w", number.cast("int").alias("l"), "n", kind.cast("int").alias("kind")).toArrow().combine_chunks()
    coded = table["w"].combine_chunks().dictionary_encode()
    at, place, times, kinds = (c.to_numpy() for c in (coded.indices, table["l"], table["n"], table["kind"]))
    sizes = np.zeros(len(coded.dictionary), np.int64)
    sizes[at] = kinds
    totals = np.zeros((longest + 1, len(languages)))
    np.add.at(totals, (kinds, place), times)
    totals += np.bincount(sizes, minlength=longest + 1)[:, None]
    order = np.argsort(at, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(at, minlength=len(sizes)))]
    logs = np.log((times + 1.0) / totals[kinds, place])
    return LanguageModel(languages, coded.dictionary, starts, place[order].astype(np.int32), logs[order].astype(np.float32),
                         -np.log(np.maximum(totals, 1)), longest)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(name, Counter()).update(_WORD.findall(text.lower()))
        yield _counted(counts)


def _count_grams(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for name, word, times in zip(*(c.to_pylist() for c in batch.columns)):
            found, padded = counts.setdefault(name, Counter()), f"<{word}>"
            for n in range(1, longest + 1):
                for i in range(len(padded) - n + 1):
                    found[f"{n}:{padded[i:i + n]}"] += times
        yield _counted(counts)


def _counted(counts: dict[str, Counter]) -> pa.RecordBatch:
    names = [name for name, found in counts.items() for _ in found]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([w for found in counts.values() for w in found], pa.string()),
         pa.array([n for found in counts.values() for n in found.values()], pa.int64())], ["l", "w", "n"])


class _Scorer:
    """Log frequencies of each word, remembered until the memory for them is full."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known = {word: i for i, word in enumerate(model.entries.to_pylist())}
        self.rows: dict[str, int] = {}
        self.most = max(10_000, _CACHE_NUMBERS // max(len(model.languages), 1))
        self.table = np.zeros((self.most, len(model.languages)))
        self.used = 1

    def add(self, words: list[str]) -> None:
        """Give each new word its row of ``table``; row 0 is for what holds no letter."""
        evidence, starts, kinds = [], [], []
        for word in words:
            letters = word if word.isalpha() else "".join(c for c in word if c.isalpha())
            self.rows[word] = self.used + len(starts) if letters else 0
            if letters:
                starts.append(len(evidence))
                kind, found = self.evidence(letters)
                kinds.append(kind)
                evidence += found
        if starts:
            sizes = np.diff([*starts, len(evidence)])
            self.table[self.used:self.used + len(starts)] = self.means(np.array(evidence, np.int64), sizes, np.array(kinds))
            self.used += len(starts)

    def means(self, evidence: np.ndarray, sizes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """For each word the mean log frequencies of its ``sizes`` entries, all of one kind; a word
        without entries says nothing."""
        model = self.model
        rows = np.where(sizes[:, None] > 0, model.unseen[kinds], 0.0)
        lengths = model.starts[evidence + 1] - model.starts[evidence]
        places = np.repeat(model.starts[evidence] - np.r_[0, np.cumsum(lengths)][:-1], lengths) + np.arange(lengths.sum())
        word = np.repeat(np.repeat(np.arange(len(sizes)), sizes), lengths)
        language = model.where[places]
        above = (model.logs[places] - model.unseen[np.repeat(np.repeat(kinds, sizes), lengths), language]) / sizes[word]
        np.add.at(rows, (word, language), above)
        return rows

    def evidence(self, word: str) -> tuple[int, list[int]]:
        """Kind and numbers of the entries whose mean speaks for the word."""
        known = self.known
        if word in known:
            return 0, [known[word]]
        padded = f"<{word}>"
        for n in range(min(self.model.longest, len(padded)), 0, -1):
            found = [known[g] for i in range(len(padded) - n + 1)
                     if (g := f"{n}:{padded[i:i + n]}") in known]
            if found:
                return n, found
        return 0, []

    def judge(self, text: str | None) -> tuple[str, float]:
        counts = Counter(_WORD.findall(text.lower())) if text else {}
        best, score, total, letters = UNDETERMINED, 0.0, 0.0, False
        words = list(counts)
        times = np.fromiter(counts.values(), float, len(words))
        for a in range(0, len(words), self.most // 2):
            part = words[a:a + self.most // 2]
            if self.used + len(part) >= self.most:
                self.rows.clear()
                self.used = 1
            self.add([w for w in part if w not in self.rows])
            at = np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))
            letters = letters or bool(at.any())
            total = total + times[a:a + len(part)] @ self.table[at]
        if letters and self.model.languages:
            first = int(np.argmax(total))
            best, score = self.model.languages[first], float(1 / np.exp(total - total[first]).sum())
        return best, score


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``lang_pred`` and ``score``; only
    the text column is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [scorer.judge(x.as_py()) for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*kept, "lang_pred", "score"])

    rows = docs.select(*kept, *([] if text in kept else [text]))
    place = rows.columns.index(text)
    schema = T.StructType([*rows.schema.fields[:len(kept)], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(judge, schema)
