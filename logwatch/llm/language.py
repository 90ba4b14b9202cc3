"""Language of a text by its words, and by parts of words where a word is unknown.

A known word counts by its log frequency in each language.  An unknown word falls back to its
longest character n-grams that were seen in training, then to shorter ones.  The language with
the greatest sum over the whole text wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.llm.rows import saved
from logwatch.llm.words import WordSums, ngrams, slices, with_scores

LENGTHS = (5, 4, 3, 2, 1)
BUCKETS = 2**17
ROWS_PER_LANGUAGE = 4_000  # documents learned from
LEAST_COUNT = 3            # times a word must occur in them to be known
UNKNOWN = "und"
EDGES = ".,;:?!\"'()[]{}<>#%&*~^_=-…«»“”„’‘¿¡/\\|$@+0123456789"


def normal(word: str) -> str:
    return word.lower().strip(EDGES)


def log_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log frequencies of rows of counts by language; what a language lacks has the same one in all of them."""
    return np.log(counts / np.maximum(totals, 1) + 0.1 / max(1, totals.max())).astype(np.float32)


class LanguageModel:
    """Log frequencies by language of words and of hashed n-grams.

    ``totals`` are each language's words, ``words`` the counts of known ones, ``parts`` for each length
    the counts by bucket of the n-grams of all words.
    """

    def __init__(self, languages: list[str], totals: np.ndarray, words: dict[str, np.ndarray],
                 parts: dict[int, np.ndarray]) -> None:
        self.languages = languages
        self.rows = {w: k for k, w in enumerate(words)}
        self.words = log_shares(np.array(list(words.values()), float).reshape(-1, len(languages)), totals)
        self.seen = {n: part.sum(1) > 0 for n, part in parts.items()}
        self.parts = {n: log_shares(part, part.sum(0)) for n, part in parts.items()}

    def _values(self, words: list[str]) -> np.ndarray:
        plain = [normal(w) for w in words]
        values = np.zeros((len(words), len(self.languages)), np.float32)
        row = np.fromiter((self.rows.get(w, -1) for w in plain), np.int64, len(plain))
        values[row >= 0] = self.words[row[row >= 0]]
        left = np.array([k for k, w in enumerate(plain) if w and row[k] < 0], np.int64)
        for n, owner, hashed in ngrams([plain[k] for k in left], LENGTHS):
            bucket = (hashed % np.uint64(BUCKETS)).astype(np.int64)
            fits = self.seen[n][bucket] & ~values[left[owner]].any(1)
            owner, bucket = owner[fits], bucket[fits]
            count = np.bincount(owner, minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(owner, self.parts[n][bucket, k], len(left))
                values[left[count > 0], k] = (total / np.maximum(count, 1))[count > 0]
        return values

    def scorer(self):
        sums = WordSums(self._values)

        def score(texts: list[str]) -> list[list]:
            total = sums(t.split() for t in texts).astype(float)
            best, names, shares = total.argmax(1), [], []
            chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            for text, k, p in zip(texts, best, chance):
                known = any(map(str.isalpha, text))
                names.append(self.languages[k] if known else UNKNOWN)
                shares.append(float(p) if known else 0.0)
            return [names, shares]
        return score


class NoLanguage:
    """What is known without training rows: nothing."""

    def scorer(self):
        return lambda texts: [[UNKNOWN] * len(texts), [0.0] * len(texts)]


def train_language(docs: DataFrame, wanted: Column, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                   rows: int = ROWS_PER_LANGUAGE) -> LanguageModel | NoLanguage:
    """Learns from at most ``rows`` documents of each non-null language among those that meet ``wanted``.

    Documents are picked by the hash of their id.  Rows without text or language teach nothing.  Only
    words seen ``LEAST_COUNT`` times are known as such; n-grams are counted over all words.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in slices(batches):
            for name, body in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts.setdefault(name, Counter()).update(filter(None, map(normal, body.split())))
        for name, words in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(words), pa.string()), pa.array(list(words), pa.string()),
                                              pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, own = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            weight = batch.column("n").to_numpy()
            for n, owner, hashed in ngrams(batch.column("word").to_pylist(), LENGTHS):
                cell, at = np.unique(own[owner] * BUCKETS + (hashed % np.uint64(BUCKETS)).astype(np.int64), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[cell // BUCKETS], pa.string()), pa.array(np.full(len(cell), n, np.int32)),
                     pa.array((cell % BUCKETS).astype(np.int32)),
                     pa.array(np.bincount(at, weight[owner], len(cell)).astype(np.int64))], ["lang", "length", "bucket", "n"])

    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & wanted)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = saved(usable.select(F.col(lang).alias("lang"), F.col(doc_id).alias("id")).distinct()
                   .withColumn("at", F.row_number().over(order)).where(F.col("at") <= rows).select("lang", "id"),
                   "language-picked")
    sample = (usable.select(F.col(lang).alias("lang"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
              .join(picked, ["lang", "id"], "left_semi").select("lang", "text"))
    words = saved(sample.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word")
                  .agg(F.sum("n").alias("n")), "language-words")
    totals = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()}
    if not totals:
        return NoLanguage()
    place, known = {name: k for k, name in enumerate(totals)}, {}
    for name, word, n in zip(*(c.to_pylist() for c in words.where(F.col("n") >= LEAST_COUNT).toArrow().columns)):
        known.setdefault(word, np.zeros(len(place)))[place[name]] = n
    parts = {n: np.zeros((BUCKETS, len(place)), np.float32) for n in LENGTHS}
    cells = (words.mapInArrow(cut, "lang string, length int, bucket int, n long").groupBy("length", "lang", "bucket")
             .agg(F.sum("n").alias("n")).toArrow())  # at most ``BUCKETS`` rows for each language and length
    own = np.array([place[name] for name in cells.column("lang").to_pylist()], np.int64)
    length, bucket, n = (cells.column(c).to_numpy() for c in ("length", "bucket", "n"))
    for k in LENGTHS:
        parts[k][bucket[length == k], own[length == k]] = n[length == k]
    return LanguageModel(list(totals), np.array(list(totals.values()), float), known, parts)


def predict_language(df: DataFrame, model: LanguageModel | NoLanguage, text: str = "text", name: str = "lang_pred",
                     score: str = "score") -> DataFrame:
    """Adds the language of every whole text and its probability; texts without letters are ``und`` with 0."""
    return with_scores(df, model, text, {name: "string", score: "double"})
