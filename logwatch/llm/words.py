"""Values of texts that are sums over their words, with each distinct word worked out once a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.llm.rows import packed, saved, shared, unpacked

SLICE = 256          # texts held as Python strings at a time
REMEMBERED = 400_000  # words a task remembers before it starts anew


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordSums:
    """Sums of ``values(words)`` (one row of numbers a word) over the words of texts."""

    def __init__(self, values: Callable[[list[str]], np.ndarray], distinct: bool = False) -> None:
        self.values, self.distinct = values, distinct
        self.numbers, self.known = _Numbers(), None

    def __call__(self, texts: Iterable[Iterable[str]]) -> np.ndarray:
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.known = _Numbers(), None
        before = len(self.numbers)
        ids = [np.fromiter(map(self.numbers.__getitem__, set(t) if self.distinct else t), np.int64) for t in texts]
        fresh = list(self.numbers)[before:]
        if fresh or self.known is None:
            new = self.values(fresh)
            self.known = new if self.known is None else np.concatenate([self.known, new])
        return np.array([self.known[i].sum(0) for i in ids])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def ngrams(words: list[str], lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the character n-grams of ``<word>``: the number of the word and a 64-bit hash."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in marked])
    for n in lengths:
        starts = max(0, len(codes) - n + 1)
        hashed = np.full(starts, n, np.uint64)
        for k in range(n):
            hashed = (hashed ^ codes[k:k + starts]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        inside = owner[:starts] == owner[n - 1:][:starts]
        yield n, owner[:starts][inside], hashed[inside]


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, wanted: Column,
                    rows: int, name: str) -> DataFrame:
    """``text``, ``label`` of at most ``rows`` labelled documents, picked by the hash of their id.

    ``wanted`` says which ids may be learned from.  Null texts and null labels are left out; of an id
    with several labels the largest counts.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id)
             .agg(F.max(label).alias("label")).where(wanted))
    picked = saved(known.orderBy(F.xxhash64(doc_id), doc_id).limit(rows), f"{name}-picked")
    return saved(docs.select(F.col(doc_id), F.col(text).alias("text")).where("text IS NOT NULL")
                 .join(F.broadcast(picked), doc_id)  # at most ``rows`` ids
                 .select("text", "label").repartition(16), f"{name}-sample")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def with_scores(df: DataFrame, model, text: str, columns: dict[str, str]) -> DataFrame:
    """Adds what ``model.scorer()`` makes of every whole text: one array for each of ``columns`` (name: type).

    Null texts are scored as empty ones.  Added columns replace input columns of the same name.
    """
    sent = shared(df.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = sent.value.scorer()
        for batch in slices(batches):
            scores = scorer([t or "" for t in batch.column("_text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, scores)], ["row", *added])

    added = {f"_{name}": kind for name, kind in columns.items()}
    rows = packed(df).withColumn("_text", F.col("row").getField(text))
    schema = rows.select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema
    return unpacked(rows.mapInArrow(run, schema), df.columns, **{name: F.col(f"_{name}") for name in columns})
