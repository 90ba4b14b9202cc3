"""Text quality from learned subword vectors.

Every word, every run of characters in it and every immediate repeat of a word has a learned
vector in a hashed table.  A text is the average of its vectors, and a softmax layer over it
gives the probability of good quality.  Vectors and layer are trained together by stochastic
gradient descent.  The layer is linear, so a word's share of the score is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from logwatch.llm.words import WordSums, labelled_sample, ngrams, sigmoid, slices, with_scores

BUCKETS = 2**17
LENGTHS = (2, 3, 4)
DIMENSIONS = 10
SAMPLE_ROWS = 5_000  # labelled documents learned from
EPOCHS = 12
RATE = 1.0
REPEAT = "\N{CLOCKWISE OPEN CIRCLE ARROW}"  # stands for a word that repeats the one before it


def tokens(text: str) -> list[str]:
    words = text.split()
    return words + [REPEAT for a, b in zip(words, words[1:]) if a == b]


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of words and the table rows of their features."""
    whole = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in words), np.int64)
    owners, rows = [np.arange(len(words))], [whole]
    for _, owner, hashed in ngrams(words, LENGTHS):
        owners.append(owner)
        rows.append((hashed % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(rows)


class QualityModel:
    """``weight`` of each table row for good against bad quality."""

    def __init__(self, weight: np.ndarray, bias: float) -> None:
        self.weight, self.bias = weight, bias

    def _values(self, words: list[str]) -> np.ndarray:
        owner, rows = features(words)
        return np.stack([np.bincount(owner, self.weight[rows], len(words)), np.bincount(owner, minlength=len(words))], 1)

    def scorer(self):
        sums = WordSums(self._values)

        def score(texts: list[str]) -> list[np.ndarray]:
            total, count = sums(map(tokens, texts)).T
            return [sigmoid(total / np.maximum(count, 1) + self.bias)]
        return score


def descend(docs: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = RATE) -> QualityModel:
    """Trains on ``(rows, shares, label)``: the table rows of a text, their share of its features, and 0 or 1."""
    random = np.random.default_rng(7)
    table = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    for step, k in enumerate(np.concatenate([random.permutation(len(docs)) for _ in range(epochs)])):
        rows, shares, label = docs[k]
        now = rate * (1 - step / (epochs * len(docs)))
        mean = shares @ table[rows]
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = layer @ error
        layer -= now * np.outer(mean, error)
        bias -= 0.1 * now * error
        table[rows] -= now * len(rows)**0.5 * shares[:, None] * back
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel(table @ difference, float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, wanted: Column, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns from at most ``rows`` labelled documents whose id meets ``wanted``; without any, all texts score 0.5."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(features(tokens(t))[1], return_counts=True) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r.astype(np.int32) for r, _ in found], pa.list_(pa.int32())),
                                              pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32())),
                                              batch.column("label").cast("int32")], ["rows", "counts", "label"])

    sample = labelled_sample(docs, labels, doc_id, text, label, wanted, rows, "quality")
    table = sample.mapInArrow(counted, "rows array<int>, counts array<int>, label int").toArrow()
    docs_ = [(r.values.to_numpy(), r_n / r_n.sum(), int(y.as_py() > 0))
             for r, n, y in zip(*table.columns) if len(r_n := n.values.to_numpy())]
    return descend(docs_) if docs_ else QualityModel(np.zeros(BUCKETS), 0.0)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", name: str = "quality") -> DataFrame:
    """Adds the probability of good quality to every row; null and empty texts get the score of no features."""
    return with_scores(df, model, text, {name: "double"})
