"""Draws the documents that resemble a target text best, by hashed n-gram counts.

A feature is a run of words.  It falls into one of a fixed number of buckets, and a bucket's gain
is the logarithm of how much more common it is in the target than in the documents.  Documents are
drawn without replacement with probabilities that follow their summed gains: every score gets
Gumbel noise from a hash of the id, and the highest scores are taken.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.llm.rows import saved

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: Lower-cases A-Z and turns every byte outside words into a space; words are digits, letters and all beyond ASCII.
_PLAIN = bytes(b + 32 if chr(b) in string.ascii_uppercase else b if b >= 128 or chr(b) in string.digits + string.ascii_lowercase
               else 32 for b in range(256))


def _runs(n: int) -> regex.Pattern:
    """Runs of ``n`` words that single spaces separate, each from the start of a word to the end of one."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def _features(lengths: tuple[int, int], buckets: int):
    """Bucket numbers of all features of each text, and its number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [_runs(n) for n in range(lengths[0], lengths[1] + 1)]
        for batch in batches:
            words, found = [], []
            for text in batch.column(1):
                line = b" ".join((text.as_py() or "").encode().translate(_PLAIN).split())  # single spaces
                words.append(line.count(b" ") + 1 if line else 0)
                spans = chain.from_iterable(p.finditer(line, overlapped=True) for p in patterns)
                hashes = np.fromiter((crc32(m[0]) for m in spans), np.uint32)
                found.append((hashes % np.uint32(buckets)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(found, pa.binary())], ["id", "words", "features"])
    return run


def _bucket_sums(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                sums += np.bincount(np.frombuffer(row.as_py(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["bucket", "n"])
    return run


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in (features.select("features").mapInArrow(_bucket_sums(buckets), "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the documents."""
    s, t, size = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + size) / ((int(a) + 1) * (t + size))))
                     for a, b in zip(documents, target)], np.int64)


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_py(), "<u4") for row in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([int(gains[r].sum()) for r in rows], pa.int64())], ["id", "words", "n_features", "weight"])
    return run


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel number from the hash of the seed and the id, the same in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", lengths: tuple[int, int] = (1, 1),
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Features are runs of ``lengths[0]`` to ``lengths[1]`` words, repeats counted.  Of the documents with
    at least ``least_words`` words the best ``percent`` hundredths by score are drawn; they have a
    ``rank`` from 1, and it is null for all others.  Ties go to the smaller id, a null id comes first.
    Null and empty texts have no features and a weight of 0; repeated rows take part one by one.  Both
    tables may be empty.  The texts are read once; their bucket numbers are stored.
    """
    kinds = docs.schema[doc_id].dataType.simpleString()
    scan = _features(lengths, buckets)
    stored = saved(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
                   .mapInArrow(scan, f"id {kinds}, words long, features binary"), "features")
    aimed = target.select(F.lit(0).alias("id"), F.col(text).alias("text")).mapInArrow(scan, "id int, words long, features binary")
    gains = bucket_gains(_bucket_counts(stored, buckets), _bucket_counts(aimed, buckets))
    scored = (stored.mapInArrow(_weights(gains), f"id {kinds}, words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise(F.col("id"), seed))
              .withColumn("open", F.col("words") >= least_words))
    # Sorted in ranges over all tasks; a row's rank is its place in its range after the rows of earlier ranges.
    ordered = saved(scored.orderBy(F.desc("open"), F.desc("score"), "id", "weight", "n_features")
                    .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)), F.count_if("open")).collect())
    drawn = percent * sum(fit for _, _, fit in sizes) // 100
    starts, before = [], 0
    for p, n, _ in sizes:  # one row for each range
        starts.append((p, before))
        before += n
    starts = docs.sparkSession.createDataFrame(starts, "part long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(starts), "part")
            .select(F.col("id").alias(doc_id), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))
