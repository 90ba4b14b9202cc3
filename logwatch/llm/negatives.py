"""Hard negatives of anchors: rows of other labels that are close, but not as close as the anchor's own label.

Rows are dealt to shards and every shard answers all anchors from an inverted index over the
dimensions of its vectors.  The index leaves out a vector's last dimensions where their norm is too
small to bring any anchor to the threshold.  Partial scores are added up list by list, pairs whose
remaining norms cannot reach the threshold are dropped, and the threshold falls until the windows
of an anchor are full.  Scores are sums of whole numbers, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.llm.rows import saved

SCALE = 256
ROWS = 2**15       # most rows of a shard
SMALL = 2**11      # rows that are worth a shard of their own
PAIRS = 2**21      # scores held at a time
GROUP = 8          # dimensions of one list
FALL = 0.75        # of each threshold to the one before
LEAST = 0.05       # of the greatest score possible; below it everything is scored


class NormIndex:
    """Inverted lists over groups of dimensions, in order of falling weight."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.starts = list(range(0, vectors.shape[1], GROUP)) or [0]
        self.rest = self.rests(self.vectors)

    def rests(self, ordered: np.ndarray) -> np.ndarray:
        """Norms of what is left of each vector from the start of every list on, and 0 at the end."""
        energy = np.add.reduceat(np.square(ordered), self.starts, axis=1) if ordered.shape[1] else np.zeros((len(ordered), 1))
        left = np.sqrt(np.cumsum(energy[:, ::-1], 1)[:, ::-1])
        return np.concatenate([left, np.zeros((len(left), 1))], 1) * (1 + 1e-9)

    def hold(self, threshold: float, norm: float) -> None:
        """Index every vector up to the list from which on its rest cannot reach the threshold with a query of ``norm``."""
        lists = (self.rest[:, :-1] * norm >= threshold).sum(1)
        self.at = np.argsort(-lists, kind="stable")
        self.lists = lists[self.at]
        self.sizes = [int((self.lists > g).sum()) for g in range(len(self.starts))]
        self.threshold = threshold
        self.held = self.vectors[self.at[:self.sizes[0]]]
        self.held_rest = self.rest[self.at[:self.sizes[0]]]

    def reach(self, query: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector and score of all pairs that reach the threshold."""
        ends = [*self.starts[1:], query.shape[1]]
        score = np.zeros((len(query), self.sizes[0]))
        for g, n in enumerate(self.sizes):
            score[:, :n] += query[:, self.starts[g]:ends[g]] @ self.held[:n, self.starts[g]:ends[g]].T
        alive = np.zeros(score.shape, bool)
        for g in range(1, len(self.starts) + 1):  # vectors held up to list g
            part = slice(self.sizes[g] if g < len(self.starts) else 0, self.sizes[g - 1])
            alive[:, part] = score[:, part] + rest[:, g, None] * self.held_rest[None, part, g] >= self.threshold
        row, col = np.nonzero(alive)
        score = score[row, col]
        for g in range(1, len(self.starts)):  # the lists left out, for pairs still open
            late = np.flatnonzero(self.lists[col] <= g)
            for k in range(0, len(late), PAIRS // GROUP):
                some = late[k:k + PAIRS // GROUP]
                score[some] += np.einsum("kd,kd->k", query[row[some], self.starts[g]:ends[g]],
                                         self.held[col[some], self.starts[g]:ends[g]])
            keep = np.ones(len(row), bool)
            keep[late] = score[late] + rest[row[late], g + 1] * self.held_rest[col[late], g + 1] >= self.threshold
            row, col, score = row[keep], col[keep], score[keep]
        sure = score >= self.threshold
        return row[sure], self.at[col[sure]], score[sure]


def _first(group: np.ndarray, score: np.ndarray, match: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, smaller matches first among equals."""
    by = np.lexsort((match, -score, group))
    start = np.flatnonzero(np.r_[True, group[by][1:] != group[by][:-1]]) if len(by) else np.empty(0, int)
    place = np.arange(len(by)) - np.repeat(start, np.diff(np.r_[start, len(by)]))
    return by[place < k]


def fill_windows(index: NormIndex, ids: np.ndarray, labels: np.ndarray, query: np.ndarray, own: np.ndarray, label: np.ndarray,
                 same: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query row, window, vector and score of the ``k`` best vectors in every window of every query.

    ``low`` and ``high`` bound the scores of each window.  Vectors have the query's label if ``same``,
    else another one; the query's own row is never taken.
    """
    query = query[:, index.order]
    rest = index.rests(query)
    top = float(rest[:, 0].max(initial=0) * index.rest[:, 0].max(initial=0))
    thresholds = [top * FALL**n for n in range(100) if FALL**n > LEAST] if top > 0 else []
    open_, out = np.arange(len(query)), []
    for threshold in [*thresholds, -np.inf]:
        ready = open_[high[open_].max(1) >= threshold]
        if not len(ready):
            continue
        index.hold(threshold, float(rest[ready, 0].max()))
        full = []
        step = max(1, PAIRS // max(1, index.sizes[0]))
        for part in (ready[n:n + step] for n in range(0, len(ready), step)):
            row, point, score = index.reach(query[part], rest[part])
            fit = ((labels[point] == label[part][row]) == same) & (ids[point] != own[part][row])
            row, point, score = row[fit], point[fit], score[fit]
            done, found = np.ones(len(part), bool), []
            for w in range(low.shape[1]):
                inside = (score >= low[part, w][row]) & (score <= high[part, w][row])
                done &= (np.bincount(row[inside], minlength=len(part)) >= k) | (low[part, w] >= threshold)
                best = np.flatnonzero(inside)
                best = best[_first(row[best], score[best], ids[point[best]], k)]
                found.append((part[row[best]], np.full(len(best), w), point[best], score[best]))
            done |= threshold == -np.inf
            full.append(part[done])
            out += [tuple(column[done[np.searchsorted(part, rows[0])]] for column in rows) for rows in found]
        open_ = np.setdiff1d(open_, np.concatenate(full))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, int),) * 3 + (np.empty(0),)


def _numbers(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in batches])


def _matrix(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([b.column(name).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(b.num_rows, -1)
                           for b in batches])


def _answer(same: bool, k: int):
    """Best rows of each shard for every query; a shard's own rows come before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own, index = None, [], None
        for whole in batches:
            keys = np.stack([whole.column(c).to_numpy() for c in ("size", "shard", "query")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                part = whole.slice(start, end - start)
                if tuple(keys[start][:2]) != shard:
                    shard, own, index = tuple(keys[start][:2]), [], None
                if not keys[start][2]:
                    own.append(part)
                    continue
                if index is None:
                    ids, labels, index = _numbers(own, "id"), _numbers(own, "label"), NormIndex(_matrix(own, "vector"))
                asked = _numbers([part], "id")
                row, window, point, score = fill_windows(
                    index, ids, labels, _matrix([part], "vector"), asked, _numbers([part], "label"), same,
                    _matrix([part], "low"), _matrix([part], "high"), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[row]), pa.array(window.astype(np.int64)), pa.array(ids[point]), pa.array(score.astype(np.int64))],
                    ["anchor", "window", "match", "score"])
    return run


def best_in_windows(rows: DataFrame, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor``, ``window``, ``match``, ``score`` and ``place`` of the ``k`` best rows in each window of each query.

    Rows have ``id``, ``label``, ``vector`` and ``size``; queries have ``low`` and ``high`` as well, one number for
    each window.
    """
    count = rows.count()
    tasks = rows.sparkSession.sparkContext.defaultParallelism * 2
    shards = max(-(-count // ROWS), min(tasks, -(-count // SMALL)), 1)
    none = F.array().cast("array<double>")
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    columns = ["size", "shard", "query", "id", "label", "vector", "low", "high"]
    dealt = (rows.select("*", home.alias("shard"), F.lit(0).alias("query"), none.alias("low"), none.alias("high")).select(columns)
             .unionByName(queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                         F.lit(1).alias("query")).select(columns)))
    filled = rows.select("size", home.alias("shard")).distinct()
    found = (dealt.join(F.broadcast(filled), ["size", "shard"])  # a row for each shard
             .repartition("size", "shard").sortWithinPartitions("size", "shard", "query").select(columns)
             .mapInArrow(_answer(same, k), "anchor long, window long, match long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "match")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(df: DataFrame, anchors: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = SCALE) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    Every number x of a vector becomes floor(``scale`` * x), and a score is the inner product with the
    anchor.  An anchor's positives are the ``positives`` best other rows of its label.  For each of them
    the ``negatives`` best rows of other labels are returned whose score is ``low`` to ``high`` hundredths
    of the positive's, as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Equal scores go to the smaller id.

    Rows without an id, label or vector, or with null or non-finite numbers, take no part; vectors meet only
    others of their length.  Of several rows with one id the one with the smallest label, then vector, counts.
    ``anchors`` is a condition on the columns of ``df``.
    """
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(row_id).isNotNull() & F.col(label).isNotNull() & v.isNotNull() & ~bad
    rows = saved(df.where(usable).select(F.col(row_id).cast("long").alias("id"), F.struct(
        F.col(label).cast("long").alias("label"), F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("size")), "scaled-vectors")
    asking = rows.where("asks").drop("asks")
    rows = rows.drop("asks")
    whole = asking.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = saved(best_in_windows(rows, whole, True, positives), "positives")
    # Windows of an anchor in the order of its positives; an absent one holds nothing.
    scores = near.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("scores"))
    bound = lambda share, up: F.array(*[F.coalesce(F.expr(f"{'ceil' if up else 'floor'}(scores[{n}] * {share} / 100)").cast("double"),
                                                   F.lit(float("inf") if up else float("-inf"))) for n in range(1, positives + 1)])
    windows = asking.join(scores, F.col("id") == F.col("anchor")).select(
        *asking.columns, bound(low, True).alias("low"), bound(high, False).alias("high"))
    far = best_in_windows(rows, windows, False, negatives)
    pairs = near.select("anchor", F.col("place").alias("at"), F.col("match").alias("positive_id"), F.col("score").alias("positive_score"))
    return (far.withColumn("at", F.col("window") + 1).join(pairs, ["anchor", "at"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").cast("int").alias("rank"),
                    F.col("match").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
