"""Near-duplicate embeddings by small-world graphs, one for each shard.

Distinct vectors are dealt to shards.  A task builds the graph of its shard and then reads every
vector as a query, in batches, so it holds one shard and one batch.  Beams start wide enough to
pass an audit against an exact search, links are verified in double precision, and linked
vectors are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.llm.components import connected_components, star_edges
from logwatch.llm.rows import packed, saved, unpacked
from logwatch.llm.small_world import SmallWorld

THRESHOLD = 0.9
SHARDS = 8        # at least
NUMBERS = 2**23   # vector components that a shard holds, about; larger tables have more shards
BEAM = 16
AUDITED = 512   # vectors of a shard, and slightly moved copies of them, whose exact links the search must find
RECALL = 0.995
SLACK = 1e-3    # what single precision may lose
BLOCK = 1_024


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)


def audited_beam(graph: SmallWorld, unit: np.ndarray, least: float) -> int:
    """The first beam width, doubled from ``BEAM``, that finds enough of the exact links of some queries.

    Queries are stored vectors, whose matches with themselves do not count, and copies of them moved
    half-way to the edge of what links, as vectors of other shards are: these have links even where
    the shard has no near copies.
    """
    rng = np.random.default_rng(2)
    some = rng.permutation(len(unit))[:AUDITED]
    aside = rng.normal(size=(len(some), unit.shape[1]))
    aside -= np.einsum("kd,kd->k", aside, unit[some])[:, None] * unit[some]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    angle = np.arccos(np.clip(least, -1, 1)) / 2
    moved = np.cos(angle) * unit[some] + np.sin(angle) * aside
    moved /= np.linalg.norm(moved, axis=1, keepdims=True)
    asked, own = np.concatenate([unit[some], moved]), np.concatenate([some, np.full(len(some), -1)])
    links = lambda row, point: int((own[row] != point).sum())
    exact, width = 0, BEAM
    for part in np.array_split(np.arange(len(asked)), len(asked) // 64 + 1):
        row, point = np.nonzero(asked[part] @ unit.T >= least)
        exact += links(part[row], point)
    while width < len(unit) and links(*graph.within(asked, least, width)) < RECALL * exact:
        width *= 2
    return width


def _search(least: float):
    """Links and link counts from rows sorted by shard, with the shard's own vectors before the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own, graph = None, [], None
        for whole in batches:
            keys = np.stack([whole.column(c).to_numpy() for c in ("size", "shard", "query")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if tuple(keys[start][:2]) != shard:
                    shard, own, graph = tuple(keys[start][:2]), [], None
                if not keys[start][2]:
                    own.append(whole.slice(start, end - start))
                    continue
                if graph is None:
                    ids, copies = (np.concatenate([b.column(c).to_numpy() for b in own]) for c in ("id", "copies"))
                    unit = np.concatenate([_rows(b) for b in own])
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    graph = SmallWorld(unit)
                    width = audited_beam(graph, unit, least)
                for at in range(start, end, BLOCK):
                    batch = whole.slice(at, min(BLOCK, end - at))
                    asked, query = batch.column("id").to_numpy(), _rows(batch)
                    query /= np.linalg.norm(query, axis=1, keepdims=True)
                    row, point = graph.within(query, least - SLACK, width)
                    sure = np.concatenate([np.einsum("kd,kd->k", query[row[k:k + 2**16]], unit[point[k:k + 2**16]]) >= least
                                           for k in range(0, len(row), 2**16)] or [np.empty(0, bool)])
                    row, point = row[sure], point[sure]
                    apart = asked[row] != ids[point]
                    row, point = row[apart], point[apart]
                    found = np.bincount(row, copies[point], len(asked)).astype(np.int64)
                    a, b = star_edges(asked[row], ids[point])
                    some = found > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([a, asked[some]])), pa.array(np.concatenate([b, asked[some]])),
                         pa.array(np.concatenate([np.zeros(len(a), np.int64), found[some]]))], ["a", "b", "n"])
    return run


def shard_count(distinct: DataFrame) -> int:
    """Shards that keep what one task holds the same however many vectors there are."""
    numbers = distinct.agg(F.sum(F.size("vector"))).first()[0] or 0
    return max(SHARDS, -(-numbers // NUMBERS))


def link_vectors(df: DataFrame, vec_id: str, vector: str, threshold: float = THRESHOLD, shards: int | None = None) -> DataFrame:
    """Adds ``n_links``, ``component_id`` and ``kept`` to every row.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``, ``component_id`` is the
    smallest id reached by links, and ``kept`` marks the row of that id.  Vectors that are null, empty
    or zero, or hold null or non-finite numbers, link with nothing, and vectors of different lengths
    not with each other.  Rows without an id take part, but give a component no id unless all its
    rows lack one; then ``kept`` is false.  Added columns replace input columns of the same name.
    ``shards`` is worked out from the size of the table if not given.
    """
    columns = df.columns
    v = F.col("row").getField(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = saved(packed(df).select("row", F.when(usable, v).alias("vector"), F.monotonically_increasing_id().alias("number")),
                 "vectors")
    mine = F.col("row").getField(vec_id)
    distinct = saved(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"),
                                                                            F.min(mine).alias("least"))
                     .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    shards = shards or shard_count(distinct)
    asked = distinct.select("id", "vector", "copies", F.size("vector").alias("size"))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = (asked.select("*", home.alias("shard"), F.lit(0).alias("query")).unionByName(
        asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("query"))))
    filled = asked.select("size", home.alias("shard")).distinct()
    found = saved(dealt.join(F.broadcast(filled), ["size", "shard"])  # a row for each shard
                  .repartition("size", "shard").sortWithinPartitions("size", "shard", "query")
                  .mapInArrow(_search(threshold), "a long, b long, n long"), "vector-links")
    links = found.where("a = b").groupBy(F.col("a").alias("node_")).agg(F.sum("n").alias("links"))
    roots = connected_components(found.where("a <> b"))
    grouped = saved(distinct.join(roots, F.col("id") == F.col("node"), "left").join(links, F.col("id") == F.col("node_"), "left")
                    .select("vector", "least", F.coalesce("root", "id").alias("root"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "vector-groups")
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component"))
    known = grouped.join(smallest, "root").select(F.col("vector").alias("_vector"), "links", "component")
    joined = rows.join(known, F.col("vector") == F.col("_vector"), "left")
    component = F.when(F.col("vector").isNull(), mine).otherwise(F.col("component"))
    return unpacked(joined, columns, n_links=F.coalesce("links", F.lit(0)).cast("long"), component_id=component,
                    kept=F.coalesce(mine == component, F.lit(False)))
