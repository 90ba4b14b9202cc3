"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has a bit for every position that is set in more than half of a text's shingle
hashes.  To find fingerprints a few bits apart, the 32 two-bit segments of each are mapped to
their bit counts.  The Manhattan distance of two such vectors never exceeds the number of
differing bits, so near fingerprints lie in near grid cells: of eight bands of four segments, a
difference of up to four bits leaves four bands equal.  Fingerprints meet in the cells of every
four bands, are compared by Manhattan distance first, and then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.llm.components import connected_components, star_edges
from logwatch.llm.rows import packed, saved, unpacked

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLE = 4
DISTANCE = 4
BANDS = 8
BLOCK = 65_536

#: Bit counts of the four segments of each byte, and each byte's number in base 3.
_COUNTS = np.array([[bin(b >> s & 3).count("1") for s in (0, 2, 4, 6)] for b in range(256)])
_CODE = (_COUNTS @ [1, 3, 9, 27]).astype(np.uint8)
#: Manhattan distance between two band codes.
_APART = np.zeros((81, 81), np.uint8)
_APART[np.ix_(_CODE, _CODE)] = np.abs(_COUNTS[:, None] - _COUNTS[None]).sum(-1)

#: In a cell of more fingerprints than this, meeting at midpoints is cheaper than comparing.
CROWD = 2_048


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; a text without words has 0."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    pieces = zip(*(islice(words, k, None) for k in range(shingle))) if len(words) >= shingle else iter([words])
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, pieces))
    n, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), "<u8")):
        n += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text: str, shingle: int = SHINGLE) -> DataFrame:
    """The packed columns of ``df`` but its text, with their ``fingerprint``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(prints, pa.int64())], ["row", "fingerprint"])

    rows = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns if c != text]).alias("row"),
                     F.col(text).cast("binary").alias("_text"))
    return rows.mapInArrow(run, rows.drop("_text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint in the grid cell of each choice of half the bands."""
    choices = list(combinations(range(BANDS), BANDS - DISTANCE))
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        codes = _CODE[prints.view(np.uint8).reshape(-1, BANDS)].astype(np.int64)
        for number, bands in enumerate(choices):
            key = np.full(len(prints), number, np.int64)
            for band in bands:
                key = key * 256 + codes[:, band]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints)], ["cell", "fingerprint"])


def _star_batch(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    x, y = star_edges(np.concatenate(a), np.concatenate(b))
    return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within cells, from rows sorted by cell.

    Each row is compared with the next ``CROWD`` rows of its cell.  Fingerprints whose cell goes on
    beyond those come out linked to themselves, as a mark.
    """
    cells, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        seen = len(cells)
        cells = np.concatenate([cells, batch.column("cell").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        codes = _CODE[prints.view(np.uint8).reshape(-1, BANDS)]
        first, gap, a, b = np.arange(len(cells)), 0, [], []
        while gap < CROWD and len(first):
            gap += 1
            first = first[first < len(cells) - gap]
            first = first[cells[first] == cells[first + gap]]
            new = first[first + gap >= seen]
            new = new[_APART[codes[new], codes[new + gap]].sum(1) <= DISTANCE]
            near = new[np.bitwise_count((prints[new] ^ prints[new + gap]).view(np.uint64)) <= DISTANCE]
            a.append(prints[near])
            b.append(prints[near + gap])
        yield _star_batch(a, b)
        if len(first):
            marked = np.unique(np.concatenate([prints[first], prints[first + gap]]))
            yield pa.RecordBatch.from_arrays([pa.array(marked), pa.array(marked)], ["a", "b"])
        cells, prints = cells[-CROWD:], prints[-CROWD:]


def _midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every value within half the distance of each fingerprint."""
    flips = np.array([sum(1 << k for k in bits) for n in range(DISTANCE // 2 + 1)
                      for bits in combinations(range(64), n)], np.uint64).view(np.int64)
    for batch in batches:
        for value in batch.column("a").to_numpy():
            yield pa.RecordBatch.from_arrays([pa.array(value ^ flips), pa.array(np.full(len(flips), value))],
                                             ["cell", "fingerprint"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints with a common midpoint, from rows sorted by midpoint."""
    last_cell, last = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([last_cell, batch.column("cell").to_numpy()])
        prints = np.concatenate([last, batch.column("fingerprint").to_numpy()])
        same = cells[1:] == cells[:-1]
        yield _star_batch([prints[:-1][same]], [prints[1:][same]])
        last_cell, last = cells[-1:], prints[-1:]


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values at most four bits apart.

    Links that follow from others may be left out; components are those of all near pairs.
    """
    cells = prints.mapInArrow(_cells, "cell long, fingerprint long")
    found = saved(cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
                  .mapInArrow(_compare, "a long, b long").distinct(), "fingerprint-links")
    crowded = found.where("a = b").select("a")
    middle = crowded.mapInArrow(_midpoints, "cell long, fingerprint long")
    return found.where("a <> b").unionByName(middle.repartition("cell").sortWithinPartitions("cell", "fingerprint")
                                             .mapInArrow(_meet, "a long, b long"))


def near_duplicates(df: DataFrame, row_id: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """The columns of ``df`` but its text, with ``fingerprint`` (signed), ``near_group`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, ``near_group`` names the group also where ids repeat.
    Texts without words have fingerprint 0 and are linked like any other.  Null ids belong to groups
    but are never their smallest id, unless all ids of the group are null.  Added columns replace
    input columns of the same name; an empty table stays empty.
    """
    columns = [c for c in df.columns if c != text]
    rows = saved(with_fingerprints(df, text, shingle), "fingerprints")
    ids = rows.groupBy("fingerprint").agg(F.min(F.col("row").getField(row_id)).alias("_least"))
    roots = connected_components(near_fingerprints(rows.select("fingerprint").distinct()))
    grouped = saved(ids.join(roots, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "_least", F.coalesce("root", "fingerprint").alias("near_group")), "groups")
    least = grouped.groupBy("near_group").agg(F.min("_least").alias("component_id"))
    groups = grouped.join(least, "near_group").select(F.col("fingerprint").alias("_print"), "near_group", "component_id")
    joined = rows.join(groups, F.col("fingerprint") == F.col("_print"))
    return unpacked(joined, columns, fingerprint=F.col("fingerprint"), near_group=F.col("near_group"),
                    component_id=F.col("component_id"))


def one_of_each_group(df: DataFrame, row_id: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """One row of each near-duplicate group, with the columns of ``df``.

    The row with the smallest id stays (nulls last); among rows that share it, the first by the hash
    of its text, and of rows alike in both, one.  Texts are moved once, when the kept rows are told.
    """
    mark = F.struct(F.col(row_id).isNull().alias("none"), F.col(row_id).alias("id"), F.xxhash64(text).alias("hash"))
    groups = near_duplicates(df.select(mark.alias("mark"), F.col(row_id).alias("id"), F.col(text).alias("text")),
                             "id", "text", shingle)
    marks = groups.groupBy("near_group", "mark").agg(F.count(F.lit(1)).alias("alike"))
    kept = saved(marks.groupBy("near_group").agg(F.min(F.struct("mark", "alike")).alias("best"))
                 .select(F.col("best.mark").alias("mark"), F.col("best.alike").alias("alike")), "kept-rows")
    rows = packed(df).withColumn("mark", F.struct(*[
        v.alias(k) for k, v in (("none", F.col("row").getField(row_id).isNull()), ("id", F.col("row").getField(row_id)),
                                ("hash", F.xxhash64(F.col("row").getField(text))))]))
    single = rows.join(kept.where("alike = 1").select("mark"), "mark", "left_semi")
    repeated = rows.join(kept.where("alike > 1").select("mark"), "mark", "left_semi").dropDuplicates(["mark"])
    return single.unionByName(repeated).select("row.*")
