"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring.  A row belongs to the shard of the next point
clockwise of its key's hash.  A shard that has reached its capacity lets further keys continue
clockwise to the next shard with room.  Capacities add up to the number of rows, so shard
sizes differ by one row at most, while only the overflow leaves its home shard.

The ring is cut into a fixed number of cells.  The rows of a cell are counted on Spark, and the
walk round the ring works on those counts alone; few cells are divided between shards.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.rows import numbered, packed, saved, unpacked

CELL_BITS = 13  # 8,192 cells
POINTS = 64     # virtual nodes of a shard


def ring_owners(spark: SparkSession, shards: int, points: int = POINTS) -> list[int]:
    """The home shard of every cell: the owner of the next virtual node clockwise.

    A shard's points depend on its number alone, so one more shard takes over some cells and
    leaves the others where they are.
    """
    at = spark.range(shards * points).select(
        F.shiftrightunsigned(F.xxhash64(F.lit("point"), "id"), 64 - CELL_BITS).alias("cell"),
        F.floor(F.col("id") / points).alias("shard")).groupBy("cell").agg(F.min("shard").alias("shard"))
    point = {r.cell: r.shard for r in at.collect()}
    owners, owner = [0] * 2**CELL_BITS, point[min(point)]
    for cell in reversed(range(2**CELL_BITS)):
        owner = point.get(cell, owner)
        owners[cell] = owner
    return owners


def bounded_loads(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Pieces ``(cell, from, to, shard)``: rows numbered from (included) to to (excluded) of a cell go to the shard."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    pieces, over = [], []

    def place(cell: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, room[shard])
        if taken:
            pieces.append((cell, start, start + taken, shard))
            room[shard] -= taken
        return start + taken

    for cell in sorted(counts):
        start = place(cell, 0, counts[cell], owners[cell])
        if start < counts[cell]:
            over.append((cell, start))
    for cell, start in over:
        step = cell
        while start < counts[cell]:
            step = (step + 1) % len(owners)
            start = place(cell, start, counts[cell], owners[step])
            if step == cell:  # a shard whose points all fell on cells of others is reached last
                for shard in range(shards):
                    start = place(cell, start, counts[cell], shard)
    return pieces


def shard_rows(df: DataFrame, key: list[str], shards: int = 16) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    Rows of one key share a cell of the ring; a key with more rows than a shard has room for is
    spread over the next shards.  Null keys are a key like any other.  Added columns replace
    input columns of the same name; an empty table stays empty.
    """
    spark, columns = df.sparkSession, df.columns
    rows = saved(packed(df).select(
        "row", F.shiftrightunsigned(F.xxhash64(*[F.col("row").getField(k) for k in key]), 64 - CELL_BITS)
        .cast("int").alias("_cell"),
        F.shiftrightunsigned(F.xxhash64(*[F.col("row").getField(k) for k in key]), 40 - CELL_BITS)
        .bitwiseAND(4095).alias("_part"),
        F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_id")), "shard-rows")
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    pieces = bounded_loads(counts, ring_owners(spark, shards), shards)
    by_cell = defaultdict(list)
    for p in pieces:
        by_cell[p[0]].append(p)
    homes = spark.createDataFrame([(cell, own[0][3] if len(own) == 1 else -1) for cell, own in by_cell.items()],
                                  "_cell int, shard int")
    cut = [p for own in by_cell.values() if len(own) > 1 for p in own]
    placed = rows.join(F.broadcast(homes), "_cell")  # at most a row for each cell of the ring
    if cut:
        ranges = spark.createDataFrame(cut, "_cell int, _from long, _to long, _shard int")
        ranks = (numbered(placed.where("shard < 0").select("_cell", "_part", "_task", "_id"),
                          ["_cell"], ["_part", "_task"], ["_id"], "_rank")
                 .join(F.broadcast(ranges), "_cell").where("_rank >= _from AND _rank < _to").select("_id", "_shard"))
        placed = (placed.where("shard >= 0").unionByName(
            placed.where("shard < 0").join(ranks, "_id").withColumn("shard", F.col("_shard")).drop("_shard")))
    slots = numbered(placed, ["shard"], ["_task"], ["_id"], "slot")
    return unpacked(slots, columns, shard=F.col("shard"), slot=F.col("slot"))
