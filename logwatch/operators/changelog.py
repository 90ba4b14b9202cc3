"""Changelogs of running counts, additions only, and counts with idle expiry.

An updating query emits a changelog: for a key whose count moves from c to
c + 1, a retraction ``(false, key, c)`` (when c > 0) and then an addition
``(true, key, c + 1)``.  Folding the changelog (additions minus retractions)
gives the final counts.

Counts per row come from chunked running counts (``operators.ordered``), so a
machine that sends a third of all events still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.operators.ordered import CHUNK_SECONDS, place


def arrival_order(time_col: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    return [F.col(time_col).asc(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def running_counts(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str] = (),
                   out: str = "cnt", idle: str | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the key's count including this row, in ``time_col`` order.

    With ``idle``, a row that comes more than ``idle`` after the key's previous row starts a new
    count.  ``carried`` continues earlier counts: ``keys``, ``cnt`` (the count so far) and
    ``last_time`` (the key's latest row).

    Rows are numbered within time chunks no longer than ``idle``, so a count can only start anew
    with the first row of a chunk: what earlier chunks add is worked out on one row per chunk.
    """
    keys = list(keys)
    width = F.lit(CHUNK_SECONDS * 1_000_000)
    if idle is not None:
        length = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {idle}"))
        width = F.greatest(F.lit(1), F.least(width, length))
    d = df.withColumn("__at", place(keys, F.floor(F.unix_micros(time_col) / width)))
    within = Window.partitionBy("__at").orderBy(*arrival_order(time_col, tiebreak))
    d = d.withColumn("__within", F.row_number().over(within))

    key = F.struct(*[F.col("__at").getField(k).alias(k) for k in keys])
    chunks = (d.groupBy("__at").agg(F.count(F.lit(1)).alias("__rows"), F.min(time_col).alias("__first"),
                                    F.max(time_col).alias("__last")).withColumn("__key", key))
    count, seen = F.lit(0), F.lit(None).cast("timestamp")
    if carried is not None:
        chunks = chunks.join(carried.select(F.struct(*keys).alias("__key"), F.col("cnt").alias("__count"),
                                            F.col("last_time").alias("__seen")), "__key", "left")
        count, seen = F.coalesce("__count", F.lit(0)), F.col("__seen")
    in_order = Window.partitionBy("__key").orderBy("__at.__chunk")
    before = F.sum("__rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("__before", count + F.coalesce(before, F.lit(0)))
    if idle is not None:
        previous = F.coalesce(F.lag("__last").over(in_order), seen)
        anew = previous.isNull() | (F.col("__first") > previous + F.expr(f"INTERVAL {idle}"))
        chunks = chunks.withColumn("__start", F.when(anew, F.col("__before")))
        start = F.max("__start").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        chunks = chunks.withColumn("__before", F.col("__before") - F.coalesce(start, F.lit(0)))
    return (d.join(chunks.select("__at", "__before"), "__at")
            .withColumn(out, (F.col("__before") + F.col("__within")).cast("long"))
            .drop("__at", "__within", "__before"))


def count_changelog(counted: DataFrame, keys: Sequence[str], cnt_col: str = "cnt") -> DataFrame:
    """is_add, keys, cnt: per counted row a retraction of the old count (if any) and an addition."""
    keys = list(keys)
    adds = counted.select(F.lit(True).alias("is_add"), *keys, F.col(cnt_col).alias("cnt"))
    rets = (counted.where(F.col(cnt_col) > 1)
            .select(F.lit(False).alias("is_add"), *keys, (F.col(cnt_col) - 1).alias("cnt")))
    return adds.unionByName(rets)


def additions_only(changelog: DataFrame) -> DataFrame:
    """Drop retractions and the flag: every new version of each row."""
    return changelog.where(F.col("is_add")).drop("is_add")


def carried_counts(counted: DataFrame, carried: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """New per-key state (keys, cnt, last_time): the last counted row of each key, else the old state."""
    keys = list(keys)
    new = counted.select(*keys, "cnt", F.col(time_col).alias("last_time"), F.lit(True).alias("new"))
    old = carried.select(*keys, "cnt", "last_time", F.lit(False).alias("new"))
    last = new.unionByName(old).groupBy(*keys).agg(
        F.max_by(F.struct("cnt", "last_time"), F.struct("new", "last_time", "cnt")).alias("s"))
    return last.select(*keys, "s.cnt", "s.last_time")


def without_idle(carried: DataFrame, newest: Column, idle: str) -> DataFrame:
    """Per-key state without the keys that had been idle longer than ``idle`` at the time ``newest``.

    Their next row starts a new count anyway, so no count changes as long as rows come in order.
    """
    return carried.where(F.col("last_time") >= newest - F.expr(f"INTERVAL {idle}"))
