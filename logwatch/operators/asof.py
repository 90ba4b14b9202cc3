"""The latest fact known at a time, and the next row of a key, without one task per key.

Keys are worked on in time chunks (see ``ordered``): a window looks inside a chunk, and a small
table of one row per key and chunk carries on what earlier or later chunks hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.operators.ordered import CHUNK_SECONDS, place, time_chunk


def _key_order(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*[F.col("__at").getField(k) for k in keys]).orderBy("__at.__chunk")


def latest_before(rows: DataFrame, facts: DataFrame, keys: Sequence[str], row_time: str, fact_order: Column, fact: Column,
                  out: str, fact_time: str, inclusive: bool = True, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Adds ``out``: the latest ``fact`` of the row's key at or before its time (``inclusive``), or before it.

    ``keys`` and the time columns name columns of both tables; ``fact_order`` decides between facts and begins
    with ``fact_time``.  Rows without an earlier fact get null, and null keys are equal.
    """
    asked = rows.select(place(keys, time_chunk(row_time, chunk_seconds)).alias("__at"), F.col(row_time).alias("__time"),
                        F.lit(1 if inclusive else 0).alias("__turn"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("__row"))
    known = facts.select(place(keys, time_chunk(fact_time, chunk_seconds)).alias("__at"), F.col(fact_time).alias("__time"),
                         F.lit(0 if inclusive else 1).alias("__turn"),
                         F.struct(fact_order.alias("order"), fact.alias("fact")).alias("__fact"))
    both = asked.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("__at").orderBy("__time", "__turn", "__fact.order").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("__inside", F.last("__fact", ignorenulls=True).over(so_far))
    # Only facts fill the small table, but chunks that hold questions have their place in it too.
    chunks = both.groupBy("__at").agg(F.max_by(
        "__fact", F.when(F.col("__fact").isNotNull(), F.struct("__time", "__fact.order"))).alias("__newest"))
    earlier = _key_order(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("__at", F.last("__newest", ignorenulls=True).over(earlier).alias("__carried"))
    return (inside.where(F.col("__row").isNotNull()).join(carried, "__at")
            .select("__row.*", F.coalesce("__inside", "__carried").getField("fact").alias(out)))


def next_row(rows: DataFrame, keys: Sequence[str], time_col: str, value: Column, out: str,
             chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Adds ``out``: ``value`` of the key's next row in time, null for the last.  Times differ within a key."""
    placed = rows.withColumn("__at", place(keys, time_chunk(time_col, chunk_seconds))).withColumn("__value", value)
    inside = placed.withColumn("__next", F.lead(F.struct("__value")).over(Window.partitionBy("__at").orderBy(time_col)))
    chunks = placed.groupBy("__at").agg(F.min_by(F.struct("__value"), time_col).alias("__first"))
    following = chunks.select("__at", F.lead("__first").over(_key_order(keys)).alias("__following"))
    return (inside.join(following, "__at").withColumn(out, F.coalesce("__next", "__following").getField("__value"))
            .drop("__at", "__value", "__next", "__following"))
