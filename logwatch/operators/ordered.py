"""Running counts and earlier maxima in a time order, without one task per key.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, and a global order sends the whole table there.  These operators split
the order into fixed time chunks instead:

1. inside each (key, chunk) a window gives the part of the answer from the
   same chunk;
2. per (key, chunk) an aggregate (combined map-side) gives the chunk totals;
3. a window over the small chunk table adds the totals of earlier chunks.

The chunk table has one row per key and chunk, so its size follows the time
span, not the row count.  A hot key is spread over as many tasks as it has
chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000

# Width of a time chunk.  A key's rows inside one chunk meet in one task: ten
# seconds of even the busiest machine stays small, while the chunk table (one row
# per key and busy chunk) is never larger than the input.
CHUNK_SECONDS = 10


def time_chunk(time_col: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(chunk_seconds * _MICROS))


def place(keys: Sequence[str], chunk: Column) -> Column:
    """A row's key and time chunk as one struct.

    Structs are equal also where fields are null, so a plain join on them matches null keys and
    reuses the partitioning of a window over them.
    """
    return F.struct(*keys, chunk.alias("__chunk"))


def exclusive_running_count(df: DataFrame, keys: Sequence[str], time_col: str,
                            order: Sequence[Column], out: str,
                            flag: Column | None = None, descending: bool = False,
                            chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``out``: how many rows of the same key (those where ``flag`` holds, if
    given) come strictly before each row.

    ``order`` is the full row order inside a key; its first term must be
    ``time_col`` (descending when ``descending``).  Rows that tie on every term of
    ``order`` are counted in some fixed but unspecified order.
    """
    keys = list(keys)
    ones = flag.cast("long") if flag is not None else F.lit(1).cast("long")
    d = df.withColumn("__at", place(keys, time_chunk(time_col, chunk_seconds))).withColumn("__one", ones)
    within_w = Window.partitionBy("__at").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__within", F.coalesce(F.sum("__one").over(within_w), F.lit(0)))
    totals = d.groupBy("__at").agg(F.sum("__one").alias("__total"))
    chunk_order = F.col("__at.__chunk").desc() if descending else F.col("__at.__chunk").asc()
    before_w = (Window.partitionBy(*[F.col("__at").getField(k) for k in keys]).orderBy(chunk_order)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("__at", F.coalesce(F.sum("__total").over(before_w), F.lit(0)).alias("__offset"))
    return (d.join(offsets, "__at")
            .withColumn(out, (F.col("__offset") + F.col("__within")).cast("long"))
            .drop("__at", "__one", "__within", "__offset"))


def prior_max(df: DataFrame, arrival_col: str, value_col: str, out: str,
              chunk_seconds: int = 60) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over all rows whose ``arrival_col``
    is strictly smaller (null for the first arrivals).

    This is the running maximum an event-time watermark is built from when rows
    arrive in ``arrival_col`` order; rows that arrive together do not see each
    other.  Rows are first reduced to one per distinct arrival time.
    """
    per_arrival = (df.groupBy(arrival_col).agg(F.max(value_col).alias("__m"))
                   .withColumn("__chunk", time_chunk(arrival_col, chunk_seconds)))
    within_w = (Window.partitionBy("__chunk").orderBy(arrival_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    per_arrival = per_arrival.withColumn("__within", F.max("__m").over(within_w))
    chunk_max = per_arrival.groupBy("__chunk").agg(F.max("__m").alias("__cm"))
    # One row per chunk of the arrival span: small and bounded by the time range.
    before_w = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.withColumn("__before", F.max("__cm").over(before_w)).drop("__cm")
    marks = (per_arrival.join(chunk_prior, "__chunk", "left")
             .select(arrival_col, F.greatest("__within", "__before").alias(out)))
    return df.join(marks, arrival_col, "left")
