"""Seeded random rows generated in parallel.

Row ``i`` of a generated table is a pure function of ``(seed, i)`` (a 64-bit
hash), so the same size and seed give the same rows at any parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_int(seed: int, slot: int, low: int, high: int):
    """A uniform integer in [low, high] from row id, seed and slot."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(slot)), F.lit(span)) + F.lit(low)).cast("int")


def random_pairs(spark: SparkSession, n: int, seed: int, low: int = 1, high: int = 49,
                 partitions: int | None = None) -> DataFrame:
    """f0, f1: ``n`` pairs of independent uniform integers in [low, high]."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return ids.select(uniform_int(seed, 0, low, high).alias("f0"), uniform_int(seed, 1, low, high).alias("f1"))


def widen_pairs(pairs: DataFrame) -> DataFrame:
    """(f0, f1) -> (f0, f1, f0, f1, 0)."""
    return pairs.select("f0", "f1", F.col("f0").alias("f2"), F.col("f1").alias("f3"),
                        F.lit(0).cast("int").alias("f4"))
