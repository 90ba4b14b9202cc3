"""Generated rows sized by a table: one seeded random pair per agent event, widened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwatch.sources.files import read_table
from logwatch.sources.generated import random_pairs, widen_pairs

SEED = 42


def pairs_for_rows(table: DataFrame, seed: int = SEED) -> DataFrame:
    """f0..f4 for as many rows as ``table`` has (its values are not used)."""
    n = table.count()
    return widen_pairs(random_pairs(table.sparkSession, n, seed))


def random_pairs_widened(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_for_rows(read_table(spark, data_dir, "agent_events").select())


def print_rows(df: DataFrame, n: int = 20) -> None:
    """Console output of a result (the first ``n`` rows)."""
    df.show(n, truncate=False)
