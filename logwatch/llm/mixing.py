"""Mix sources to target weights with hash thresholds.

Each source gets a budget of words.  Whole repeats of a source are taken while its budget
allows; what is left of the budget is filled by the documents whose hash lies below a
threshold.  The threshold comes from histograms of words by source and hash bucket: the
bucket where the budget runs out is split again into finer buckets, so nothing is sorted and
only one bucket of each source is looked at more closely.  The same rows give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwatch.llm.rows import saved, unpacked

BITS = 12    # 4,096 buckets a level
LEVELS = 3   # a final bucket holds one part in 2**36 of a source


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order (null last) take the weights in turn and share the total of all
    sizes.  No target exceeds ``max_repeats`` times its source; what is above is shared among the
    others by weight.  With sources ordered by the level at which they reach their limit, running
    sums give the level that the rest would share; it holds where it is not above the next limit.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(weights)), ((F.row_number().over(ranked) - 1) % len(weights) + 1).cast("int"))
    limits = (sizes.withColumn("_weight", weight.cast("double"))
              .withColumn("_limit", max_repeats * F.col("source_size").cast("double"))
              .withColumn("_full_at", F.col("_limit") / F.col("_weight")))
    everything = Window.partitionBy()
    earlier = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything)
    return (limits.withColumn("_level", left / weight_left)
            .withColumn("target", F.least("_limit", F.coalesce(level, F.col("_full_at")) * F.col("_weight")))
            .select("source", "source_size", "target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned(F.col("_hash"), 64 - BITS * (level + 1)).bitwiseAND(2**BITS - 1)


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash prefix below which documents are taken on top of the whole repeats."""
    state = budgets.withColumn("_prefix", F.lit(0).cast("long")).withColumn("_left", F.col("_rest"))
    for level in range(LEVELS):
        s = state.select(F.col("source").alias("_source"), "_prefix", "_left")
        inside = (F.shiftrightunsigned(F.col("_hash"), 64 - BITS * level) == F.col("_prefix")) if level else F.lit(True)
        hist = (rows.join(s, F.col("source").eqNullSafe(F.col("_source")) & inside)
                .groupBy("source", "_prefix", "_left", _bucket(level).alias("_bucket"))
                .agg(F.sum("size").alias("_words")))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        edge = (hist.withColumn("_upto", upto)
                .where((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("_words") < F.col("_left")))
                .select("source", (F.col("_prefix") * 2**BITS + F.col("_bucket")).alias("_prefix"),
                        (F.col("_left") - F.col("_upto") + F.col("_words")).alias("_left"), "_words"))
        state = saved(edge, "mix-edge")
    whole = (2 * F.col("_left") >= F.col("_words")).cast("long")
    return state.select("source", (F.col("_prefix") + whole).alias("_threshold"))


def mix_sources(df: DataFrame, size: Column, source: Column, key: list[str],
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` (words taken, repeats counted) to every row.

    ``key`` names the columns whose hash decides which documents fill the last part of a budget.
    Null sources form one source of their own; nulls in the key hash like any value; rows of size
    0 take nothing; rows alike in all key columns are taken together.  A source of no words has
    target 0.  Added columns replace input columns of the same name; an empty table stays empty.
    """
    columns = df.columns
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), size.alias("size"),
                     source.alias("source"), F.xxhash64(*key).alias("_hash"))
    slim = saved(rows.select("source", "size", "_hash"), "mix-sizes")
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    repeats = F.floor(F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)) + 1e-9)
    budgets = saved(targets.withColumn("_repeats", repeats)
                    .withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_repeats") * F.col("source_size"))),
                    "mix-budgets")
    bounds = _thresholds(slim, budgets.where("_rest > 0").select("source", "_rest"))
    plan = saved(budgets.alias("b").join(bounds.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")), "left")
                 .select(F.col("b.source").alias("_from"), "source_size", "target", "_repeats",
                         F.coalesce("_threshold", F.lit(0)).alias("_threshold")), "mix-plan")
    extra = (F.shiftrightunsigned(F.col("_hash"), 64 - BITS * LEVELS) < F.col("_threshold")).cast("long")
    mixed = rows.join(plan, F.col("source").eqNullSafe(F.col("_from")))
    return unpacked(mixed, columns, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                    taken=F.col("size") * (F.col("_repeats") + extra))
