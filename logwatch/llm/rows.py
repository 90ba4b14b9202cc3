"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.session import materialize, new_work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, parts: int) -> Column:
    """Fold of a row for held-out tests: crc32 of its id as text, modulo ``parts`` (a null id: of nothing)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return materialize(df, new_work_dir(df.sparkSession, name))


def packed(df: DataFrame) -> DataFrame:
    """Every input column inside one struct ``row``, so that added columns cannot clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The packed columns again with the added ones; an added column replaces one of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in added]
    return df.select(*kept, *[v.alias(k) for k, v in added.items()])


def numbered(df: DataFrame, group: list[str], chunk: list[str], order: list[str], name: str) -> DataFrame:
    """Adds a gapless 0-based number within ``group``, in the order of ``chunk`` then ``order``.

    Rows are numbered within their chunk and moved by the counts of earlier chunks, so a group
    of any size is spread over as many tasks as it has chunks.
    """
    keys = group + chunk
    before = Window.partitionBy(*group).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_at", F.row_number().over(within)).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_at") - 1).drop("_at", "_start"))


def shared(spark: SparkSession, value):
    """A model of bounded size sent once to every executor."""
    return spark.sparkContext.broadcast(value)
