"""From raw documents to training shards.

Toxic documents go, one document of each near-duplicate group stays, documents that hold
benchmark items go, sources are mixed to their target weights, and the mix is dealt into
shards.  Each stage takes what the one before it kept, written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.decontamination import without_items
from logwatch.llm.mixing import mix_sources
from logwatch.llm.rows import fold, saved, word_count
from logwatch.llm.sharding import shard_rows
from logwatch.llm.simhash import one_of_each_group
from logwatch.llm.toxicity import score_toxicity, train_toxicity
from logwatch.sources.files import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; the model learns from labels of four fifths of the ids."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_toxicity(rows, model, name="toxicity").where("toxicity < 0.5").select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicate texts."""
    return one_of_each_group(docs, "doc_id", "text")


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; a document of no words stays out."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
    mixed = mix_sources(rows, word_count(F.col("text")), F.col("source"), ["doc_id", "text"])
    return (mixed.where("taken > 0")
            .select("row", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))))
            .select("row.*"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` in it."""
    return shard_rows(docs, ["doc_id"])


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what a stage keeps is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
