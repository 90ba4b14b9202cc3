"""Jobs that apply the text operators to whole tables: ``job(spark, data_dir) -> DataFrame``.

Held-out folds follow the crc32 of a document's id, so every run learns from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.context_tree import score_texts
from logwatch.llm.decontamination import contaminated_documents
from logwatch.llm.language import predict_language, train_language
from logwatch.llm.main_text import extract_main_text, train_labeller
from logwatch.llm.mixing import mix_sources
from logwatch.llm.quality import score_quality, train_quality
from logwatch.llm.resampling import resample
from logwatch.llm.rows import fold, word_count
from logwatch.llm.sharding import shard_rows
from logwatch.llm.simhash import near_duplicates
from logwatch.llm.suffixes import without_repeated_strings
from logwatch.llm.toxicity import score_toxicity, train_toxicity
from logwatch.llm.vectors import link_vectors
from logwatch.sources.files import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its shingles found."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_quality(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return score_quality(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return link_vectors(vectors, "vec_id", "embedding").select("vec_id", "n_links", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    return predict_language(docs.select("doc_id", "text"), train_language(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when its source is mixed to its target."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, F.col("size"), F.col("source"), ["doc_id", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, ["doc_id"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the documents outside the held-out tenth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 10) == 0
    return score_texts(docs, "text", ~held_out, "lang").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, "doc_id", "text").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much their words resemble the benchmark's, with every document's weight and score."""
    return resample(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that earlier documents hold in strings of 50 bytes, and a hash of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_strings(docs, texts=False).select(
        F.col("id").alias("doc_id"), "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
