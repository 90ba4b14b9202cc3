"""Find benchmark items inside documents by containment.

An item counts as found when a document holds at least ``threshold`` of the item's distinct
word shingles, however long the document is.  Items are partitioned by size, and each item is
represented by its smallest shingle hashes.  A document can lack at most a share
``1 - threshold`` of an item's shingles, so a signature one longer than that share of the
partition's largest size always meets the document: the search misses nothing.  Documents that
hold a signature hash are then compared with the item shingle by shingle.  One scan of the documents
serves both steps: it looks up the hash of every shingle and compares the words where an item has it.
Only such shingles leave the scan; the texts themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.llm.rows import saved

SHINGLE = 5
THRESHOLD = 0.8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _hashed(w: Column, i: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(w, i + k) for k in range(n)])


def _joined(w: Column, i: Column, n: int) -> Column:
    return F.concat_ws(" ", *[F.get(w, i + k) for k in range(n)])


def _runs(w: Column, n: int, one) -> Column:
    """``one(words, start, n)`` of every run of ``n`` words; null if there is none."""
    return F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: one(w, i, n)))


def _of_words(text: Column, runs) -> Column:
    """``runs(words)``, with the words bound once and not once a run; an empty array instead of null."""
    return F.coalesce(F.get(F.transform(F.array(words(text)), runs), F.lit(0)), F.array())


def item_shingles(text: Column, one) -> Column:
    """Shingles of an item: runs of five words, or all its words if it has fewer."""
    return _of_words(text, lambda w: F.coalesce(*[_runs(w, n, one) for n in range(SHINGLE, 0, -1)]))


def text_shingles(docs: DataFrame, text: str, lengths: list[int]) -> DataFrame:
    """``_key``, ``_run``, ``_hash``: runs of each of ``lengths`` words in every text, with their hash.

    A run is a struct of five words.  The last words are null in shorter runs, which also end each text; hashes
    and joined words leave nulls out.
    """
    w = F.col("_words")
    runs = [F.arrays_zip(*[F.slice(w, k + 1, F.size(w) if k < n else F.lit(0)).alias(f"word{k}") for k in range(SHINGLE)])
            for n in lengths]
    return (docs.select(text_key(F.col(text)).alias("_key"), words(F.col(text)).alias("_words"))
            .select("_key", F.explode(F.concat(*runs)).alias("_run")).withColumn("_hash", F.xxhash64("_run.*")))


def shingle_lengths(items: DataFrame, text: str) -> list[int]:
    """The lengths of the items' shingles: at most five numbers, and only five where no item is shorter."""
    length = F.least(F.size(words(F.col(text))), F.lit(SHINGLE)).alias("n")
    return sorted(r.n for r in items.select(length).where("n > 0").distinct().collect()) or [SHINGLE]


def text_key(text: Column) -> Column:
    """Identity of a text: copies share it, whatever their ids."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def item_signatures(items: DataFrame, item_id: str, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """``_item``, ``_hash``: the smallest shingle hashes of each item, as many as its size partition needs."""
    hashes = F.array_sort(F.array_distinct(item_shingles(F.col(text), _hashed)))
    sized = items.select(F.col(item_id).alias("_item"), hashes.alias("_all")).where(F.size("_all") > 0)
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("_all").cast("double"))))
    length = F.floor((1 - threshold) * largest + 1e-9).cast("int") + 1
    return sized.select("_item", F.explode(F.slice("_all", F.lit(1), length)).alias("_hash"))


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``text_key``, ``item_id``, ``containment`` of every distinct text that holds an item.

    An item of fewer than five words is found where its words follow one another.  Texts without
    words hold nothing, items without words are found nowhere, and null texts count as empty.  Items
    that share an id are searched one by one, and the largest containment stays.
    """
    signatures = item_signatures(items, item_id, item_text, threshold).distinct()
    both = lambda w, i, n: F.struct(_hashed(w, i, n).alias("hash"), _joined(w, i, n).alias("words"))
    wanted = (items.select(F.col(item_id).alias("_id"), text_key(F.col(item_text)).alias("_of"),
                           F.array_distinct(item_shingles(F.col(item_text), both)).alias("_all")).distinct()
              .select("_id", "_of", F.size("_all").alias("_size"), F.posexplode("_all").alias("_at", "_shingle")))
    signed = F.col("_id").eqNullSafe(F.col("_item")) & (F.col("_shingle.hash") == F.col("_hash"))
    wanted = saved(wanted.join(signatures, signed, "left")
                   .select("_id", "_of", "_size", "_at", "_shingle.*", F.col("_hash").isNotNull().alias("_signs")), "benchmark-shingles")
    hashes = wanted.select(F.col("hash").alias("_hash")).distinct()
    held = (text_shingles(docs, text, shingle_lengths(items, item_text)).join(hashes, "_hash", "left_semi")
            .select("_key", F.concat_ws(" ", "_run.*").alias("words")).join(wanted, "words")
            .select("_key", "_id", "_of", "_size", "_at", "_signs").distinct())
    share = F.count(F.lit(1)) / F.col("_size")
    return (held.groupBy("_key", "_id", "_of", "_size").agg(share.alias("_share"), F.bool_or("_signs").alias("_candidate"))
            .where(F.col("_candidate") & (F.col("_share") >= threshold))
            .groupBy(F.col("_key").alias("text_key"), F.col("_id").alias("item_id"))
            .agg(F.max("_share").alias("containment")))


def contaminated_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``containment`` of every document that holds an item."""
    found = saved(find_items(docs, items, text), "benchmark-matches")
    return (docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"))
            .join(found, "text_key").select("doc_id", "item_id", "containment"))


def without_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were."""
    found = saved(find_items(docs, items, text).select("text_key").distinct(), "benchmark-matches")
    return docs.join(found, text_key(docs[text]) == found["text_key"], "left_anti")
