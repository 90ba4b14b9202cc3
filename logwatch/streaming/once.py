"""Landing a stream of messages once each, with the offsets seen so far kept as ranges.

Brokers deliver some messages again, sometimes much later.  Offsets count up in a partition, so what has been
seen is a few ranges; they are kept in blocks of offsets, and a full block is one range.  A batch reads and
rewrites this small table instead of remembering every message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwatch.session import materialize
from logwatch.streaming.incremental import IncrementalJob, run_to_end

BLOCK = 65_536
PLACE = ("topic", "kafka_partition")
SEEN = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
                     T.StructField("block", T.LongType()), T.StructField("low", T.LongType()), T.StructField("high", T.LongType())])


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets with those that touch or overlap joined, block by block."""
    order = Window.partitionBy(*PLACE, "block").orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("low") > before + 1, F.lit(True))
    return (ranges.withColumn("opens", opens).withColumn("range", F.count_if("opens").over(order))
            .groupBy(*PLACE, "block", "range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("range"))


def landing_once_job(work_dir: str, schema: T.StructType) -> IncrementalJob:
    """A resumable job that emits each (topic, kafka_partition, kafka_offset) of a stream with ``schema`` once."""
    offset = F.col("kafka_offset")

    def step(batch: DataFrame, seen: DataFrame, batch_id: int):
        rows = batch.dropDuplicates([*PLACE, "kafka_offset"]).withColumn("block", F.floor(offset / BLOCK))
        ranges = seen.groupBy(*PLACE, "block").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
        known = F.exists(F.coalesce("ranges", F.array().cast("array<struct<low:bigint,high:bigint>>")),
                         lambda r: offset.between(r["low"], r["high"]))
        new = materialize(rows.join(ranges, [*PLACE, "block"], "left").where(~known).select(*schema.fieldNames(), "block"),
                          f"{work_dir}/scratch/batch={batch_id}")
        return new, joined_ranges(seen.unionByName(new.select(*PLACE, "block", offset.alias("low"), offset.alias("high"))))

    return IncrementalJob(work_dir, SEEN, schema, step)


def land_once(stream: DataFrame, folder: str) -> DataFrame:
    """Everything available of a stream, each message once; a later call with the same folder adds what is new."""
    return run_to_end(landing_once_job(folder, stream.schema), stream)


def landed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """What ``land_once`` has put in a folder, as a stream for a further job; later landings are its new input."""
    path = f"{folder}/out"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path).drop("batch")
