"""Message topics: a live Kafka topic, or a recorded topic table replayed from files.

Both give the same columns: ``topic, kafka_partition, kafka_offset, msg_key,
value, broker_time``.  A recorded table (such as ``agent_wire``) holds messages
of several topics; reading it as a stream replays new files as they land, and
the stream's checkpoint remembers which files were read (the stored offsets).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.sources.files import read_table, read_table_stream

WIRE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "msg_key", "value", "broker_time")


def recorded_topic(spark: SparkSession, data_dir: str, topic: str | None,
                   table: str = "agent_wire", streaming: bool = False) -> DataFrame:
    """Messages of one topic (all topics when ``topic`` is None) from a recorded table."""
    df = read_table_stream(spark, data_dir, table) if streaming else read_table(spark, data_dir, table)
    return df.where(F.col("topic") == topic) if topic else df


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "latest", streaming: bool = True, start_time: str | None = None) -> DataFrame:
    """A Kafka topic in the same columns (needs the Spark Kafka connector on the class path).

    A streaming query resumes from the offsets in its checkpoint; ``starting_offsets``
    applies only to a new query.  With ``start_time`` (ISO-8601) reading starts at each partition's
    first message from then on instead.
    """
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    if start_time:
        reader = (reader.option("startingTimestamp", int(datetime.fromisoformat(start_time).timestamp() * 1000))
                  .option("startingOffsetsByTimestampStrategy", "latest"))
    else:
        reader = reader.option("startingOffsets", starting_offsets)
    df = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic).load()
    return df.select("topic", F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"), F.col("key").alias("msg_key"),
                     "value", F.col("timestamp").alias("broker_time"))


def from_start_time(messages: DataFrame, recorded: DataFrame, start_time: str) -> DataFrame:
    """Messages from each partition's first offset that the broker took at or after ``start_time``.

    ``messages`` may be a stream; ``recorded`` is the same topic as a table.  A partition without such an
    offset gives nothing.
    """
    starts = (recorded.where(F.col("broker_time") >= F.lit(start_time).cast("timestamp"))
              .groupBy("topic", "kafka_partition").agg(F.min("kafka_offset").alias("__start")))
    return (messages.join(F.broadcast(starts), ["topic", "kafka_partition"])  # a row for each partition
            .where(F.col("kafka_offset") >= F.col("__start")).select(*messages.columns))


def once_per_message(df: DataFrame) -> DataFrame:
    """Drop redelivered copies from a table of messages: one row per (topic, partition, offset).

    For a stream, ``streaming.once.land_once`` does the same and remembers offsets as ranges.
    """
    return df.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
