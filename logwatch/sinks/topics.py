"""Publishing rows to a topic: Kafka when brokers are given, else a topic folder.

A topic folder holds parquet files with a ``value`` column, one file set per
micro-batch; it stands in for a topic where no broker is reachable and can be
replayed as a stream.  Kafka writes are at least once; a topic folder written
by a streaming query is exactly once per micro-batch (Spark's file sink log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish_stream(df: DataFrame, target: str, checkpoint: str, bootstrap_servers: str | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start a streaming query that publishes the ``value`` column (no keys)."""
    out = df.select("value")
    if bootstrap_servers:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", target))
    else:
        writer = out.writeStream.format("parquet").option("path", target)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish(df: DataFrame, target: str, bootstrap_servers: str | None = None) -> None:
    """Publish a batch of rows' ``value`` column, and their ``key`` if they have one, to a topic or append it to a topic folder."""
    out = df.select(*[c for c in ("key", "value") if c in df.columns])
    if bootstrap_servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
            .option("topic", target).save()
    else:
        out.write.mode("append").parquet(target)
