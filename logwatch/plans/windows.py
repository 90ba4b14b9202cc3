"""Windowed counts over agent events and the lateness reports of event-time watermarks.

Windows are aligned to the epoch (so to midnight UTC): ``[k*size, (k+1)*size)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.operators.lateness import count_out_of_order, drop_late, late_rows, mark_out_of_order
from logwatch.session import materialize, new_work_dir
from logwatch.sources.files import read_table, read_table_stream
from logwatch.streaming.incremental import run_to_end
from logwatch.streaming.windows import window_counts_job, window_ends_job

ARRIVAL = "process_timestamp"


def machine_type_window_counts(events: DataFrame, size: str = "2 hours") -> DataFrame:
    """Mid, window_end, Type, events: counts per machine, window and event type (null Type is a group)."""
    return (events.groupBy("Mid", F.window("event_time", size).alias("w"), "Type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select("Mid", F.col("w.end").alias("window_end"), "Type", "events"))


def machine_two_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return machine_type_window_counts(read_table(spark, data_dir, "agent_events"))


def tag_window_counts(events: DataFrame, time_col: str = ARRIVAL, size: str = "1 second") -> DataFrame:
    """window_start, window_end, Tag, count per window of ``time_col`` (works on streams too)."""
    return (events.groupBy(F.window(time_col, size).alias("w"), "Tag")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "Tag", "count"))


def tag_second_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per tag and one-second window of arrival, each window emitted once when closed."""
    job = window_counts_job(new_work_dir(spark, "tag_second_window_counts"), ARRIVAL, ["Tag"], "Tag STRING",
                            "1 second")
    return run_to_end(job, read_table_stream(spark, data_dir, "agent_events").select(ARRIVAL, "Tag"),
                      arrival=ARRIVAL)


def tag_second_window_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts computed over the landed table in one pass."""
    return tag_window_counts(read_table(spark, data_dir, "agent_events").select(ARRIVAL, "Tag"))


def window_ends(events: DataFrame, size: str = "2 hours") -> DataFrame:
    """window_end of every window holding at least one row."""
    return events.select(F.window("event_time", size).end.alias("window_end")).distinct()


def two_hour_window_ends_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty two-hour windows of the rows a 1 s watermark keeps, computed over the table."""
    events = read_table(spark, data_dir, "agent_events").select(ARRIVAL, "event_time")
    return window_ends(drop_late(events, ARRIVAL, "event_time", 1))


def two_hour_window_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_end of each two-hour window, emitted once when the stream's 1 s watermark passes it."""
    job = window_ends_job(new_work_dir(spark, "two_hour_window_ends"))
    stream = read_table_stream(spark, data_dir, "agent_events").select(ARRIVAL, "event_time")
    return run_to_end(job, stream, arrival=ARRIVAL)


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a 60 s watermark would drop: Mid, EventId, event_time, process_timestamp, watermark, lateness_ms."""
    events = read_table(spark, data_dir, "agent_events").select("Mid", "EventId", "event_time", ARRIVAL)
    return late_rows(events, ARRIVAL, "event_time", 60).select(
        "Mid", "EventId", "event_time", ARRIVAL, "watermark", "lateness_ms")


def out_of_order_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """rows, out_of_order: rows below an ascending watermark on arrival.

    Every row is kept in ``<folder>/rows``, with its machine, event id and times; the flag
    ``out_of_order`` tells which ones were counted.
    """
    events = read_table(spark, data_dir, "agent_events").select("Mid", "EventId", "event_time", ARRIVAL)
    work = folder or new_work_dir(spark, "out_of_order_count")
    return count_out_of_order(materialize(mark_out_of_order(events, ARRIVAL, "event_time"), f"{work}/rows"))


MACHINE_TWO_HOUR_ACTIVITY_SQL = """
SELECT Mid, to_timestamp((floor(epoch_us(event_time) / 7200000000) + 1) * 7200) AS window_end, Type,
       count(*) AS events
FROM agent_events GROUP BY ALL
"""

TAG_SECOND_WINDOW_COUNTS_SQL = """
SELECT date_trunc('second', process_timestamp) AS window_start,
       date_trunc('second', process_timestamp) + INTERVAL 1 SECOND AS window_end, Tag, count(*) AS count
FROM agent_events GROUP BY ALL
"""

# Watermark per row: greatest event_time among strictly earlier arrivals, minus the delay.
_MARKS = """
marks AS (
  SELECT process_timestamp,
         max(m) OVER (ORDER BY process_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM (SELECT process_timestamp, max(event_time) AS m FROM agent_events GROUP BY 1)
)"""

LATE_ROW_AUDIT_SQL = f"""
WITH {_MARKS}
SELECT e.Mid, e.EventId, e.event_time, e.process_timestamp, prior - INTERVAL 60 SECOND AS watermark,
       CAST((epoch_us(prior - INTERVAL 60 SECOND) - epoch_us(e.event_time)) // 1000 AS BIGINT) AS lateness_ms
FROM agent_events e JOIN marks USING (process_timestamp)
WHERE e.event_time < prior - INTERVAL 60 SECOND
"""

OUT_OF_ORDER_COUNT_SQL = f"""
WITH {_MARKS}
SELECT count(*) AS rows, count(*) FILTER (WHERE e.event_time < prior) AS out_of_order
FROM agent_events e JOIN marks USING (process_timestamp)
"""

TWO_HOUR_WINDOW_ENDS_SQL = f"""
WITH {_MARKS}
SELECT DISTINCT to_timestamp((floor(epoch_us(e.event_time) / 7200000000) + 1) * 7200) AS window_end
FROM agent_events e JOIN marks USING (process_timestamp)
WHERE prior IS NULL OR e.event_time >= prior - INTERVAL 1 SECOND
"""
