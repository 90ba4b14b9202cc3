"""Event-time windows on a stream: each non-empty window emitted once, when closed.

Rows late by the watermark are ignored (``streaming.lateness``).  The state is
the greatest event time so far and the windows still open; a window closes
when the watermark reaches its end, and at end of input all open windows close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.schemas import ddl_to_struct
from logwatch.streaming.incremental import IncrementalJob
from logwatch.streaming.lateness import delay_interval, keep_on_time, later, max_micros, micros_lit

STATE_SCHEMA = ddl_to_struct("kind STRING, window_end TIMESTAMP, event_time TIMESTAMP")
OUT_SCHEMA = ddl_to_struct("window_end TIMESTAMP")


def window_ends_job(work_dir: str, size: str = "2 hours", delay_seconds: float = 1,
                    arrival_col: str = "process_timestamp", event_col: str = "event_time") -> IncrementalJob:
    def step(batch: DataFrame, state: DataFrame, _batch_id: int):
        spark = batch.sparkSession
        prev_max = max_micros(state.where(F.col("kind") == "max"), "event_time")
        kept, new_max = keep_on_time(batch.select(arrival_col, event_col), prev_max, arrival_col, event_col,
                                     delay_seconds)
        fresh = kept.select(F.window(event_col, size).end.alias("window_end"))
        ends = state.where(F.col("kind") == "open").select("window_end").unionByName(fresh).distinct()
        wm = micros_lit(new_max) - delay_interval(delay_seconds)
        closed = F.coalesce(F.col("window_end") <= wm, F.lit(False))
        out = ends.where(closed)
        max_row = spark.range(1).select(F.lit("max").alias("kind"), F.lit(None).cast("timestamp").alias("window_end"),
                                        micros_lit(new_max).alias("event_time"))
        new_state = max_row.unionByName(ends.where(~closed).select(F.lit("open").alias("kind"), "window_end",
                                                                   F.lit(None).cast("timestamp").alias("event_time")))
        return out, new_state

    def finish(state: DataFrame) -> DataFrame:
        return state.where(F.col("kind") == "open").select("window_end")

    return IncrementalJob(work_dir, STATE_SCHEMA, OUT_SCHEMA, step, finish)


def window_counts_job(work_dir: str, time_col: str, key_cols: list[str], key_types: str,
                      size: str, count_col: str = "count") -> IncrementalJob:
    """Counts per window of an arrival clock and key, each window emitted once when closed.

    The clock is the arrival time itself, so rows come in time order across
    micro-batches: a window closes once a row at or after its end has arrived.
    Partial counts of open windows are the state; at end of input every open
    window closes.  Output: window_start, window_end, keys, ``count_col``.
    """
    fields = f"window_start TIMESTAMP, window_end TIMESTAMP, {key_types}, {count_col} BIGINT"
    out_schema = ddl_to_struct(fields)
    state_schema = ddl_to_struct(f"kind STRING, arrival TIMESTAMP, {fields}")
    cols = out_schema.fieldNames()

    def step(batch: DataFrame, state: DataFrame, _batch_id: int):
        spark = batch.sparkSession
        prev_max = max_micros(state.where(F.col("kind") == "max"), "arrival")
        new_max = later(prev_max, max_micros(batch, time_col))
        fresh = (batch.groupBy(F.window(time_col, size).alias("w"), *key_cols)
                 .agg(F.count(F.lit(1)).alias(count_col))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         *key_cols, count_col))
        open_rows = state.where(F.col("kind") == "open").select(*cols)
        merged = (open_rows.unionByName(fresh)
                  .groupBy("window_start", "window_end", *key_cols)
                  .agg(F.sum(count_col).cast("long").alias(count_col)))
        closed = F.coalesce(F.col("window_end") <= micros_lit(new_max), F.lit(False))
        max_row = spark.range(1).select(F.lit("max").alias("kind"), micros_lit(new_max).alias("arrival"))
        new_state = (max_row.select("kind", "arrival", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                          for f in out_schema.fields])
                     .unionByName(merged.where(~closed).select(F.lit("open").alias("kind"),
                                                               F.lit(None).cast("timestamp").alias("arrival"),
                                                               *cols)))
        return merged.where(closed).select(*cols), new_state

    def finish(state: DataFrame) -> DataFrame:
        return state.where(F.col("kind") == "open").select(*cols)

    return IncrementalJob(work_dir, state_schema, out_schema, step, finish)
