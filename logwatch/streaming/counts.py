"""Per-key running counts on a stream: a per-record changelog, optionally with idle expiry.

Spark's update mode emits one value per key and micro-batch; these jobs emit one
retraction and one addition per arriving row instead, as an updating query's
changelog does.  State is one row per key (count and latest arrival), carried
between micro-batches as a versioned table.  With an idle retention, a key whose
next row arrives after the retention starts again from an empty count, and the
state of machines that have been quiet for longer is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.operators.changelog import carried_counts, count_changelog, running_counts, without_idle
from logwatch.schemas import ddl_to_struct
from logwatch.session import materialize
from logwatch.streaming.incremental import IncrementalJob

STATE_SCHEMA = ddl_to_struct("Mid STRING, cnt BIGINT, last_time TIMESTAMP")
COUNTS_SCHEMA = ddl_to_struct("Mid STRING, cnt BIGINT")


def changelog_job(work_dir: str, time_col: str = "process_timestamp",
                  tiebreak: Sequence[str] = ("EventId", "event_time"), key_col: str = "Mid") -> IncrementalJob:
    """is_add, key, cnt for every arriving row: (false, old) when the key had a count, then (true, new).

    The key column keeps its name in the output (``Mid`` by default).
    """
    state_schema = ddl_to_struct(f"{key_col} STRING, cnt BIGINT, last_time TIMESTAMP")
    out_schema = ddl_to_struct(f"is_add BOOLEAN, {key_col} STRING, cnt BIGINT")

    def step(batch: DataFrame, state: DataFrame, batch_id: int):
        # Written once to the job's folder: both the output and the new state read it.
        counted = materialize(running_counts(batch, [key_col], time_col, tiebreak, carried=state),
                              f"{work_dir}/scratch/batch={batch_id}")
        return count_changelog(counted, [key_col]), carried_counts(counted, state, [key_col], time_col)
    return IncrementalJob(work_dir, state_schema, out_schema, step)


def idle_counts_job(work_dir: str, idle: str, time_col: str = "process_timestamp",
                    tiebreak: Sequence[str] = ("EventId", "event_time")) -> IncrementalJob:
    """Mid, cnt per arriving row, restarting after the machine was idle longer than ``idle``."""
    def step(batch: DataFrame, state: DataFrame, batch_id: int):
        counted = materialize(running_counts(batch, ["Mid"], time_col, tiebreak, idle=idle, carried=state),
                              f"{work_dir}/scratch/batch={batch_id}")
        newest = counted.agg(F.max(F.unix_micros(time_col)).alias("m")).first().m
        carried = carried_counts(counted, state, ["Mid"], time_col)
        return counted.select("Mid", "cnt"), without_idle(carried, F.timestamp_micros(F.lit(newest)), idle)
    return IncrementalJob(work_dir, STATE_SCHEMA, COUNTS_SCHEMA, step)
