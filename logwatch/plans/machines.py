"""Per-machine state over agent events: counts, changelogs, idle expiry, attributes.

Arrival order is ``process_timestamp`` (when the collector received the row);
rows that arrive at the same instant are ordered by ``EventId`` and
``event_time`` only to make runs repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwatch.operators.changelog import additions_only, count_changelog, running_counts
from logwatch.schemas import MACHINE_ATTRIBUTES, ddl_to_struct
from logwatch.session import materialize, new_work_dir
from logwatch.sources.declared import idle_retention
from logwatch.sources.files import read_table, read_table_stream
from logwatch.streaming.counts import changelog_job, idle_counts_job
from logwatch.streaming.incremental import IncrementalJob, run_to_end

ARRIVAL = "process_timestamp"
TIEBREAK = ("EventId", "event_time")
IDLE_RETENTION = idle_retention()  # midpoint of the configured 1 h to 2 h retention


def machine_counts_changelog(events: DataFrame) -> DataFrame:
    counted = running_counts(events.select("Mid", ARRIVAL, *TIEBREAK), ["Mid"], ARRIVAL, TIEBREAK)
    return count_changelog(counted, ["Mid"])


def machine_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_add, Mid, cnt: a retraction and an addition per arriving row, from the event stream."""
    job = changelog_job(new_work_dir(spark, "machine_count_changelog"))
    stream = read_table_stream(spark, data_dir, "agent_events").select("Mid", ARRIVAL, *TIEBREAK)
    return run_to_end(job, stream, arrival=ARRIVAL)


def machine_count_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid, cnt: every new version of each machine's running count, retractions dropped."""
    return additions_only(machine_count_changelog(spark, data_dir))


def machine_count_changelog_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same changelog computed over the landed table in one pass."""
    return machine_counts_changelog(read_table(spark, data_dir, "agent_events"))


def idle_expiry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid, cnt: running counts from the event stream that restart after 90 idle minutes."""
    job = idle_counts_job(new_work_dir(spark, "idle_expiry_counts"), IDLE_RETENTION)
    stream = read_table_stream(spark, data_dir, "agent_events").select("Mid", ARRIVAL, *TIEBREAK)
    return run_to_end(job, stream, arrival=ARRIVAL)


def idle_expiry_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts computed over the landed table in one pass."""
    events = read_table(spark, data_dir, "agent_events").select("Mid", ARRIVAL, *TIEBREAK)
    return running_counts(events, ["Mid"], ARRIVAL, TIEBREAK, idle=IDLE_RETENTION).select("Mid", "cnt")


# ------------------------------------------------------------ keyed tables

def _recency(time_col: str = "event_time", id_col: str = "EventId"):
    """Newer rows sort higher: event time, then id with null smallest."""
    return F.struct(F.col(time_col), F.col(id_col).isNotNull(), F.col(id_col))


ATTRIBUTES_SCHEMA = T.StructType(
    ddl_to_struct("Mid STRING, Platform INT, OsVersion STRING, Os6432 INT, IPList STRING, "
                  "EdrVersion STRING, last_seen TIMESTAMP").fields
    + [T.StructField("__rank", ddl_to_struct("t TIMESTAMP, has_id BOOLEAN, id BIGINT"))])
ATTRIBUTES_COLUMNS = ["Mid", *MACHINE_ATTRIBUTES, "last_seen"]


def latest_attributes(events: DataFrame) -> DataFrame:
    """One row per machine from its latest event (by event time, then EventId)."""
    rank = _recency().alias("__rank")
    row = F.struct(*[F.col(c) for c in MACHINE_ATTRIBUTES], F.col("event_time").alias("last_seen"),
                   F.struct(F.col("event_time").alias("t"), F.col("EventId").isNotNull().alias("has_id"),
                            F.col("EventId").alias("id")).alias("__rank"))
    best = events.groupBy("Mid").agg(F.max_by(row, rank).alias("r"))
    return best.select("Mid", "r.*")


def merge_latest(prev: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep, per machine, whichever of the stored and the new row is newer."""
    both = prev.unionByName(changes)
    best = both.groupBy("Mid").agg(F.max_by(F.struct(*[c for c in both.columns if c != "Mid"]),
                                            F.col("__rank")).alias("r"))
    return best.select("Mid", "r.*")


def attributes_job(work_dir: str) -> IncrementalJob:
    def step(batch, prev, batch_id):
        changes = latest_attributes(batch)
        # Written once: both the upserted rows and the new table read it.
        merged = materialize(merge_latest(prev, changes), f"{work_dir}/scratch/batch={batch_id}")
        changed = merged.join(prev.select("Mid", F.col("__rank").alias("__old")), "Mid", "left") \
            .where(F.col("__old").isNull() | (F.col("__rank") != F.col("__old"))).drop("__old")
        return changed, merged
    return IncrementalJob(work_dir, ATTRIBUTES_SCHEMA, ATTRIBUTES_SCHEMA, step)


def latest_machine_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine table after merging the whole event stream, one upsert per micro-batch."""
    job = attributes_job(new_work_dir(spark, "latest_machine_attributes"))
    stream = read_table_stream(spark, data_dir, "agent_events").select(
        "Mid", *MACHINE_ATTRIBUTES, "event_time", "EventId")
    run_to_end(job, stream)
    return job.current_state(spark).select(*ATTRIBUTES_COLUMNS)


COUNTS_SCHEMA = ddl_to_struct("Mid STRING, events BIGINT")


def counts_job(work_dir: str) -> IncrementalJob:
    def step(batch, prev, batch_id):
        changes = batch.groupBy("Mid").agg(F.count(F.lit(1)).alias("__new"))
        merged = materialize(prev.join(changes, "Mid", "full")
                             .select("Mid", (F.coalesce("events", F.lit(0)) + F.coalesce("__new", F.lit(0)))
                                     .alias("events"), "__new"), f"{work_dir}/scratch/batch={batch_id}")
        changed = merged.where(F.col("__new").isNotNull()).drop("__new")
        return changed, merged.drop("__new")
    return IncrementalJob(work_dir, COUNTS_SCHEMA, COUNTS_SCHEMA, step)


def machine_event_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid, events: the keyed count table after upserting every micro-batch's changed counts."""
    job = counts_job(new_work_dir(spark, "machine_event_counts_upsert"))
    run_to_end(job, read_table_stream(spark, data_dir, "agent_events").select("Mid"))
    return job.current_state(spark)


MACHINE_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT Mid, count(*) AS n FROM agent_events GROUP BY Mid)
SELECT true AS is_add, Mid, CAST(g AS BIGINT) AS cnt FROM c, range(1, n + 1) AS r(g)
UNION ALL
SELECT false AS is_add, Mid, CAST(g AS BIGINT) AS cnt FROM c, range(1, n) AS r(g)
"""

MACHINE_COUNT_ADDITIONS_SQL = """
WITH c AS (SELECT Mid, count(*) AS n FROM agent_events GROUP BY Mid)
SELECT Mid, CAST(g AS BIGINT) AS cnt FROM c, range(1, n + 1) AS r(g)
"""

MACHINE_EVENT_COUNTS_UPSERT_SQL = "SELECT Mid, count(*) AS events FROM agent_events GROUP BY Mid"

LATEST_MACHINE_ATTRIBUTES_SQL = """
SELECT Mid, arg_max(Platform, k) AS Platform, arg_max(OsVersion, k) AS OsVersion,
       arg_max(Os6432, k) AS Os6432, arg_max(IPList, k) AS IPList, arg_max(EdrVersion, k) AS EdrVersion,
       max(event_time) AS last_seen
FROM (SELECT *, (event_time, EventId IS NOT NULL, coalesce(EventId, 0)) AS k FROM agent_events)
GROUP BY Mid
"""

IDLE_EXPIRY_COUNTS_SQL = """
WITH o AS (
  SELECT Mid, process_timestamp AS t,
         lag(process_timestamp) OVER (PARTITION BY Mid ORDER BY process_timestamp, EventId NULLS LAST,
                                                             event_time) AS prev,
         row_number() OVER (PARTITION BY Mid ORDER BY process_timestamp, EventId NULLS LAST, event_time) AS n
  FROM agent_events
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR t - prev > INTERVAL 90 MINUTE THEN n END)
              OVER (PARTITION BY Mid ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_n
  FROM o
)
SELECT Mid, CAST(n - start_n + 1 AS BIGINT) AS cnt FROM s
"""
