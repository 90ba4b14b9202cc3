"""File-reputation levels for file hashes, and events enriched with them.

The reputation service answers ``POST /query?md5=<key>`` with a JSON array of
objects carrying ``SafeLevel``.  A reply counts only when its status is 200 and
its body is a JSON array whose first element is an object; the level is that
element's ``SafeLevel`` (0 when absent).  Any other reply is a failure, is not
kept, and the key is asked again later.  A key without a successful reply has
level -1.

Two ways to get levels:

* ``levels_from_replies``: from a table of recorded replies (``file_verdicts``);
  the earliest successful reply per key wins.
* ``operators.lookup.lookup_levels``: asking a live service through an injected
  client, one request per distinct key and partition-local cache.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.operators.asof import latest_before
from logwatch.operators.decode import parse_one
from logwatch.sources.files import read_table

NO_LEVEL = -1


def reply_level(status: Column, body: Column) -> Column:
    """Level of one reply, or null when the reply is a failure."""
    elems = parse_one(body, "array<string>")
    first = F.get(elems, 0)
    starts_with_object = body.rlike(r"^\s*\[\s*\{")
    ok = (status == 200) & elems.isNotNull() & (F.size(elems) > 0) & starts_with_object
    level = F.coalesce(F.get_json_object(first, "$.SafeLevel").try_cast("int"), F.lit(0))
    return F.when(ok, level)


def reply_outcome(status: Column, body: Column) -> Column:
    """Why a reply failed (``ok`` for a success), for counting failed lookups."""
    return (F.when(status.isNull(), F.lit("timeout"))
            .when(status != 200, F.concat(F.lit("status_"), status.cast("string")))
            .when(reply_level(status, body).isNull(), F.lit("bad_body"))
            .otherwise(F.lit("ok")))


def levels_from_replies(replies: DataFrame) -> DataFrame:
    """md5, safe_level from the earliest successful reply (by asked_at, then reply_id)."""
    ok = (replies.withColumn("__level", reply_level(F.col("status"), F.col("body")))
          .where(F.col("__level").isNotNull()))
    return ok.groupBy("md5").agg(
        F.min_by("__level", F.struct("asked_at", "reply_id")).alias("safe_level"))


def failed_lookups(replies: DataFrame) -> DataFrame:
    """Counts of replies per outcome: outcome, replies."""
    return (replies.groupBy(reply_outcome(F.col("status"), F.col("body")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("replies")))


def key_levels(keys: DataFrame, levels: DataFrame, key_col: str = "md5") -> DataFrame:
    """Every key with its level, -1 where no reply succeeded."""
    return (keys.join(levels, keys[key_col] == levels["md5"], "left")
            .select(keys[key_col].alias("md5"),
                    F.coalesce(levels["safe_level"], F.lit(NO_LEVEL)).cast("int").alias("safe_level")))


def event_hashes(events: DataFrame) -> DataFrame:
    return events.where(F.col("SubFileMd5").isNotNull()).select(F.col("SubFileMd5").alias("md5")).distinct()


def md5_reputation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "agent_events")
    replies = read_table(spark, data_dir, "file_verdicts")
    return key_levels(event_hashes(events), levels_from_replies(replies))


def enrich_events(events: DataFrame, levels: DataFrame) -> DataFrame:
    """Mid, EventId, event_time, SubFileMd5, safe_level for events with a file hash.

    Levels are computed once per distinct hash; the join with events is an
    equi-join on the hash (AQE splits a very common hash across tasks).
    """
    ev = events.where(F.col("SubFileMd5").isNotNull()).select("Mid", "EventId", "event_time", "SubFileMd5")
    return (ev.join(levels, ev["SubFileMd5"] == levels["md5"], "left")
            .select("Mid", "EventId", "event_time", "SubFileMd5",
                    F.coalesce(levels["safe_level"], F.lit(NO_LEVEL)).cast("int").alias("safe_level")))


def event_reputation_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "agent_events")
    replies = read_table(spark, data_dir, "file_verdicts")
    return enrich_events(events, levels_from_replies(replies))


_LEVELS_CTE = """
ok AS (
  SELECT md5, asked_at, reply_id,
         coalesce(TRY_CAST(json_extract_string(body, '$[0].SafeLevel') AS INTEGER), 0) AS level
  FROM file_verdicts
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND json_array_length(body) >= 1 AND json_type(body, '$[0]') = 'OBJECT'
), lv AS (
  SELECT md5, arg_min(level, (asked_at, reply_id)) AS safe_level FROM ok GROUP BY md5
)"""

MD5_REPUTATION_LEVELS_SQL = f"""
WITH {_LEVELS_CTE}, keys AS (SELECT DISTINCT SubFileMd5 AS md5 FROM agent_events WHERE SubFileMd5 IS NOT NULL)
SELECT keys.md5, CAST(coalesce(lv.safe_level, -1) AS INTEGER) AS safe_level
FROM keys LEFT JOIN lv ON keys.md5 = lv.md5
"""

EVENT_REPUTATION_ENRICHMENT_SQL = f"""
WITH {_LEVELS_CTE}
SELECT e.Mid, e.EventId, e.event_time, e.SubFileMd5, CAST(coalesce(lv.safe_level, -1) AS INTEGER) AS safe_level
FROM agent_events e LEFT JOIN lv ON e.SubFileMd5 = lv.md5
WHERE e.SubFileMd5 IS NOT NULL
"""


def reputation_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """outcome, replies: how many recorded lookups failed, and why."""
    return failed_lookups(read_table(spark, data_dir, "file_verdicts"))

FAILED_LOOKUPS_SQL = """
SELECT CASE WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'status_' || CAST(status AS VARCHAR)
            WHEN coalesce(TRY(json_type(body)) = 'ARRAY' AND TRY(json_array_length(body)) >= 1
                          AND TRY(json_type(body, '$[0]')) = 'OBJECT', false) THEN 'ok'
            ELSE 'bad_body' END AS outcome,
       count(*) AS replies
FROM file_verdicts GROUP BY ALL
"""


# ------------------------------------------------------------ what hashes and lookups tell over time

def successful_replies(replies: DataFrame) -> DataFrame:
    """md5, asked_at, reply_id and level of every successful reply."""
    return (replies.withColumn("level", reply_level(F.col("status"), F.col("body"))).where("level IS NOT NULL")
            .select("md5", "asked_at", "reply_id", "level"))


def requests_per_key(events: DataFrame, replies: DataFrame) -> DataFrame:
    """md5, lookups, requests, safe_level: what a lookup that keeps successful answers sends for each hash.

    Every event with a hash is a lookup.  Until an answer is kept each one is sent, and the nth request gets
    the hash's nth recorded reply, so only the place of the first success among the replies matters.
    """
    asked = (events.where(F.col("SubFileMd5").isNotNull()).groupBy(F.col("SubFileMd5").alias("md5"))
             .agg(F.count(F.lit(1)).alias("lookups")))
    at = F.struct("asked_at", "reply_id")
    first = successful_replies(replies).groupBy("md5").agg(F.min(at).alias("first"), F.min_by("level", at).alias("level"))
    place = (replies.join(first, "md5").where(at <= F.col("first")).groupBy("md5")
             .agg(F.count(F.lit(1)).alias("place"), F.first("level").alias("level")))
    kept = F.coalesce(F.col("place") <= F.col("lookups"), F.lit(False))
    return asked.join(place, "md5", "left").select(
        "md5", "lookups", F.when(kept, F.col("place")).otherwise(F.col("lookups")).alias("requests"),
        F.when(kept, F.col("level")).otherwise(NO_LEVEL).cast("int").alias("safe_level"))


def lookup_requests_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_per_key(read_table(spark, data_dir, "agent_events"), read_table(spark, data_dir, "file_verdicts"))


def hash_prevalence(events: DataFrame, levels: DataFrame) -> DataFrame:
    """md5, events, machines, first_seen, last_seen, first_mid, safe_level for every hash.

    Events are first summed up per hash and machine, so a hash that all machines hold is spread over tasks.
    """
    per_machine = (events.where(F.col("SubFileMd5").isNotNull()).groupBy(F.col("SubFileMd5").alias("md5"), "Mid")
                   .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    seen = per_machine.groupBy("md5").agg(
        F.sum("events").alias("events"), F.count("Mid").alias("machines"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.min_by("Mid", F.struct("first", "Mid")).alias("first_mid"))
    return seen.join(levels, "md5", "left").withColumn("safe_level", F.coalesce("safe_level", F.lit(NO_LEVEL)).cast("int"))


def file_hash_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_prevalence(read_table(spark, data_dir, "agent_events"),
                           levels_from_replies(read_table(spark, data_dir, "file_verdicts")))


def revised_verdicts(events: DataFrame, replies: DataFrame) -> DataFrame:
    """Mid, EventId, event_time, md5, level_then, level_now for events whose file has another level by now."""
    known = successful_replies(replies)
    at = F.struct("asked_at", "reply_id")
    now = known.groupBy("md5").agg(F.max_by("level", at).alias("level_now"), F.max("asked_at").alias("__last"))
    asked = events.select("Mid", "EventId", "event_time", F.col("SubFileMd5").alias("md5"))
    # From a hash's last successful reply on nothing can differ, so those events need no search.
    open_ = asked.join(now, "md5").where(F.col("event_time") < F.col("__last"))
    then = latest_before(open_, known, ["md5"], "event_time", at, F.col("level"), "__then", "asked_at")
    then = then.withColumn("level_then", F.coalesce("__then", F.lit(NO_LEVEL)))
    return then.where("level_then <> level_now").select("Mid", "EventId", "event_time", "md5", "level_then", "level_now")


def revised_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return revised_verdicts(read_table(spark, data_dir, "agent_events"), read_table(spark, data_dir, "file_verdicts"))


_REPLIES_CTE = """
tried AS (
  SELECT md5, asked_at, reply_id, row_number() OVER (PARTITION BY md5 ORDER BY asked_at, reply_id) AS place,
         CASE WHEN status = 200 AND coalesce(TRY(json_type(body)) = 'ARRAY' AND TRY(json_array_length(body)) >= 1
                                             AND TRY(json_type(body, '$[0]')) = 'OBJECT', false)
              THEN coalesce(TRY_CAST(json_extract_string(body, '$[0].SafeLevel') AS INTEGER), 0) END AS level
  FROM file_verdicts
)"""

LOOKUP_REQUESTS_PER_KEY_SQL = f"""
WITH {_REPLIES_CTE}, success AS (
  SELECT md5, min(place) AS place, arg_min(level, place) AS level FROM tried WHERE level IS NOT NULL GROUP BY md5
), asked AS (SELECT SubFileMd5 AS md5, count(*) AS lookups FROM agent_events WHERE SubFileMd5 IS NOT NULL GROUP BY 1)
SELECT md5, lookups, least(lookups, coalesce(place, lookups)) AS requests,
       CAST(CASE WHEN place <= lookups THEN level ELSE -1 END AS INTEGER) AS safe_level
FROM asked LEFT JOIN success USING (md5)
"""

FILE_HASH_PREVALENCE_SQL = f"""
WITH {_REPLIES_CTE}, lv AS (
  SELECT md5, arg_min(level, place) AS level FROM tried WHERE level IS NOT NULL GROUP BY md5
)
SELECT SubFileMd5 AS md5, count(*) AS events, count(DISTINCT Mid) AS machines, min(event_time) AS first_seen,
       max(event_time) AS last_seen, arg_min(Mid, (event_time, Mid)) AS first_mid,
       CAST(coalesce(any_value(level), -1) AS INTEGER) AS safe_level
FROM agent_events LEFT JOIN lv ON SubFileMd5 = md5 WHERE SubFileMd5 IS NOT NULL GROUP BY SubFileMd5
"""

REVISED_FILE_VERDICTS_SQL = f"""
WITH {_REPLIES_CTE}, e AS (
  SELECT row_number() OVER () AS n, Mid, EventId, event_time, SubFileMd5 AS md5 FROM agent_events WHERE SubFileMd5 IS NOT NULL
), v AS (
  SELECT n, any_value(Mid) AS Mid, any_value(EventId) AS EventId, any_value(e.event_time) AS event_time, e.md5,
         coalesce(arg_max(level, place) FILTER (WHERE asked_at <= e.event_time), -1) AS level_then,
         arg_max(level, place) AS level_now
  FROM e JOIN tried ON e.md5 = tried.md5 AND level IS NOT NULL GROUP BY n, e.md5
)
SELECT Mid, EventId, event_time, md5, level_then, level_now FROM v WHERE level_then <> level_now
"""
