"""Detection rules turned into alerts.

* ``rule_sql_alerts``: every enabled SQL rule of the rule table runs over a view
  named ``agent_events``; each result row becomes a JSON alert.  A rule whose
  SQL fails is reported and skipped; the others still run.
* ``deduplicated_rule_alerts``: the same alerts once per (rule, alert), with a
  stable id, published to an alert topic.
* ``agent_alerts_to_topic``: flat agent messages through a rule into stamped
  JSON alerts published to an alert topic.
* ``sequence_alerts_to_topic``: python2.7-then-vim matches of the wire stream as
  stamped alerts.
* ``user_sql_stream``: any SQL over the declared agent-log stream table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.operators.alerts import alert_json, stable_alert_id, stamp_fields, stamped_alerts
from logwatch.operators.decode import decode_flat
from logwatch.schemas import FLAT_SCHEMA
from logwatch.session import materialize, new_work_dir
from logwatch.sinks.topics import publish, publish_stream
from logwatch.sources.files import read_table, read_table_stream
from logwatch.sources.topics import recorded_topic
from logwatch.streaming.incremental import drain
from logwatch.streaming.landing import start_landing
from logwatch.streaming.once import land_once, landed_stream

log = logging.getLogger(__name__)

EVENTS_VIEW = "agent_events"
RULES_AT_ONCE = 8  # rules whose Spark jobs run side by side
VIM_RULE = "SELECT Mid, Tag, EventId, event_time FROM agent_flat_events WHERE SubFilePath = '/usr/bin/vim'"


def enabled_sql_rules(rules: DataFrame) -> list:
    """The enabled SQL rules.  The rule table is configuration (a few rows): its
    SQL text has to reach the driver, where queries are planned."""
    return (rules.where((F.col("kind") == "sql") & F.col("enabled"))
            .select("rule_id", "rule_name", "rule_sql").orderBy("rule_id").collect())


FAILURE_SCHEMA = "rule_id BIGINT, rule_name STRING, error STRING"


def alert_column(result: DataFrame) -> list[Column]:
    return [alert_json(result).alias("alert")]


def run_sql_rules(spark: SparkSession, events: DataFrame, rules: DataFrame,
                  failures: list | None = None, work_dir: str | None = None,
                  columns: Callable[[DataFrame], list[Column]] = alert_column, schema: str = "alert STRING") -> DataFrame:
    """rule_id, rule_name, alert for every result row of every enabled SQL rule.

    ``columns`` makes other columns than the alert from a rule's result; ``schema`` describes them.

    A rule that fails to plan is skipped and reported in ``failures``.  With
    ``work_dir``, each rule also runs on its own and writes its alerts there, so a
    rule that fails while running is reported too and stops no other rule; some
    rules run side by side, so that small ones do not wait for large ones.
    """
    events.createOrReplaceTempView(EVENTS_VIEW)

    def run(r) -> tuple[DataFrame | None, Exception | None]:
        try:
            res = spark.sql(f"SELECT * FROM (\n{r.rule_sql.strip().rstrip(';')}\n)")  # a command fails here
            res.schema  # analysis errors surface here
            part = res.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                              F.lit(r.rule_name).alias("rule_name"), *columns(res))
            return part if work_dir is None else materialize(part, f"{work_dir}/rule_id={r.rule_id}"), None
        except Exception as e:  # a broken rule stops no other rule
            return None, e

    parts, enabled = [], enabled_sql_rules(rules)
    with ThreadPoolExecutor(RULES_AT_ONCE) as pool:
        for r, (part, e) in zip(enabled, pool.map(inheritable_thread_target(spark)(run), enabled)):
            if e is None:
                parts.append(part)
                continue
            log.warning("rule %s (%s) failed: %s", r.rule_id, r.rule_name, e)
            if failures is not None:
                failures.append((r.rule_id, r.rule_name, str(e).splitlines()[0] if str(e) else repr(e)))
    if not parts:
        return spark.createDataFrame([], f"rule_id BIGINT, rule_name STRING, {schema}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_sql_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_sql_rules(spark, read_table(spark, data_dir, "agent_events"),
                         read_table(spark, data_dir, "detection_rules"),
                         work_dir=new_work_dir(spark, "rule_sql_alerts"))


def rule_sql_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """rule_id, rule_name, error for every enabled SQL rule that failed to plan or to run."""
    failures: list = []
    run_sql_rules(spark, read_table(spark, data_dir, "agent_events"),
                  read_table(spark, data_dir, "detection_rules"), failures,
                  work_dir=new_work_dir(spark, "rule_sql_failures"))
    return spark.createDataFrame(failures, FAILURE_SCHEMA)


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """rule_id, alert_id, alert, notify_time: one row per distinct (rule, alert)."""
    return (alerts.select("rule_id", "alert").distinct()
            .select("rule_id", stable_alert_id(F.col("rule_id"), F.col("alert")).alias("alert_id"), "alert",
                    stamp_fields()["notify_time"].alias("notify_time")))


def publish_new_alerts(alerts: DataFrame, folder: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish the alerts that ``<folder>/sent`` does not hold yet, then add them to it; returns that table.

    Messages have the ``alert_id`` as key and go to the topic ``alerts``, or to ``<folder>/topic`` without a
    broker.  A run that breaks off between the two steps is sent again by the next one, with the same ids:
    every alert is published at least once.
    """
    spark, sent = alerts.sparkSession, f"{folder}/sent"
    spark.createDataFrame([], alerts.schema).write.mode("append").parquet(sent)  # so that a first run finds the table
    known = spark.read.parquet(sent).select("alert_id")
    new = materialize(alerts.join(known, "alert_id", "left_anti").select(*alerts.columns), f"{folder}/new")
    publish(new.select(F.col("alert_id").alias("key"), F.to_json(F.struct(*new.columns)).alias("value")),
            "alerts" if bootstrap_servers else f"{folder}/topic", bootstrap_servers)
    new.write.mode("append").parquet(sent)
    return spark.read.schema(alerts.schema).parquet(sent)


def deduplicated_rule_alerts(spark: SparkSession, data_dir: str, folder: str | None = None,
                             bootstrap_servers: str | None = None) -> DataFrame:
    """rule_id, alert_id, alert, notify_time of every alert published so far from this folder."""
    work = folder or new_work_dir(spark, "deduplicated_rule_alerts")
    return publish_new_alerts(deduplicate_alerts(rule_sql_alerts(spark, data_dir)), work, bootstrap_servers)


# ------------------------------------------------------------ alerts to a topic

def flat_wire_events(spark: SparkSession, data_dir: str, streaming: bool):
    wire = recorded_topic(spark, data_dir, "agent_flat", streaming=streaming)
    return decode_flat(wire, FLAT_SCHEMA, keep=("kafka_partition", "kafka_offset", "broker_time"))


def rule_alerts_stream(spark: SparkSession, events: DataFrame, rule_sql: str, view: str) -> DataFrame:
    """Stamped JSON alerts of a stateless rule over a (streaming) events table."""
    events.createOrReplaceTempView(view)
    return stamped_alerts(spark.sql(rule_sql))


def agent_alerts_to_topic_run(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                              rule_sql: str = VIM_RULE, bootstrap_servers: str | None = None):
    """Start the alert stream: decode, watermark 60 s, rule, stamp, publish; resumes from ``checkpoint``."""
    rows, _quarantine = flat_wire_events(spark, data_dir, streaming=True)
    rows = rows.withWatermark("event_time", "60 seconds")
    alerts = rule_alerts_stream(spark, rows, rule_sql, "agent_flat_events")
    return publish_stream(alerts, target, checkpoint, bootstrap_servers)


def agent_alerts_to_topic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """value: the alert topic's messages after all available input; undecodable ones go to a quarantine."""
    work = folder or new_work_dir(spark, "agent_alerts_to_topic")
    _rows, quarantine = flat_wire_events(spark, data_dir, streaming=True)
    drain(start_landing(quarantine, work, "quarantine"))
    drain(agent_alerts_to_topic_run(spark, data_dir, f"{work}/topic", f"{work}/checkpoint"))
    return spark.read.schema("value STRING").parquet(f"{work}/topic")


def sequence_alert_values(matches: DataFrame) -> DataFrame:
    return stamped_alerts(matches.select("Mid", "first_time", "first_path", "last_time", "last_path"))


def sequence_alerts_run(spark: SparkSession, data_dir: str, work_dir: str,
                        bootstrap_servers: str | None = None):
    """Start the python2.7-then-vim alert stream over the decoded wire; resumable from ``work_dir``.

    Messages are first landed in ``<work_dir>/events``, each (topic, partition, offset) once, and undecodable
    ones in ``<work_dir>/quarantine``.  The sequence job reads what has landed; alerts of each micro-batch go
    to ``<work_dir>/topic``.  Returns the streaming query and the sequence job.
    """
    from logwatch.plans.sequences import PYTHON_PATH, VIM_PATH, single_rule
    from logwatch.streaming.sequences import sequence_stream_job

    rows, bad = decode_flat(recorded_topic(spark, data_dir, "agent_flat", streaming=True), FLAT_SCHEMA,
                            keep=("topic", "kafka_partition", "kafka_offset", "broker_time"))
    land_once(bad, f"{work_dir}/quarantine")
    land_once(rows.select("topic", "kafka_partition", "kafka_offset", "Mid", "event_time", "EventId", "SubFilePath",
                          "broker_time"), f"{work_dir}/events")
    job = sequence_stream_job(f"{work_dir}/job", single_rule(spark, PYTHON_PATH, VIM_PATH),
                              arrival_col="broker_time")

    def publish_matches(matches: DataFrame, batch_id: int) -> None:
        out = sequence_alert_values(matches)
        if bootstrap_servers:
            publish(out, "alerts", bootstrap_servers)
        else:
            out.write.mode("overwrite").parquet(f"{work_dir}/topic/batch={batch_id}")

    job.publish = publish_matches
    job.arrival = "broker_time"
    events = landed_stream(spark, f"{work_dir}/events").select("Mid", "event_time", "EventId", "SubFilePath", "broker_time")
    return job.start(events), job


def sequence_alerts_to_topic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """value: stamped alerts of python2.7-then-vim matches on the decoded wire stream.

    Rows late by a 60 s watermark in broker order are ignored; matches follow
    event-time order per machine; each match is published once.
    """
    work = folder or new_work_dir(spark, "sequence_alerts_to_topic")
    query, job = sequence_alerts_run(spark, data_dir, work)
    drain(query)
    job.close(spark)
    return spark.read.schema("value STRING, batch BIGINT").parquet(f"{work}/topic").select("value")


def user_sql_stream(spark: SparkSession, data_dir: str,
                    sql: str = "SELECT * FROM agent_log_stream") -> DataFrame:
    """Runs caller SQL continuously over the agent-log stream table; returns the printed additions."""
    work = new_work_dir(spark, "user_sql_stream")
    stream = read_table_stream(spark, data_dir, "agent_events").withWatermark("event_time", "60 seconds")
    stream.createOrReplaceTempView("agent_log_stream")
    result = spark.sql(sql)
    q = (result.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    drain(q)
    return spark.read.schema(result.schema).parquet(f"{work}/out")


def print_user_sql_stream(spark: SparkSession, stream: DataFrame, sql: str, view: str = "agent_log_stream"):
    """Console output of the additions of ``sql`` over ``stream`` registered as ``view``."""
    stream.createOrReplaceTempView(view)
    return spark.sql(sql).writeStream.outputMode("append").format("console").start()
