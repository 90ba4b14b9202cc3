"""Alerts of all rules together, as analysts work on them.

* ``machine_alert_rollup``: alerts per machine, rule and day.
* ``alert_incidents``: alerts of a machine that follow one another closely, joined.
* ``alert_context_events``: what else happened on the machine around each alert.
* ``wire_detection_alerts``: every rule over the decoded agent messages, each alert published once.

SQL rules and sequence rules count alike.  A rule whose SQL fails gives no alerts, stops no other rule and is
reported in ``<folder>/failures``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwatch.operators.alerts import alert_json, stable_alert_id, stamp_fields
from logwatch.operators.decode import decode_flat
from logwatch.operators.ordered import time_chunk
from logwatch.plans.alerts import FAILURE_SCHEMA, run_sql_rules
from logwatch.plans.sequences import rule_matches
from logwatch.schemas import FLAT_SCHEMA
from logwatch.session import materialize, new_work_dir
from logwatch.sinks.topics import publish
from logwatch.sources.files import read_table
from logwatch.sources.topics import once_per_message, recorded_topic

INCIDENT_GAP_SECONDS = 3_600
BEFORE_SECONDS, AFTER_SECONDS = 600, 300


def machine_and_time(result: DataFrame) -> list[Column]:
    """``Mid`` and ``time`` of a rule's result rows: ``event_time`` or else the first timestamp; null where missing."""
    by_name = {f.name.lower(): f for f in reversed(result.schema.fields)}
    stamps = [f for f in result.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    time = by_name.get("event_time") or (stamps[0] if stamps else None)
    pick = lambda f, kind: (F.col(f"`{f.name}`") if f else F.lit(None)).try_cast(kind)
    return [pick(by_name.get("mid"), "string").alias("Mid"), pick(time, "timestamp").alias("time")]


def report_failures(spark: SparkSession, failures: list, folder: str) -> None:
    spark.createDataFrame(failures, FAILURE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/failures")


def all_alerts(spark: SparkSession, events: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """rule_id, rule_name, severity, Mid, time of every alert of every enabled rule, repeats kept."""
    failures: list = []
    found = run_sql_rules(spark, events, rules, failures, f"{folder}/rules", machine_and_time, "Mid STRING, time TIMESTAMP")
    report_failures(spark, failures, folder)
    matches = rule_matches(events, rules).select("rule_id", "Mid", F.col("last_time").alias("time"))
    return (found.drop("rule_name").unionByName(matches)
            .join(rules.select("rule_id", "rule_name", "severity"), "rule_id"))


def landed_alerts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return all_alerts(spark, read_table(spark, data_dir, "agent_events"), read_table(spark, data_dir, "detection_rules"), folder)


# ------------------------------------------------------------ rollup and incidents

def machine_alert_rollup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Mid, day, rule_id, rule_name, severity, alerts: alerts per machine, UTC day and rule."""
    alerts = landed_alerts(spark, data_dir, folder or new_work_dir(spark, "machine_alert_rollup"))
    return (alerts.groupBy("Mid", F.to_date("time").alias("day"), "rule_id", "rule_name", "severity")
            .agg(F.count(F.lit(1)).alias("alerts")))


def incidents(alerts: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Mid, started_at, ended_at, alerts, rules, severity of each run of alerts that are at most the gap apart.

    Alerts within one stretch of the gap's length always belong together, so they are summed up first and only
    stretches are put in order.
    """
    stretches = (alerts.where(F.col("Mid").isNotNull() & F.col("time").isNotNull())
                 .groupBy("Mid", time_chunk("time", gap_seconds).alias("stretch"))
                 .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("alerts"),
                      F.collect_set("rule_id").alias("rules"), F.max("severity").alias("severity")))
    order = Window.partitionBy("Mid").orderBy("stretch")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(gap_seconds)))
    opens = F.coalesce(F.col("start") > F.lag("end").over(order) + gap, F.lit(True))
    return (stretches.withColumn("opens", opens).withColumn("incident", F.count_if("opens").over(order))
            .groupBy("Mid", "incident")
            .agg(F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("alerts").alias("alerts"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("rules")))).cast("long").alias("rules"),
                 F.max("severity").alias("severity"))
            .drop("incident"))


def alert_incidents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return incidents(landed_alerts(spark, data_dir, folder or new_work_dir(spark, "alert_incidents")))


# ------------------------------------------------------------ context

def context_events(alerts: DataFrame, events: DataFrame, before_seconds: int = BEFORE_SECONDS,
                   after_seconds: int = AFTER_SECONDS) -> DataFrame:
    """rule_id, Mid, alert_time and the events of the same machine from shortly before to shortly after it.

    Both sides meet in time slots as long as the whole span, so a busy machine is spread over its slots.
    """
    span = before_seconds + after_seconds
    seconds = lambda n: F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(n)))
    slot = lambda time: F.floor(F.unix_micros(time) / (span * 1_000_000))
    first, last = F.col("alert_time") - seconds(before_seconds), F.col("alert_time") + seconds(after_seconds)
    asked = (alerts.where(F.col("Mid").isNotNull() & F.col("time").isNotNull())
             .select("rule_id", "Mid", F.col("time").alias("alert_time")).distinct()
             .withColumn("slot", F.explode(F.sequence(slot(first), slot(last)))))
    around = (events.select("Mid", "event_time", "EventId", "Tag", "OptProcPath", "SubFilePath").distinct()
              .withColumn("slot", slot(F.col("event_time"))))
    return (asked.join(around, ["Mid", "slot"]).where(F.col("event_time").between(first, last))
            .select("rule_id", "Mid", "alert_time", "event_time", "EventId", "Tag", "OptProcPath", "SubFilePath"))


def alert_context_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    work = folder or new_work_dir(spark, "alert_context_events")
    return context_events(landed_alerts(spark, data_dir, work), read_table(spark, data_dir, "agent_events"))


# ------------------------------------------------------------ alerts of the decoded messages

def wire_detection_alerts(spark: SparkSession, data_dir: str, folder: str | None = None,
                          bootstrap_servers: str | None = None) -> DataFrame:
    """rule_id, rule_name, severity, alert, alert_id, notify_time: every enabled rule over the agent_flat messages.

    Each message is used once.  ``alert_id`` depends only on rule and alert, so what a repeated run sends again
    can be told apart downstream.  The alerts go to the topic ``alerts``, or to ``<folder>/topic`` without a
    broker; undecodable messages go to ``<folder>/quarantine``.
    """
    work = folder or new_work_dir(spark, "wire_detection_alerts")
    rows, bad = decode_flat(once_per_message(recorded_topic(spark, data_dir, "agent_flat")), FLAT_SCHEMA)
    bad.write.mode("overwrite").parquet(f"{work}/quarantine")
    events, rules = materialize(rows, f"{work}/events"), read_table(spark, data_dir, "detection_rules")
    failures: list = []
    found = run_sql_rules(spark, events, rules, failures, f"{work}/rules").drop("rule_name")
    report_failures(spark, failures, work)
    matches = rule_matches(events, rules)
    matched = matches.select("rule_id", alert_json(matches.drop("rule_id")).alias("alert"))
    distinct = found.unionByName(matched).distinct().join(rules.select("rule_id", "rule_name", "severity"), "rule_id")
    alerts = materialize(distinct.select(
        "rule_id", "rule_name", "severity", "alert", stable_alert_id(F.col("rule_id"), F.col("alert")).alias("alert_id"),
        stamp_fields()["notify_time"].alias("notify_time")), f"{work}/alerts")
    publish(alerts.select(F.to_json(F.struct(*alerts.columns)).alias("value")), "alerts" if bootstrap_servers else f"{work}/topic",
            bootstrap_servers)
    return alerts
