"""Alerts of all rules, their incidents and their context, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from logwatch.plans import alerts, triage
from logwatch.sources.files import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def found(spark, request, tmp_path_factory):
    """Data folder, work folder and all its alerts."""
    data_dir = os.path.join(data_root(), request.param)
    folder = str(tmp_path_factory.mktemp("alerts"))
    return data_dir, [tuple(r) for r in triage.landed_alerts(spark, data_dir, folder).select("rule_id", "severity", "Mid", "time").collect()], folder


def test_incidents_join_close_alerts(spark, found):
    data_dir, rows, _ = found
    by = defaultdict(list)
    for rule, severity, mid, time in rows:
        if mid is not None and time is not None:
            by[mid].append((time, rule, severity))
    want = []
    for mid, own in by.items():
        runs: list = []
        for row in sorted(own):
            if not runs or row[0] - runs[-1][-1][0] > dt.timedelta(hours=1):
                runs.append([])
            runs[-1].append(row)
        want += [(mid, r[0][0], r[-1][0], len(r), len({x[1] for x in r}), max(x[2] for x in r)) for r in runs]
    assert sorted(map(tuple, triage.alert_incidents(spark, data_dir).collect())) == sorted(want)


def test_context_holds_the_events_around_each_alert(spark, found):
    data_dir, rows, _ = found
    columns = ["Mid", "event_time", "EventId", "Tag", "OptProcPath", "SubFilePath"]
    events = defaultdict(set)
    for r in read_table(spark, data_dir, "agent_events").select(*columns).collect():
        events[r.Mid].add(tuple(r)[1:])
    want = {(rule, mid, time, *e) for rule, mid, time in {(r, m, t) for r, _, m, t in rows if m is not None and t is not None}
            for e in events[mid] if time - dt.timedelta(minutes=10) <= e[0] <= time + dt.timedelta(minutes=5)}
    got = [tuple(r) for r in triage.alert_context_events(spark, data_dir).collect()]
    assert len(got) == len(set(got)) == len(want)
    assert set(got) == want


def test_gap_of_exactly_the_limit_still_belongs(spark):
    t = dt.datetime(2026, 3, 2, 10, 59)
    rows = [(1, 2, "m", t), (2, 5, "m", t + dt.timedelta(hours=1)), (1, 2, "m", t + dt.timedelta(hours=2, microseconds=1)), (1, 2, None, t), (1, 2, "m", None)]
    df = spark.createDataFrame(rows, "rule_id long, severity int, Mid string, time timestamp")
    assert [(r.alerts, r.rules, r.severity) for r in triage.incidents(df).orderBy("started_at").collect()] == [(2, 2, 5), (1, 1, 2)]


def test_alerts_of_messages_have_stable_ids(spark, found, tmp_path):
    data_dir, _, _ = found
    first = triage.wire_detection_alerts(spark, data_dir, str(tmp_path / "a")).collect()
    again = triage.wire_detection_alerts(spark, data_dir, str(tmp_path / "b")).collect()
    assert len({(r.rule_id, r.alert) for r in first}) == len({r.alert_id for r in first}) == len(first) > 0
    assert {r.alert_id for r in first} == {r.alert_id for r in again}
    sent = [json.loads(r.value) for r in spark.read.parquet(str(tmp_path / "a" / "topic")).collect()]
    assert {r["alert_id"] for r in sent} == {r.alert_id for r in first}
    assert spark.read.parquet(str(tmp_path / "a" / "quarantine")).count() > 0


def test_alerts_are_published_until_they_are_known_as_sent(spark, tmp_path):
    rows = lambda *texts: alerts.deduplicate_alerts(spark.createDataFrame([(1, t) for t in texts], "rule_id long, alert string"))
    topic = lambda: Counter(json.loads(r.value)["alert"] for r in spark.read.parquet(str(tmp_path / "topic")).collect())
    assert alerts.publish_new_alerts(rows("a", "a", "b"), str(tmp_path)).count() == 2
    sent = alerts.publish_new_alerts(rows("b", "c"), str(tmp_path)).collect()
    assert topic() == Counter("abc") == Counter(r.alert for r in sent)
    keys = {r.key for r in spark.read.parquet(str(tmp_path / "topic")).collect()}
    assert keys == {r.alert_id for r in sent} and len(keys) == 3
