"""Jobs without a SQL statement, against plain-Python evaluations over the same tables."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from logwatch.plans import alerts, udfs
from logwatch.schemas import FLAT_SCHEMA

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z")
INT_RANGE = {"IntegerType()": 2**31, "LongType()": 2**63}


def _reject_constant(name):
    raise ValueError(name)


def _wire_rows(data_dir, topic):
    q = f"SELECT value FROM '{data_dir}/agent_wire.parquet' WHERE topic = '{topic}'"
    return [None if r[0] is None else bytes(r[0]) for r in duckdb.sql(q).fetchall()]


def _object(value):
    """The JSON object of a message, or None when it is not one (strict UTF-8 and JSON)."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _typed(v, dtype):
    """(ok, value) for one field under the job's rules."""
    if v is None:
        return True, None
    kind = repr(dtype)
    if kind in INT_RANGE:
        if isinstance(v, bool):
            return False, None
        if isinstance(v, int) or (isinstance(v, str) and re.fullmatch(r"-?\d+", v)):
            n = int(v)
            return (-INT_RANGE[kind] <= n < INT_RANGE[kind]), n
        return False, None
    if kind == "TimestampType()":
        return (isinstance(v, str) and ISO.fullmatch(v) is not None), None
    return True, v if isinstance(v, str) else json.dumps(v)


def flat_expected(data_dir, schema):
    out = []
    for value in _wire_rows(data_dir, "agent_flat"):
        obj = _object(value)
        if obj is None:
            continue
        ts = obj.get("event_timestamp")
        if not (isinstance(ts, str) and ISO.fullmatch(ts)):
            continue
        row, ok = {}, True
        for f in schema.fields:
            key = "event_timestamp" if f.name == "event_time" else f.name
            good, v = _typed(obj.get(key), f.dataType)
            ok = ok and good
            row[f.name] = v
        if ok:
            out.append(row)
    return out


def test_agent_alerts_match_rule_over_decoded_rows(spark, sf01):
    import datetime as dt
    want = []
    for value in _wire_rows(sf01, "agent_flat"):
        obj = _object(value)
        if obj is None or obj.get("SubFilePath") != "/usr/bin/vim":
            continue
        ts = obj.get("event_timestamp")
        if not (isinstance(ts, str) and ISO.fullmatch(ts)):
            continue
        if not all(_typed(obj.get(f.name), f.dataType)[0] for f in FLAT_SCHEMA.fields if f.name != "event_time"):
            continue
        when = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        alert = {"Mid": obj.get("Mid"), "Tag": obj.get("Tag"), "EventId": _typed(obj.get("EventId"),
                                                                                 FLAT_SCHEMA["EventId"].dataType)[1],
                 "event_time": int(round(when.timestamp() * 1000))}
        want.append({k: v for k, v in alert.items() if v is not None})
    got = []
    for row in alerts.agent_alerts_to_topic(spark, sf01).collect():
        a = json.loads(row.value)
        assert isinstance(a.pop("notify_id"), str) and a.pop("notify_time") > 0
        got.append(a)
    assert len(want) > 0
    assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, want))


def _is_utf8(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_cmdline_hash_over_table(spark, sf01):
    def java_hash(s, factor=10):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
        h = (h * factor) % 2**32
        return h - 2**32 if h >= 2**31 else h
    cmds = [r[0] for r in duckdb.sql(f"SELECT DISTINCT OptCmdline FROM '{sf01}/agent_events.parquet' "
                                     "WHERE OptCmdline IS NOT NULL").fetchall()]
    got = {r.cmdline: r.hash for r in udfs.cmdline_scaled_hash(spark, sf01).collect()}
    assert got == {c: java_hash(c) for c in cmds}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_rule_sql_alerts_portable_rules(spark, sf01, folder):
    """Rules whose SQL DuckDB also accepts give the same alert objects."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW agent_events AS SELECT * FROM '{sf01}/agent_events.parquet'")
    rules = con.execute(f"SELECT rule_id, rule_sql FROM '{sf01}/detection_rules.parquet' "
                        "WHERE kind = 'sql' AND enabled").fetchall()
    got = {}
    for r in alerts.rule_sql_alerts(spark, sf01).collect():
        got.setdefault(r.rule_id, []).append(json.loads(r.alert))
    checked = 0
    for rule_id, sql in rules:
        try:
            res = con.execute(sql)
        except duckdb.Error:
            continue
        names = [d[0] for d in res.description]
        want = []
        for row in res.fetchall():
            obj = {}
            for n, v in zip(names, row):
                if v is None:
                    continue
                if hasattr(v, "timestamp"):
                    v = int(round(v.timestamp() * 1000))
                obj[n] = v
            want.append(obj)
        assert sorted(map(json.dumps, got.get(rule_id, []))) == sorted(map(json.dumps, want)), rule_id
        checked += 1
    assert checked >= 5


def test_deduplicated_alerts_are_distinct_with_stable_ids(spark, sf01):
    first = {(r.rule_id, r.alert): r.alert_id for r in alerts.deduplicated_rule_alerts(spark, sf01).collect()}
    again = {(r.rule_id, r.alert): r.alert_id for r in alerts.deduplicated_rule_alerts(spark, sf01).collect()}
    assert first == again and len(set(first.values())) == len(first)
    raw = {(r.rule_id, r.alert) for r in alerts.rule_sql_alerts(spark, sf01).collect()}
    assert set(first) == raw


def test_sequence_alerts_to_topic_against_loop(spark, sf01):
    import datetime as dt
    q = (f"SELECT kafka_partition, kafka_offset, value, broker_time FROM '{sf01}/agent_wire.parquet' "
         "WHERE topic = 'agent_flat'")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    seen, rows = set(), []
    for part, off, value, broker in con.execute(q).fetchall():
        if (part, off) in seen:
            continue
        seen.add((part, off))
        obj = _object(None if value is None else bytes(value))
        if obj is None or not (isinstance(obj.get("event_timestamp"), str) and ISO.fullmatch(obj["event_timestamp"])):
            continue
        if not all(_typed(obj.get(f.name), f.dataType)[0] for f in FLAT_SCHEMA.fields if f.name != "event_time"):
            continue
        when = dt.datetime.fromisoformat(obj["event_timestamp"].replace("Z", "+00:00"))
        eid = _typed(obj.get("EventId"), FLAT_SCHEMA["EventId"].dataType)[1]
        rows.append((obj.get("Mid"), when, eid, obj.get("SubFilePath"), broker))
    kept = []
    for r in rows:
        earlier = [x[1] for x in rows if x[4] < r[4]]
        if not earlier or r[1] >= max(earlier) - dt.timedelta(seconds=60):
            kept.append(r)
    want = []
    for m in {r[0] for r in kept}:
        open_a = None
        for r in sorted((r for r in kept if r[0] == m),
                        key=lambda r: (r[1], r[2] is None, r[2] or 0, r[4], r[3] or "")):
            if r[3] == "/usr/bin/python2.7" and open_a is None:
                open_a = r
            elif r[3] == "/usr/bin/vim" and open_a is not None:
                want.append({"Mid": m, "first_time": int(open_a[1].timestamp() * 1000),
                             "first_path": open_a[3], "last_time": int(r[1].timestamp() * 1000),
                             "last_path": r[3]})
                open_a = None
    got = []
    for row in alerts.sequence_alerts_to_topic(spark, sf01).collect():
        a = json.loads(row.value)
        assert isinstance(a.pop("notify_id"), str) and a.pop("notify_time") > 0
        got.append(a)
    assert len(want) > 0
    assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, want))
