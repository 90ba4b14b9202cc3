"""A machine holding a third of all rows, spread over many time chunks, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logwatch.operators import changelog, lateness
from logwatch.sinks.lists import list_contents

T0 = dt.datetime(2026, 3, 2)
A, B = "/usr/bin/python2.7", "/usr/bin/vim"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = []
    eid = 0
    for m in ["ffff"] + [f"m{i:02d}" for i in range(20)]:
        n = 2000 if m == "ffff" else 200
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([0, 0, 1, 3, 7, 30, 400, 6000]))
            eid += 1
            event = t - dt.timedelta(seconds=rnd.choice([0, 0, 0, 5, 90, 4000]))
            path = rnd.choice([A, A, B, B, "/bin/ls", None])
            out.append((m, event, eid if rnd.random() > 0.05 else None, path, t))
    return out


SCHEMA = "Mid STRING, event_time TIMESTAMP, EventId BIGINT, SubFilePath STRING, process_timestamp TIMESTAMP"


def _key(r):
    """Event order: time, id (nulls last), arrival, path."""
    return (r[1], r[2] is None, r[2] or 0, r[4], r[3] or "")


def test_counts_and_idle_hot_machine(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    counted = changelog.running_counts(df, ["Mid"], "process_timestamp", ("EventId", "event_time"))
    got = sorted((r.Mid, r.cnt) for r in counted.collect())
    want = sorted((m, i + 1) for m in {r[0] for r in rows} for i in range(sum(1 for r in rows if r[0] == m)))
    assert got == want
    idle = changelog.running_counts(df, ["Mid"], "process_timestamp", ("EventId", "event_time"),
                                    idle="90 minutes").collect()
    want_idle = []
    for m in {r[0] for r in rows}:
        prev, cnt = None, 0
        for r in sorted((r for r in rows if r[0] == m), key=lambda r: r[4]):
            cnt = 1 if prev is None or r[4] - prev > dt.timedelta(minutes=90) else cnt + 1
            prev = r[4]
            want_idle.append((m, cnt))
    assert sorted((r.Mid, r.cnt) for r in idle) == sorted(want_idle)


def test_list_positions_hot_key(spark, rows):
    # every pushed value is unique here, so each position can be traced back to its arrival time
    data = [("k", r[4], None if r[3] is None else f"{i}") for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "key STRING, t TIMESTAMP, v STRING")
    got = sorted((r.position, r.value) for r in list_contents(df, "key", "v", "t").collect())
    kept = [d for d in data if d[2] is not None]
    assert [p for p, _v in got] == list(range(len(kept)))
    times = [rows[int(v)][4] for _p, v in got]
    assert times == sorted(times, reverse=True)  # newest at the head


def test_late_rows_against_loop(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    late = lateness.late_rows(df, "process_timestamp", "event_time", 60).collect()
    want = 0
    for r in rows:
        earlier = [x[1] for x in rows if x[4] < r[4]]
        if earlier and r[1] < max(earlier) - dt.timedelta(seconds=60):
            want += 1
    assert len(late) == want and want > 0
