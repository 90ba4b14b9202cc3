"""Connectors with injected clients: the reputation lookup and list-store pushes."""

from __future__ import annotations

import json
import os
import tempfile

from logwatch.operators.lookup import lookup_levels, parse_reply
from logwatch.sinks.lists import list_contents, push_to_lists

# Replies made up for the test, in the shape the reputation service returns.
STUB_REPLIES = {
    "0096431a7a2c7313eb6272ac32f04639": (200, '[{"SafeLevel":1},{"SafeLevel":9}]'),
    "008fba2b987174a9b80e47bce8904335": (200, '[{"SafeLevel":3}]'),
    "unknown-key": (200, "[]"),
    "empty-object": (200, "[{}]"),
    "server-error": (500, '{"error":"internal"}'),
    "bad-json": (200, '[{"SafeLevel":3'),
    "quoted": (200, '[{"SafeLevel":"4"}]'),
}


def make_stub_factory():
    """A client factory defined in a closure, so that executors receive it by value."""
    replies = dict(STUB_REPLIES)

    def factory():
        def ask(key):
            if key == "timeout":
                raise TimeoutError("read timed out")
            return replies.get(key, (503, ""))
        return ask
    return factory


def test_parse_reply_rules():
    assert parse_reply(200, '[{"SafeLevel":1},{"SafeLevel":9}]') == 1
    assert parse_reply(200, "[{}]") == 0
    assert parse_reply(200, "[]") is None
    assert parse_reply(200, '{"SafeLevel":9}') is None
    assert parse_reply(200, "") is None
    assert parse_reply(500, '[{"SafeLevel":1}]') is None
    assert parse_reply(200, '[1, {"SafeLevel":2}]') is None
    assert parse_reply(200, '[{"SafeLevel":"4"}]') == 4


def test_lookup_levels_once_per_distinct_key(spark):
    keys = ["0096431a7a2c7313eb6272ac32f04639"] + ["008fba2b987174a9b80e47bce8904335"] * 3 + \
        ["unknown-key", "empty-object", "server-error", "bad-json", "quoted", "timeout", None]
    df = spark.createDataFrame([(k,) for k in keys], "mid STRING").repartition(4)
    out = {r.md5: (r.safe_level, r.requests, r.failures) for r in lookup_levels(df, "mid", make_stub_factory()).collect()}
    assert out == {
        "0096431a7a2c7313eb6272ac32f04639": (1, 1, 0), "008fba2b987174a9b80e47bce8904335": (3, 1, 0),
        "unknown-key": (-1, 1, 1), "empty-object": (0, 1, 0), "server-error": (-1, 1, 1), "bad-json": (-1, 1, 1),
        "quoted": (4, 1, 0), "timeout": (-1, 1, 1)}


def test_list_pushes_match_list_contents(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2)
    rows = [("a", t0 + dt.timedelta(seconds=s), line) for s, line in
            [(1, "x"), (2, "y"), (3, None), (4, ""), (5, "y")]] + \
           [("b", t0 + dt.timedelta(hours=5), "z"), ("b", t0, "w")]
    df = spark.createDataFrame(rows, "mid STRING, received_at TIMESTAMP, line STRING")
    folder = tempfile.mkdtemp(prefix="lists-")

    class FileListStore:
        """A list store that appends each push to a file, standing in for a key-value server."""

        def __init__(self, path):
            self.path = path

        def lpush(self, key, *values):
            with open(self.path, "a", encoding="utf-8") as f:
                for v in values:
                    f.write(json.dumps([key, v]) + "\n")

    def factory():
        return FileListStore(os.path.join(folder, f"pushes-{os.getpid()}-{id(object())}.jsonl"))

    push_to_lists(df, "mid", "line", ["received_at"], factory, batch_size=2)
    lists: dict[str, list] = {}
    for name in sorted(os.listdir(folder)):
        for line in open(os.path.join(folder, name), encoding="utf-8"):
            k, v = json.loads(line)
            lists.setdefault(k, []).insert(0, v)  # LPUSH puts each value at the head
    want = {}
    for r in list_contents(df, "mid", "line", "received_at").orderBy("key", "position").collect():
        want.setdefault(r.key, []).append(r.value)
    assert lists == want == {"a": ["y", "", "y", "x"], "b": ["z", "w"]}


def test_streamed_pushes_equal_list_contents(spark, sf001):
    from logwatch.plans import words
    from logwatch.streaming.incremental import drain

    folder = tempfile.mkdtemp(prefix="stream-lists-")

    class FileListStore:
        """Appends each push to a file, standing in for a key-value server."""

        def __init__(self, path):
            self.path = path

        def lpush(self, key, *values):
            with open(self.path, "a", encoding="utf-8") as f:
                for v in values:
                    f.write(json.dumps([key, v]) + "\n")

    def factory():
        return FileListStore(os.path.join(folder, f"pushes-{os.getpid()}.jsonl"))

    drain(words.push_lines_stream(spark, sf001, factory, os.path.join(tempfile.mkdtemp(), "ckpt"),
                                  per_machine=True))
    lists: dict[str, list] = {}
    for name in sorted(os.listdir(folder)):
        for line in open(os.path.join(folder, name), encoding="utf-8"):
            k, v = json.loads(line)
            lists.setdefault(k, []).insert(0, v)
    want: dict[str, list] = {}
    for r in words.lines_by_machine_lists(spark, sf001).orderBy("key", "position").collect():
        want.setdefault(r.key, []).append(r.value)
    assert {k: sorted(v) for k, v in lists.items()} == {k: sorted(v) for k, v in want.items()}
    assert sum(map(len, lists.values())) == sum(map(len, want.values()))
