"""Jobs over machines, processes and file hashes against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of_duckdb, rows_of_spark
from logwatch.operators.asof import latest_before, next_row
from logwatch.operators.lookup import lookup_missing
from logwatch.plans import history, reputation

CASES = [
    (history.silent_machine_periods, history.SILENT_MACHINE_PERIODS_SQL),
    (history.machine_attribute_history, history.MACHINE_ATTRIBUTE_HISTORY_SQL),
    (history.process_lineage, history.PROCESS_LINEAGE_SQL),
    (history.program_pair_prevalence, history.PROGRAM_PAIR_PREVALENCE_SQL),
    (reputation.lookup_requests_per_key, reputation.LOOKUP_REQUESTS_PER_KEY_SQL),
    (reputation.file_hash_prevalence, reputation.FILE_HASH_PREVALENCE_SQL),
    (reputation.revised_file_verdicts, reputation.REVISED_FILE_VERDICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_statement(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    got, want = rows_of_spark(job(spark, data_dir)), rows_of_duckdb(data_dir, sql)
    assert len(got) == len(want) > 0
    assert got == want


T0 = dt.datetime(2026, 3, 2)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("inclusive,want", [(True, [None, "b", "b", "c", "d"]), (False, [None, "a", "b", "b", "d"])])
def test_latest_before_across_chunks(spark, inclusive, want):
    rows = spark.createDataFrame([(None, at(s), s) for s in (1, 5, 20, 300, 9_000)], "k string, t timestamp, s int")
    facts = spark.createDataFrame([(None, at(s), n, v) for s, n, v in
                                   [(2, 1, "a"), (5, 1, "x"), (5, 2, "b"), (300, 1, "c"), (301, 1, "d")]] + [("other", at(0), 1, "z")],
                                  "k string, u timestamp, n int, v string")
    got = latest_before(rows, facts, ["k"], "t", F.struct("u", "n"), F.col("v"), "v", "u", inclusive).orderBy("s").collect()
    assert [r.v for r in got] == want


def test_next_row_across_chunks(spark):
    rows = spark.createDataFrame([("a", at(s)) for s in (0, 3, 4, 50, 5_000)] + [("b", at(3))], "k string, t timestamp")
    got = next_row(rows, ["k"], "t", F.col("t"), "later").orderBy("k", "t").collect()
    assert [r.later for r in got] == [at(3), at(4), at(50), at(5_000), None, None]


def test_long_lineage_and_reused_process_ids(spark, tmp_path):
    # A chain of 37 processes, then process 1 starts anew and has one child.
    rows = [("m", "proc_exec", n + 1, n, at(n), n, f"/{n}") for n in range(37)]
    rows += [("m", "proc_exec", 1, None, at(100), 50, "/new"), ("m", "proc_exec", 99, 1, at(101), 51, "/child"), rows[5]]
    events = spark.createDataFrame(rows, "Mid string, Tag string, SubPid long, OptPid long, event_time timestamp, EventId long, SubFilePath string")
    got = {r.SubFilePath: (r.depth, r.root_path) for r in
           history.trace_lineage(history.started_processes(events), str(tmp_path)).collect()}
    assert got == {f"/{n}": (n, "/0") for n in range(37)} | {"/new": (0, "/new"), "/child": (1, "/new")}


def test_program_pairs_count_machines_once(spark):
    rows = [(m, "proc_exec", pid, parent, at(t), t, path) for m, pid, parent, t, path in [
        ("m", 1, None, 0, "/sh"), ("m", 2, 1, 1, "/vi"), ("m", 3, 1, 2, "/vi"), ("n", 1, None, 5, "/sh"), ("n", 2, 1, 6, "/vi"),
        ("n", 1, None, 7, "/web"), ("n", 3, 1, 8, "/vi"), ("n", 4, 77, 9, "/vi"), ("o", 5, 4, 9, None)]]
    events = spark.createDataFrame(rows + rows[:2], "Mid string, Tag string, SubPid long, OptPid long, event_time timestamp, EventId long, SubFilePath string")
    got = {(r.parent_path, r.child_path): (r.starts, r.machines, r.first_seen, r.child_machines)
           for r in history.program_pairs(history.with_parents(history.started_processes(events))).collect()}
    assert got == {("/sh", "/vi"): (3, 2, at(1), 2), ("/web", "/vi"): (1, 1, at(8), 2), (None, "/vi"): (1, 1, at(9), 2),
                   (None, "/sh"): (2, 2, at(0), 2), (None, "/web"): (1, 1, at(7), 1), (None, None): (1, 1, at(9), 1)}


def test_answers_are_kept_between_runs(spark, tmp_path):
    def client():
        return lambda key: (200, '[{"SafeLevel": 3}]') if key != "down" else (503, "")

    folder = str(tmp_path)
    keys = spark.createDataFrame([("a",), ("a",), ("down",), (None,)], "md5 string")
    first = {r.md5: (r.safe_level, r.requests, r.failures) for r in lookup_missing(keys, "md5", client, folder).collect()}
    assert first == {"a": (3, 1, 0), "down": (-1, 1, 1)}
    more = spark.createDataFrame([("a",), ("b",), ("down",)], "md5 string")
    assert {r.md5 for r in lookup_missing(more, "md5", client, folder).collect()} == {"b", "down"}
