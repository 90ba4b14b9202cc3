"""Streaming jobs equal their batch forms, across micro-batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of_spark
from logwatch.sources.files import read_table

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
A, B, X = "/usr/bin/python2.7", "/usr/bin/vim", "/bin/ls"


def _split_by_arrival(spark, df, parts: int) -> str:
    """Write ``df`` as ``parts`` files in arrival order, as a stream would land them."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    bounds = df.select(F.percentile_approx(F.unix_micros("process_timestamp"),
                                           [i / parts for i in range(1, parts)]).alias("q")).first().q
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("process_timestamp") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("process_timestamp") <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
        # move the single part file up as events_<i>.parquet is not needed: read the folder recursively
    return folder


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_window_ends_stream_equals_batch(spark, sf01):
    from logwatch.session import new_work_dir
    from logwatch.plans import windows
    from logwatch.streaming.incremental import run_to_end
    from logwatch.streaming.windows import window_ends_job

    events = read_table(spark, sf01, "agent_events").select("process_timestamp", "event_time")
    folder = _split_by_arrival(spark, events, 4)
    job = window_ends_job(new_work_dir(spark, "window_ends_test"))
    got = run_to_end(job, _stream(spark, folder, events.schema))
    assert got.count() == got.distinct().count()  # each window once
    assert rows_of_spark(got) == rows_of_spark(windows.two_hour_window_ends_batch(spark, sf01))


def test_changelog_and_idle_streams_equal_batch(spark, sf01):
    from logwatch.plans import machines
    from logwatch.session import new_work_dir
    from logwatch.streaming.counts import changelog_job, idle_counts_job
    from logwatch.streaming.incremental import run_to_end

    events = read_table(spark, sf01, "agent_events").select("Mid", "process_timestamp", "EventId", "event_time")
    folder = _split_by_arrival(spark, events, 4)
    log = run_to_end(changelog_job(new_work_dir(spark, "changelog_test")), _stream(spark, folder, events.schema))
    assert rows_of_spark(log) == rows_of_spark(machines.machine_count_changelog_batch(spark, sf01))
    idle = run_to_end(idle_counts_job(new_work_dir(spark, "idle_test"), machines.IDLE_RETENTION),
                      _stream(spark, folder, events.schema))
    assert rows_of_spark(idle) == rows_of_spark(machines.idle_expiry_counts_batch(spark, sf01))


def test_window_counts_stream_equals_batch(spark, sf01):
    from logwatch.plans import windows
    from logwatch.session import new_work_dir
    from logwatch.streaming.incremental import run_to_end
    from logwatch.streaming.windows import window_counts_job

    events = read_table(spark, sf01, "agent_events").select("process_timestamp", "Tag")
    folder = _split_by_arrival(spark, events, 4)
    job = window_counts_job(new_work_dir(spark, "tag_windows_test"), "process_timestamp", ["Tag"],
                            "Tag STRING", "1 second")
    got = run_to_end(job, _stream(spark, folder, events.schema))
    assert rows_of_spark(got) == rows_of_spark(windows.tag_second_window_counts_batch(spark, sf01))


def test_upsert_counts_resume_exactly_once(spark, sf001):
    import shutil

    from pyspark.sql import functions as F

    from logwatch.plans import machines
    from logwatch.sources.files import read_table_stream
    from logwatch.streaming.incremental import run_to_end

    data = tempfile.mkdtemp(prefix="upsert-in-")
    shutil.copy(os.path.join(sf001, "agent_events.parquet"), os.path.join(data, "agent_events.parquet"))
    work = tempfile.mkdtemp(prefix="upsert-job-")
    run_to_end(machines.counts_job(work), read_table_stream(spark, data, "agent_events").select("Mid"))
    inc = os.path.join(tempfile.mkdtemp(prefix="upsert-inc-"), "t")
    read_table(spark, sf001, "agent_events").where(F.col("Mid").startswith("ffff")).coalesce(1).write.parquet(inc)
    part = [f for f in os.listdir(inc) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(inc, part), os.path.join(data, "agent_events-0001.parquet"))
    job = machines.counts_job(work)
    run_to_end(job, read_table_stream(spark, data, "agent_events").select("Mid"))
    both = read_table(spark, sf001, "agent_events").unionByName(spark.read.parquet(inc))
    want = both.groupBy("Mid").agg(F.count(F.lit(1)).alias("events"))
    assert rows_of_spark(job.current_state(spark)) == rows_of_spark(want)


def _split_by_machine(events, parts: int) -> str:
    """Files that interleave in arrival time: each holds some machines' rows of the whole period."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for i in range(parts):
        (events.where(F.pmod(F.crc32("Mid"), F.lit(parts)) == i).coalesce(1)
         .write.parquet(os.path.join(folder, f"part{i:03d}")))
    return folder


def test_rows_wait_as_long_as_the_hold_and_old_states_go(spark):
    """Batches up to 20 s out of order: a hold of 30 s judges every row in arrival order."""
    from logwatch.session import new_work_dir
    from logwatch.streaming.counts import changelog_job

    schema = "Mid STRING, event_time TIMESTAMP, EventId BIGINT, process_timestamp TIMESTAMP"
    folder = tempfile.mkdtemp(prefix="stream-in-")
    job = changelog_job(new_work_dir(spark, "hold_test"))
    job.arrival, job.hold_seconds = "process_timestamp", 30
    starts = [20, 0, 60, 40, 100, 80]
    for n, start in enumerate(starts):
        rows = [("m", T0, start + i, T0 + dt.timedelta(seconds=start + i)) for i in range(3)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"f{n}"))
        job.start(_stream(spark, folder, schema)).awaitTermination()
    for kind in ("state", "waiting"):
        kept = [d for d in os.listdir(job.work_dir.removeprefix("file:") + f"/{kind}") if d.startswith("batch=")]
        assert sorted(kept) == ["batch=4", "batch=5"]
    early = job.output(spark).where("is_add").count()
    assert 0 < early < 18  # emitted while the stream ran, not only at its end
    job.close(spark)
    got = sorted(r.cnt for r in job.output(spark).where("is_add").collect())
    assert got == list(range(1, 19))


def test_every_row_has_one_turn_under_a_hold(spark):
    """Rows without an arrival time and rows later than the hold are judged with the batch that brings them."""
    from logwatch.session import new_work_dir
    from logwatch.streaming.incremental import IncrementalJob

    schema = "id LONG, at TIMESTAMP"
    turns = IncrementalJob(new_work_dir(spark, "turns"), spark.createDataFrame([], "id LONG").schema,
                           spark.createDataFrame([], "id LONG, turn LONG").schema,
                           lambda batch, state, n: (batch.select("id", F.lit(n).cast("long").alias("turn")), state))
    turns.arrival, turns.hold_seconds = "at", 10
    folder = tempfile.mkdtemp(prefix="stream-in-")
    batches = [[(1, None)], [(2, 0), (3, 5)], [(4, 100), (5, None)], [(6, 3)], [(7, 105), (8, 90)]]
    for n, rows in enumerate(batches):
        timed = [(i, None if s is None else T0 + dt.timedelta(seconds=s)) for i, s in rows]
        spark.createDataFrame(timed, schema).coalesce(1).write.parquet(os.path.join(folder, f"f{n}"))
        turns.start(_stream(spark, folder, schema)).awaitTermination()
    got = {r.id: r.turn for r in turns.output(spark).collect()}
    assert got == {1: 0, 2: 2, 3: 2, 5: 2, 6: 3, 8: 4}
    turns.close(spark)
    rows = turns.output(spark).collect()
    assert {r.id: r.turn for r in rows} == got | {4: 5, 7: 5} and len(rows) == 8
