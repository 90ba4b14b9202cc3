"""Dead letters, the merged event table, start times and replays."""

from __future__ import annotations

import json
import os
from importlib import resources

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import data_root, rows_of_duckdb, rows_of_spark
from logwatch.operators.decode import decode_flat, decode_nested
from logwatch.plans import alerts, messages, windows, words
from logwatch.schemas import FLAT_SCHEMA
from logwatch.sources.files import read_table, read_table_stream
from logwatch.sources.topics import recorded_topic
from logwatch.streaming.incremental import drain
from logwatch.streaming.once import landing_once_job


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_dead_letters_equal_statement_and_are_added_once(spark, data_dir, tmp_path):
    got = rows_of_spark(messages.wire_dead_letters(spark, data_dir, str(tmp_path)))
    assert got == rows_of_duckdb(data_dir, messages.WIRE_DEAD_LETTERS_SQL)
    assert {r[5] for r in got} >= {"null_value", "not_utf8", "not_json_object", "missing_event_time"}
    assert messages.wire_dead_letters(spark, data_dir, str(tmp_path)).count() == len(got)


def test_every_message_is_an_event_or_a_dead_letter(spark, data_dir):
    place = list(messages.MESSAGE)
    events = messages.unified_wire_events(spark, data_dir)
    dead = messages.wire_dead_letters(spark, data_dir)
    got = [tuple(r) for r in events.select(place).unionByName(dead.select(place)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {tuple(r) for r in recorded_topic(spark, data_dir, None).select(place).collect()}
    sent = {(r.topic, r.kafka_partition, r.kafka_offset): r.value for r in recorded_topic(spark, data_dir, None).collect()}
    for r in events.collect():
        doc = json.loads(bytes(sent[tuple(r)[:3]]).decode())
        if r.topic == "edr_envelope":
            doc = {k.lower(): v for k, v in doc.items()}
            try:
                inner = json.loads(doc.get("rawlog"))
            except (TypeError, ValueError):
                inner = None
            inner = inner if isinstance(inner, dict) else {}
            mid, tag = doc.get("mid"), doc.get("tag")
        else:
            inner = doc if r.topic == "agent_flat" else doc.get("Rawlog")
            mid, tag = doc.get("Mid"), doc.get("Tag")
        kind = inner and inner.get("Type")
        if r.topic == "agent_nested" and inner is not None:
            kind = kind or 0
        assert (r.Mid, r.Tag, r.SubFilePath) == (mid, tag, inner and inner.get("SubFilePath")) or not inner
        assert r.Type == (int(kind) if kind not in (None, {}) and str(kind).lstrip("-").isdigit() else None)


def test_flat_messages_land_once(spark, data_dir, tmp_path):
    rows = messages.wire_landing_flat(spark, data_dir, str(tmp_path))
    want, bad = decode_flat(recorded_topic(spark, data_dir, "agent_flat"), FLAT_SCHEMA, keep=messages.MESSAGE)
    assert rows_of_spark(rows) == rows_of_spark(want.distinct())
    assert spark.read.parquet(str(tmp_path / "quarantine" / "out")).count() == bad.distinct().count()


def test_sequence_alerts_go_on_with_later_messages(spark, tmp_path):
    """Agent messages made up for the test: python2.7 in one file, vim in a later one, both sent twice."""
    def send(name: str, offset: int, path: str) -> None:
        value = json.dumps({"Mid": "m", "event_timestamp": f"2026-01-01T00:00:0{offset}Z", "SubFilePath": path})
        (spark.createDataFrame([("agent_flat", 0, offset, value)] * 2, "topic string, kafka_partition int, kafka_offset long, text string")
         .select("topic", "kafka_partition", "kafka_offset", F.lit(None).cast("binary").alias("msg_key"),
                 F.encode("text", "UTF-8").alias("value"),
                 F.timestamp_seconds(F.lit(1_767_225_600) + F.col("kafka_offset")).alias("broker_time"))
         .write.parquet(str(tmp_path / f"{name}.parquet")))

    run = lambda: [json.loads(r.value) for r in alerts.sequence_alerts_to_topic(spark, str(tmp_path), str(tmp_path / "job")).collect()]
    send("agent_wire", 1, "/usr/bin/python2.7")
    assert run() == []
    send("agent_wire-2", 2, "/usr/bin/vim")
    assert [(a["first_path"], a["last_path"]) for a in run()] == [("/usr/bin/python2.7", "/usr/bin/vim")]


def test_a_backlog_is_read_in_bounded_batches(spark, tmp_path):
    for n in range(3):
        spark.range(n, n + 1).write.parquet(str(tmp_path / f"numbers-{n}.parquet"))
    sizes = []
    drain(read_table_stream(spark, str(tmp_path), "numbers", batch_bytes=1).writeStream
          .foreachBatch(lambda batch, _: sizes.append(batch.count()))
          .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    assert sum(sizes) == 3 and max(sizes) == 1


def test_word_counts_go_on_with_later_lines(spark, tmp_path):
    counts = lambda: {r.word: r["count"] for r in words.streaming_word_count(spark, str(tmp_path), str(tmp_path / "job")).collect()}
    spark.createDataFrame([("a b a",)], "line string").write.parquet(str(tmp_path / "log_lines.parquet"))
    assert counts() == {"a": 2, "b": 1} == counts()
    spark.createDataFrame([("B c",)], "line string").write.parquet(str(tmp_path / "log_lines-2.parquet"))
    assert counts() == {"a": 2, "b": 2, "c": 1}


def test_rows_out_of_order_are_kept_and_flagged(spark, data_dir, tmp_path):
    got = windows.out_of_order_count(spark, data_dir, str(tmp_path)).first()
    kept = [(r.process_timestamp, r.event_time, r.out_of_order) for r in spark.read.parquet(str(tmp_path / "rows")).collect()]
    assert (got.rows, got.out_of_order) == (len(kept), sum(r[2] for r in kept))
    assert len(kept) == read_table(spark, data_dir, "agent_events").count()
    newest, at = None, 0
    kept.sort(key=lambda r: r[:2])
    for arrived, event, flag in kept:
        while kept[at][0] < arrived:  # rows that arrived earlier
            newest = max(newest or kept[at][1], kept[at][1])
            at += 1
        assert flag == (newest is not None and event < newest)


def test_redelivered_messages_are_dropped_across_batches(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, value string"
    batches = [[0, 1, 2, 2, 70_000], [1, 4, 5, 70_000, 70_001], [3, 0, 5, 200_000], [0, 1]]
    job = landing_once_job(str(tmp_path / "job"), spark.createDataFrame([], schema).schema)
    for n, offsets in enumerate(batches):
        (spark.createDataFrame([(t, 0, o, f"{t}{o}") for t in "ab" for o in offsets], schema).coalesce(1)
         .write.parquet(str(tmp_path / f"in/part={n}")))
        drain(job.start(spark.readStream.schema(schema).parquet(str(tmp_path / "in/part=*"))))
    got = sorted(r.value for r in job.output(spark).collect())
    assert got == sorted(f"{t}{o}" for t in "ab" for o in {o for b in batches for o in b})
    seen = sorted(tuple(r)[2:] for r in job.current_state(spark).where("topic = 'a'").collect())
    assert seen == [(0, 0, 5), (1, 70_000, 70_001), (3, 200_000, 200_000)]


@pytest.mark.parametrize("mode", ["batch", "streaming"])
@pytest.mark.parametrize("start", ["2026-03-09T00:00:00Z", "2020-01-01T00:00:00Z", "2030-01-01T00:00:00Z"])
def test_declared_table_starts_at_its_time(spark, data_dir, mode, start):
    text = resources.files("logwatch.config").joinpath("replayed_tables.yaml").read_text(encoding="utf-8")
    text = text.replace("read-mode: streaming", f"read-mode: {mode}").replace("2026-03-09T00:00:00Z", start)
    got = rows_of_spark(messages.declared_table_from_start_time(spark, data_dir, text))
    wire = recorded_topic(spark, data_dir, "agent_flat")
    first = {r[0]: r[1] for r in wire.where(F.col("broker_time") >= F.lit(start).cast("timestamp"))
             .groupBy("kafka_partition").agg(F.min("kafka_offset")).collect()}
    cond = F.lit(False)
    for partition, offset in first.items():
        cond = cond | ((F.col("kafka_partition") == partition) & (F.col("kafka_offset") >= offset))
    columns = ["Mid", "Tag", "SubFilePath", "EventId", "event_time"]
    want, _ = decode_flat(wire.where(cond), StructType([FLAT_SCHEMA[c] for c in columns]))
    assert got == rows_of_spark(want)
    assert bool(got) == (start < "2030")


def test_replayed_events_decode_to_the_same_rows(spark, data_dir, tmp_path):
    events = read_table(spark, data_dir, "agent_events")
    messages.replay_events(events, str(tmp_path / "topic"), slice_rows=events.count() // 3 + 1)
    sent = spark.read.parquet(str(tmp_path / "topic")).select(F.encode("value", "UTF-8").alias("value"))
    rows, bad = decode_flat(sent, FLAT_SCHEMA)
    assert bad.count() == 0
    stamps = {c: F.date_trunc("millisecond", c) for c in ("event_time", "process_timestamp")}
    assert rows_of_spark(rows) == rows_of_spark(events.withColumns(stamps))


def test_replay_spreads_a_busy_machine_over_slices_in_order_of_arrival(spark, monkeypatch):
    # made-up events: one machine has most of them
    events = spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("m"), F.col("id") % 70)).otherwise("busy").alias("Mid"),
        F.timestamp_seconds(F.lit(1_772_000_000) + F.col("id") * 7919 % 3000).alias("process_timestamp"), F.col("id").alias("EventId"))
    sent = []
    monkeypatch.setattr(messages, "publish", lambda rows, *_: sent.append(rows.select("Mid", "process_timestamp", "EventId").collect()))
    messages.replay_events(events, "unused", machine_rows=500)
    assert sorted(r.EventId for rows in sent for r in rows) == list(range(3000))
    assert max(sum(r.Mid == "busy" for r in rows) for rows in sent) <= 510
    for machine in {r.Mid for rows in sent for r in rows}:
        times = [r.process_timestamp for rows in sent for r in rows if r.Mid == machine]
        assert times == sorted(times)


def test_replay_in_slices_reads_events_three_times(spark, monkeypatch):
    # made-up events: one busy machine, some without a machine or a time of arrival, some of them twice
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    n = F.col("id")
    rows = spark.range(1000).select(
        F.when(n % 3 == 0, F.concat(F.lit("m"), n % 7)).when(n % 10 != 0, "busy").alias("Mid"),
        F.when(n % 50 != 1, F.timestamp_seconds(1_772_000_000 + n)).alias("process_timestamp"), n.alias("EventId"))
    events = rows.unionByName(rows.where("EventId < 200")).mapInArrow(counted, rows.schema)
    sent = []
    monkeypatch.setattr(messages, "publish", lambda part, *_: sent.append([r.EventId for r in part.select("EventId").collect()]))
    messages.replay_events(events, "unused", machine_rows=300)
    assert len(sent) > 1
    assert sorted(i for part in sent for i in part) == sorted([*range(1000), *range(200)])
    assert reads.value == 3 * 1200  # to count machines, to find the slices' ends, to store the slices
