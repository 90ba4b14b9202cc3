"""Small hand-built inputs for the operators, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logwatch.operators import changelog, decode, delimited, lateness
from logwatch.operators.alerts import stable_alert_id, stamped_alerts
from logwatch.plans import flatfiles, windows, words
from logwatch.sources import generated
from logwatch.schemas import FLAT_SCHEMA, NESTED_PAYLOAD_SCHEMA
from logwatch.sinks.files import write_csv_table, write_delimited
from logwatch.sources.generated import random_pairs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
WIRE = "topic STRING, kafka_partition INT, kafka_offset BIGINT, msg_key BINARY, value BINARY, broker_time TIMESTAMP"


def _wire(spark, topic, values):
    rows = [(topic, 0, i, None, v if v is None or isinstance(v, bytes) else v.encode(), T0 + dt.timedelta(seconds=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WIRE)


# ---------------------------------------------------------------- delimited lines

def test_scores_bound_by_position_with_header_skipped(spark):
    """Made-up export: repeated teams, a value near the limit, an empty line, words and spaces for numbers."""
    lines = ["place;who;group;done", "1,ines,north,2147483000", "2,omar,south,0", "3,ines,north,647", "",
             "4,li,east,seven", "5,li,east, 12 ,late", "6,li"]
    df = spark.createDataFrame([("/x/scores.csv", i + 1, l) for i, l in enumerate(lines)],
                               "path STRING, line_no INT, line STRING")
    parsed, bad = flatfiles.score_lines(df)
    got = {r.team: r.total_closed for r in flatfiles.team_totals(parsed).collect()}
    assert got == {"north": 2147483647, "south": 0}
    assert sorted(r.line_no for r in bad.collect()) == [5, 6, 7, 8]


def test_average_is_truncated_towards_zero(spark):
    def run(lines):
        df = spark.createDataFrame([("/x/ages.txt", i + 1, l) for i, l in enumerate(lines)],
                                   "path STRING, line_no INT, line STRING")
        parsed, bad = flatfiles.age_lines(df)
        return tuple(flatfiles.count_and_int_average(parsed).first()), bad.count()
    assert run(["h1,2", "h2,2", "h3,2", "h4,5"]) == ((4, 2), 0)  # 11 / 4
    assert run(["h1,-2", "h2,-5"]) == ((2, -3), 0)               # -7 / 2
    assert run(["h1,1,extra", "h2", "h3,x", "h4, 7 ", "h5,2147483648"]) == ((2, 4), 3)
    assert run(["h1"]) == ((0, None), 1)


def test_csv_table_sink_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "student_avg")
    df = spark.createDataFrame([(3, 23)], "count BIGINT, avg_age INT")
    write_csv_table(df, out, "count BIGINT, avg_age INT")
    write_csv_table(df, out, "count BIGINT, avg_age INT")  # replaces, does not append
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    assert open(os.path.join(out, files[0])).read() == "3,23\n"
    try:
        write_csv_table(df.select("avg_age", "count"), out, "count BIGINT, avg_age INT")
        raise AssertionError("type mismatch not caught")
    except TypeError:
        pass


def test_word_count_single_delimited_file(spark):
    folder = tempfile.mkdtemp(prefix="wc-")
    src = os.path.join(folder, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("Hello hello\nHELLO, héllo_1 世界!\n\n")
    out = os.path.join(folder, "out")
    words.word_count_text_file(spark, src, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    lines = sorted(open(os.path.join(out, files[0]), encoding="utf-8").read().split())
    assert lines == ["h1", "hello3", "llo_11"]


def test_delimited_sink_separator(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="delim-"), "o")
    write_delimited(spark.createDataFrame([("hello", 2)], "word STRING, count BIGINT"), out, sep="")
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    assert open(os.path.join(out, part)).read() == "hello2\n"


def test_parse_delimited_reasons(spark):
    df = spark.createDataFrame([("1,2",), ("1",), ("x,2",), (None,)], "line STRING")
    parsed, bad = delimited.parse_delimited(df, "line", "a INT, b INT")
    assert [tuple(r) for r in parsed.collect()] == [(1, 2)]
    assert sorted(r.reason for r in bad.collect()) == ["bad_value", "field_count", "null_line"]


# ---------------------------------------------------------------- decoding

def test_flat_decode_sample_and_quarantine(spark):
    sample = ('{"Ver":"1","Mid":"m1","Time":1571955510,"SubFilePath":"/usr/bin/vim","EventId":7,'
              '"event_timestamp":"2019-10-24T22:18:30.000Z"}')
    values = [sample, '{"Mid":"m2","Type":"3","event_timestamp":"2019-10-24T22:18:31.500Z","Extra":1}',
              '{"Mid":"m3","Type":"x","event_timestamp":"2019-10-24T22:18:31.500Z"}',
              '{"Mid":"m4","event_timestamp":"2019-10-24 22:18:31.500"}', "not json", b"\xff\xfe{", None,
              '{"Mid":"m5","event_timestamp":"2019-10-24T22:18:31.5', ]
    rows, bad = decode.decode_flat(_wire(spark, "agent_flat", values), FLAT_SCHEMA)
    got = {r.Mid: r for r in rows.collect()}
    assert set(got) == {"m1", "m2"}
    assert got["m1"].Time == 1571955510 and got["m1"].EventId == 7 and got["m1"].Type is None
    assert got["m1"].event_time == dt.datetime(2019, 10, 24, 22, 18, 30)
    assert got["m2"].Type == 3
    assert sorted(r.reason for r in bad.collect()) == ["bad_value", "missing_event_time", "not_json_object",
                                                      "not_json_object", "not_utf8", "null_value"]


def test_nested_decode_defaults(spark):
    v = ('{"Ver":"2","Mid":"m","Time":5,"event_timestamp":"2026-03-02T00:00:05.000Z",'
         '"Rawlog":{"Time":5,"Op":2,"Extra":1}}')
    null_payload = '{"Ver":"2","Mid":"n","Time":5,"event_timestamp":"2026-03-02T00:00:05.000Z","Rawlog":null}'
    wrong = '{"Ver":"2","Mid":"w","Time":5,"event_timestamp":"2026-03-02T00:00:05.000Z","Rawlog":{"Op":"x"}}'
    rows, bad = decode.decode_nested(_wire(spark, "agent_nested", [v, null_payload, wrong]), NESTED_PAYLOAD_SCHEMA)
    got = {r.Mid: r for r in rows.collect()}
    p = got["m"].Rawlog
    assert (p.EventTime, p.Op, p.Type, p.OptPid, p.OptModifyTime) == (5, 2, 0, None, None)
    assert got["n"].Rawlog is None
    assert [r.reason for r in bad.collect()] == ["bad_value"]


def test_envelope_keys_ignore_case_and_quoted_time(spark):
    values = ['{"ver":"1","MID":"a","Time":"12","rawlog":"{\\"Type\\": 1}"}', '{"Mid":"b","Time":1.5}',
              '{"Mid":"c"}', '{"Mid":"d","Time":7,"Unknown":1}']
    rows, bad = decode.decode_envelope_lenient(_wire(spark, "edr_envelope", values))
    got = {r.Mid: r for r in rows.collect()}
    assert got["a"].Time == 12 and got["a"].Ver == "1" and got["a"].Rawlog == '{"Type": 1}'
    assert got["a"].event_time == dt.datetime(1970, 1, 1, 0, 0, 12)
    assert got["c"].Time is None and got["c"].event_time is None
    assert got["d"].Time == 7
    assert [r.reason for r in bad.collect()] == ["bad_value"]


# ---------------------------------------------------------------- alerts

def test_alert_json_omits_nulls_and_uses_epoch_millis(spark):
    df = spark.createDataFrame([("m1", None, dt.datetime(2019, 10, 24, 22, 18, 30), 7)],
                               "Mid STRING, Tag STRING, event_time TIMESTAMP, EventId BIGINT")
    a = json.loads(stamped_alerts(df).first().value)
    assert a.pop("notify_id") and a.pop("notify_time") > 0
    assert a == {"Mid": "m1", "event_time": 1571955510000, "EventId": 7}


def test_stable_alert_id(spark):
    df = spark.createDataFrame([(1, '{"a":1}'), (1, '{"a":1}'), (2, '{"a":1}')], "rule_id BIGINT, alert STRING")
    ids = [r.i for r in df.select(stable_alert_id(F.col("rule_id"), F.col("alert")).alias("i")).collect()]
    assert ids[0] == ids[1] and ids[0] != ids[2]


# ---------------------------------------------------------------- changelogs, idle expiry, watermarks

def test_changelog_of_count(spark):
    df = spark.createDataFrame([("k", T0 + dt.timedelta(seconds=i)) for i in range(3)], "Mid STRING, t TIMESTAMP")
    counted = changelog.running_counts(df, ["Mid"], "t")
    log = sorted((r.is_add, r.cnt) for r in changelog.count_changelog(counted, ["Mid"]).collect())
    assert log == [(False, 1), (False, 2), (True, 1), (True, 2), (True, 3)]
    assert sorted(r.cnt for r in changelog.additions_only(changelog.count_changelog(counted, ["Mid"])).collect()) \
        == [1, 2, 3]


def test_idle_expiry_example(spark):
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(hours=4, minutes=30),
             T0 + dt.timedelta(hours=5, minutes=30), T0 + dt.timedelta(hours=8)]
    df = spark.createDataFrame([("k", t) for t in times] + [("j", T0)], "Mid STRING, t TIMESTAMP")
    out = changelog.running_counts(df, ["Mid"], "t", idle="90 minutes")
    got = sorted((r.Mid, r.t, r.cnt) for r in out.collect())
    assert [c for m, _t, c in got if m == "k"] == [1, 2, 1, 2, 1]
    assert [c for m, _t, c in got if m == "j"] == [1]


def test_watermark_lateness(spark):
    rows = [(T0, T0 + dt.timedelta(seconds=100)), (T0 + dt.timedelta(seconds=1), T0),
            (T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=200)),
            (T0 + dt.timedelta(seconds=2), T0 + dt.timedelta(seconds=150)),
            (T0 + dt.timedelta(seconds=3), T0 + dt.timedelta(seconds=140))]
    df = spark.createDataFrame(rows, "arr TIMESTAMP, event_time TIMESTAMP")
    late = lateness.late_rows(df, "arr", "event_time", 60).collect()
    # equal to the watermark is not late: only the second row is
    assert [(r.event_time, r.lateness_ms) for r in late] == [(T0, 40000)]
    s = lateness.out_of_order_summary(df, "arr", "event_time").first()
    assert (s.rows, s.out_of_order) == (5, 3)


def test_two_hour_window_ends(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 10, 24, 22, 18, 30),), (dt.datetime(2019, 10, 25, 0, 0, 0),)],
                               "event_time TIMESTAMP")
    got = sorted(r.window_end for r in windows.window_ends(df).collect())
    assert got == [dt.datetime(2019, 10, 25, 0, 0), dt.datetime(2019, 10, 25, 2, 0)]


# ---------------------------------------------------------------- generated rows

def test_random_pairs_range_and_parallelism(spark):
    a = sorted(tuple(r) for r in random_pairs(spark, 5000, 7, partitions=3).collect())
    b = sorted(tuple(r) for r in random_pairs(spark, 5000, 7, partitions=11).collect())
    c = sorted(tuple(r) for r in random_pairs(spark, 5000, 8).collect())
    assert a == b and a != c
    vals = [v for pair in a for v in pair]
    assert min(vals) == 1 and max(vals) == 49
    counts = [vals.count(i) for i in range(1, 50)]
    assert min(counts) > 120 and max(counts) < 300  # 10000 draws, about 204 each
    w = generated.widen_pairs(spark.createDataFrame([(3, 7)], "f0 INT, f1 INT")).first()
    assert tuple(w) == (3, 7, 3, 7, 0)


def test_csv_scan_binds_by_position_and_skips_header(spark):
    from logwatch.sources.files import read_csv
    folder = tempfile.mkdtemp(prefix="scan-")
    with open(os.path.join(folder, "hosts.csv"), "w", encoding="utf-8") as f:
        f.write("other,names,here\ndb-1,4,eu\ndb-2,6,eu\nweb,1,us\n")
    df = read_csv(spark, folder, "host STRING, disks INT, zone STRING")
    assert sorted(map(tuple, df.collect())) == [("db-1", 4, "eu"), ("db-2", 6, "eu"), ("web", 1, "us")]


@pytest.mark.parametrize("layout", ["file", "folder", "increments"])
def test_tables_read_whole_in_any_layout(spark, layout):
    """One file, a folder of files, and a table with later increments beside it, in batch and as a stream."""
    from logwatch.sources.files import read_table, read_table_stream
    from logwatch.streaming.incremental import drain
    folder = tempfile.mkdtemp(prefix="layout-")
    if layout == "file":
        import pyarrow as pa
        import pyarrow.parquet as pq
        pq.write_table(pa.table({"id": list(range(30))}), f"{folder}/t.parquet")
    else:
        spark.range(20 if layout == "increments" else 30).repartition(3).write.parquet(f"{folder}/t.parquet")
    if layout == "increments":
        spark.range(20, 30).write.parquet(f"{folder}/t-002.parquet")
    spark.range(5).write.parquet(f"{folder}/tother.parquet")
    assert sorted(r.id for r in read_table(spark, folder, "t").collect()) == list(range(30))
    out = tempfile.mkdtemp(prefix="layout-out-")
    drain(read_table_stream(spark, folder, "t").writeStream.format("parquet").option("path", f"{out}/t")
          .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    assert sorted(r.id for r in spark.read.parquet(f"{out}/t").collect()) == list(range(30))


def test_only_one_whole_object_is_a_message(spark):
    """Deliberately broken messages: text after the object, two objects, single quotes, other values."""
    from logwatch.operators import decode
    bad = ['{"Mid":"a"} junk', '{"Mid":"a"}{"Mid":"b"}', '{"Mid":"a"},{"Mid":"b"}', "{'Mid':'a'}", '[{"Mid":"a"}]', "5", "", '{"Mid":']
    wire = _wire(spark, "t", ['{"Mid":"a"}', ' {"Mid":"a","x":{"y":[1]}} ', *bad])
    for rows, held in (decode.decode_declared_strings(wire, ["Mid"]), decode.decode_envelope_lenient(wire)):
        assert [r.Mid for r in rows.collect()] == ["a", "a"]
        assert {r.reason for r in held.collect()} == {"not_json_object"} and held.count() == len(bad)
    assert wire.where(decode.message_reason(F.col("value")) == "ok").count() == 2
    from logwatch.plans.reputation import reply_level
    replies = spark.createDataFrame([('[{"SafeLevel":3}]',), ('[{"SafeLevel":3}] junk',)], "body STRING")
    assert [r[0] for r in replies.select(reply_level(F.lit(200), F.col("body"))).collect()] == [3, None]


def test_lines_stream_window_counts_equal_batch(spark):
    from logwatch.plans.words import window_word_counts
    from logwatch.sources.files import read_lines_stream
    from logwatch.streaming.incremental import drain
    folder = tempfile.mkdtemp(prefix="lines-")
    for i, text in enumerate(["a b\na", "b  c\n"]):
        with open(os.path.join(folder, f"part{i}.txt"), "w", encoding="utf-8") as f:
            f.write(text)
    out = tempfile.mkdtemp(prefix="lines-out-")
    stream = read_lines_stream(spark, folder).withColumn("t", F.lit(T0).cast("timestamp"))
    q = (window_word_counts(stream, "t", "value").writeStream.outputMode("complete").format("memory")
         .queryName("line_window_counts").option("checkpointLocation", out).trigger(availableNow=True).start())
    drain(q)
    got = sorted((r.word, r["count"]) for r in spark.table("line_window_counts").collect())
    assert got == [("", 1), ("a", 2), ("b", 2), ("c", 1)]


def test_failing_rule_is_reported_and_others_run(spark):
    from logwatch.plans.alerts import run_sql_rules
    events = spark.createDataFrame([("m", 1), ("n", 0)], "Mid STRING, Type INT")
    rules = spark.createDataFrame(
        [(1, "ok", "sql", "SELECT Mid FROM agent_events WHERE Type = 1", True),
         (2, "bad_column", "sql", "SELECT nope FROM agent_events", True),
         (3, "runtime", "sql", "SELECT Mid, 1 div (Type - Type) AS x FROM agent_events", True),
         (4, "off", "sql", "SELECT Mid FROM agent_events", False),
         (5, "drops", "sql", "DROP VIEW agent_events", True),
         (6, "replaces", "sql", "CREATE OR REPLACE TEMP VIEW agent_events AS SELECT 'x' AS Mid, 1 AS Type", True),
         (7, "nested", "sql", "SELECT Mid, struct(timestamp_seconds(2) AS at) AS w FROM agent_events WHERE Type = 1;", True)],
        "rule_id BIGINT, rule_name STRING, kind STRING, rule_sql STRING, enabled BOOLEAN")
    failures = []
    out = run_sql_rules(spark, events, rules, failures, work_dir=tempfile.mkdtemp(prefix="rules-"))
    assert sorted((r.rule_id, json.loads(r.alert)) for r in out.collect()) == [
        (1, {"Mid": "m"}), (7, {"Mid": "m", "w": {"at": 2000}})]
    assert sorted(f[0] for f in failures) == [2, 3, 5, 6]


def test_out_of_order_rows_are_kept_and_flagged(spark):
    rows = [(T0, T0 + dt.timedelta(seconds=10)), (T0 + dt.timedelta(seconds=1), T0),
            (T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=10))]
    df = spark.createDataFrame(rows, "arr TIMESTAMP, event_time TIMESTAMP")
    out = lateness.mark_out_of_order(df, "arr", "event_time").collect()
    assert len(out) == 3 and sorted(r.out_of_order for r in out) == [False, False, True]


def test_age_table_written_as_one_csv_file(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="ages-"), "agent_age_avg")
    result = flatfiles.write_age_table(spark, sf01, out).first()
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1 and result["count"] > 0
    avg = "" if result.avg_age is None else str(result.avg_age)
    assert open(os.path.join(out, files[0])).read().strip() == f"{result['count']},{avg}"


def test_counts_continue_from_carried_state_also_without_machine(spark):
    at = lambda minute: dt.datetime(2026, 3, 2, 10) + dt.timedelta(minutes=minute)
    rows = lambda *r: spark.createDataFrame([(m, at(t)) for m, t in r], "Mid string, t timestamp")
    state = spark.createDataFrame([], "Mid string, cnt long, last_time timestamp")
    seen = []
    for batch in (rows(("a", 0), (None, 0), (None, 1)), rows((None, 2), ("a", 100), ("a", 101)), rows((None, 200), ("b", 200))):
        counted = changelog.running_counts(batch, ["Mid"], "t", idle="90 minutes", carried=state)
        seen.append(sorted((r.Mid or "", r.cnt) for r in counted.collect()))
        state = changelog.carried_counts(counted, state, ["Mid"], "t")
    assert seen == [[("", 1), ("", 2), ("a", 1)], [("", 3), ("a", 1), ("a", 2)], [("", 1), ("b", 1)]]
    assert sorted((r.Mid or "", r.cnt) for r in state.collect()) == [("", 1), ("a", 2), ("b", 1)]
    kept = changelog.without_idle(state, F.lit(at(200)), "90 minutes")
    assert sorted(r.Mid or "" for r in kept.collect()) == ["", "b"]
