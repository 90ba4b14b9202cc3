"""Jobs over the messages of all three agent topics, and landed events sent as messages again.

* ``wire_dead_letters``: every message that cannot be decoded, with the reason.
* ``unified_wire_events``: all others as one event table, whatever the format.
* ``wire_landing_flat``: the flat messages as the landed event table.
* ``declared_table_from_start_time``: a topic read from a start time that a configuration file sets.
* ``event_replay_to_topic``: landed events as agent messages, to try new rules on past data.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwatch.operators.decode import INTEGER_TEXT, decode_envelope_lenient, decode_flat, decode_nested, parse_object
from logwatch.schemas import FLAT_SCHEMA, NESTED_PAYLOAD_SCHEMA
from logwatch.session import new_work_dir, remove_folder
from logwatch.sinks.topics import publish
from logwatch.sources.declared import open_table, parse_config
from logwatch.sources.files import read_table
from logwatch.sources.topics import recorded_topic
from logwatch.streaming.landing import land_decoded
from logwatch.streaming.once import land_once

MESSAGE = ("topic", "kafka_partition", "kafka_offset")
SLICE_ROWS = 50_000_000
MACHINE_ROWS = 500_000  # events of one machine that one task sends


def decoded_topics(spark: SparkSession, data_dir: str, streaming: bool) -> tuple[DataFrame, DataFrame]:
    """(events, rejected messages) of the flat, envelope and nested topics.

    Events have the message's place, Mid, Tag, event_time, Type and SubFilePath.
    """
    read = lambda topic: recorded_topic(spark, data_dir, topic, streaming=streaming)
    flat, bad_flat = decode_flat(read("agent_flat"), FLAT_SCHEMA, keep=MESSAGE)
    nested, bad_nested = decode_nested(read("agent_nested"), NESTED_PAYLOAD_SCHEMA, keep=MESSAGE)
    envelope, bad_envelope = decode_envelope_lenient(read("edr_envelope"), keep=MESSAGE)
    payload = parse_object(F.col("Rawlog"), ["Type", "SubFilePath"])
    envelope = envelope.withColumn("payload", payload).withColumn(
        "Type", F.when(F.col("payload.Type").rlike(INTEGER_TEXT), F.col("payload.Type").try_cast("int")))
    columns = [*MESSAGE, "Mid", "Tag", "event_time"]
    events = (flat.select(*columns, "Type", "SubFilePath")
              .unionByName(nested.select(*columns, "Rawlog.Type", "Rawlog.SubFilePath"))
              .unionByName(envelope.select(*columns, "Type", "payload.SubFilePath")))
    return events, bad_flat.unionByName(bad_nested).unionByName(bad_envelope)


def wire_dead_letters(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """topic, kafka_partition, kafka_offset, broker_time, value, reason of every rejected message, once.

    The table stays in the folder; a later run with the same folder adds only new messages.
    """
    _events, bad = decoded_topics(spark, data_dir, streaming=True)
    reason = F.when(F.col("reason") == "bad_value", "wrong_type").otherwise(F.col("reason"))
    return land_once(bad.select(*MESSAGE, "broker_time", "value", reason.alias("reason")),
                     folder or new_work_dir(spark, "wire_dead_letters"))


def unified_wire_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per decodable message of any format; the table stays in the folder and grows with later runs."""
    events, _bad = decoded_topics(spark, data_dir, streaming=True)
    return land_once(events, folder or new_work_dir(spark, "unified_wire_events"))


def wire_landing_flat(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The 69 event columns of every decodable agent_flat message, once, with its topic, partition and offset.

    The table stays in ``<folder>/rows``, undecodable messages in ``<folder>/quarantine``.
    """
    work = folder or new_work_dir(spark, "wire_landing_flat")
    rows, bad = decode_flat(recorded_topic(spark, data_dir, "agent_flat", streaming=True), FLAT_SCHEMA, keep=MESSAGE)
    land_once(bad, f"{work}/quarantine")
    return land_once(rows, f"{work}/rows")


def declared_table_from_start_time(spark: SparkSession, data_dir: str, config: str | None = None,
                                   folder: str | None = None) -> DataFrame:
    """The first table of a configuration file, read from its start time in the mode that the file sets.

    Undecodable messages go to ``<folder>/quarantine``.
    """
    text = config or resources.files("logwatch.config").joinpath("replayed_tables.yaml").read_text(encoding="utf-8")
    spec = parse_config(text)[0]
    work = folder or new_work_dir(spark, "declared_table_from_start_time")
    table = open_table(spark, spec, data_dir, streaming=spec.streaming)
    if spec.streaming:
        return land_decoded(spark, table.rows, table.quarantine, work)
    table.quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    return table.rows


# ------------------------------------------------------------ replay

def event_messages(events: DataFrame) -> DataFrame:
    """Adds ``key``, the machine, and ``value``: each event as the JSON object an agent sends, without its null columns."""
    def field(f: T.StructField):
        name = "event_timestamp" if f.name == "event_time" else f.name
        value = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        return value.alias(name)

    return events.withColumns({"key": F.col("Mid"), "value": F.to_json(F.struct(*[field(f) for f in events.schema.fields]))})


def _arrival_slices(events: DataFrame, slice_rows: int, machine_rows: int) -> tuple[DataFrame, int]:
    """Adds ``replay_slice``, which rises with arrival for each machine, and the number of slices.

    A slice has about ``slice_rows`` rows at most, and about ``machine_rows`` of any machine.  Machines with more
    rows than that have slice ends of their own; all others share theirs.
    """
    rows = F.col("count")
    busy = F.collect_list(F.when(rows > machine_rows, F.col("Mid")))  # at most total / machine_rows machines
    total, most, busy = (events.groupBy("Mid").count()
                         .agg(F.coalesce(F.sum(rows), F.lit(0)), F.coalesce(F.max(rows), F.lit(0)), busy).first())
    count = max(1, -(-total // slice_rows), -(-most // machine_rows))
    if count == 1:
        return events.withColumn("replay_slice", F.lit(0)), 1
    arrival = F.unix_micros("process_timestamp")
    owner = F.when(F.col("Mid").isin(busy), F.col("Mid"))
    ends = (events.groupBy(owner.alias("slice_owner"))
            .agg(F.percentile_approx(arrival, [n / count for n in range(1, count)]).alias("slice_ends")))
    passed = F.filter(F.coalesce("slice_ends", F.array()), lambda end: end < arrival)
    return (events.join(F.broadcast(ends), owner.eqNullSafe(F.col("slice_owner")), "left")
            .withColumn("replay_slice", F.size(passed)).drop("slice_owner", "slice_ends")), count


def replay_events(events: DataFrame, target: str, bootstrap_servers: str | None = None, slice_rows: int = SLICE_ROWS,
                  machine_rows: int = MACHINE_ROWS) -> None:
    """Publish events to a topic, each machine's in order of arrival.

    Slices are sent one after another in order of arrival; within a slice a machine's events are sent by
    one task, so a busy machine is spread over slices.  The machine is the message key, so its events reach
    one partition.
    """
    def send(part: DataFrame) -> None:
        publish(event_messages(part).repartition("Mid").sortWithinPartitions("Mid", "process_timestamp"), target, bootstrap_servers)

    sliced, count = _arrival_slices(events, slice_rows, machine_rows)
    if count == 1:
        return send(events)
    spark, work = events.sparkSession, new_work_dir(events.sparkSession, "replay-slices")
    sliced.write.partitionBy("replay_slice").parquet(work)  # so that the events are read once, not once a slice
    stored = spark.read.schema(sliced.schema).parquet(work)
    for number in range(count):
        send(stored.where(F.col("replay_slice") == number).select(*events.columns))
    remove_folder(spark, work)


def event_replay_to_topic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """value: the replay topic's messages, one for each landed event."""
    target = f"{folder or new_work_dir(spark, 'event_replay_to_topic')}/topic"
    replay_events(read_table(spark, data_dir, "agent_events"), target)
    return spark.read.schema("value STRING").parquet(target)


# ------------------------------------------------------------ DuckDB statements

_STAMP = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z'"


def _wrong_integers(text: str, schema: T.StructType) -> str:
    """Whether an integer field of the schema holds anything else."""
    checks = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            key, kind = ("Time" if f.name == "EventTime" else f.name), f.dataType.simpleString()
            v = f"json_extract_string({text}, '$.{key}')"
            checks.append(f"({v} IS NOT NULL AND NOT (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {kind}) IS NOT NULL))")
    return " OR ".join(checks)


WIRE_DEAD_LETTERS_SQL = fr"""
WITH t AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_time, value, TRY(decode(value)) AS txt FROM agent_wire
), o AS (
  SELECT *, coalesce(TRY(json_type(txt)) = 'OBJECT', false) AS good,
         CASE WHEN good THEN txt ELSE '{{}}' END AS js, TRY(json_extract_string(js, '$.event_timestamp')) AS stamp
  FROM t
), k AS (
  SELECT *, json_extract_string(js, '$."' || list_filter(json_keys(js), lambda k: lower(k) = 'time')[1] || '"') AS seconds,
         CASE WHEN coalesce(TRY(json_type(js, '$.Rawlog')) = 'OBJECT', false) THEN json_extract_string(js, '$.Rawlog') ELSE '{{}}' END AS inner_js
  FROM o
), r AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'not_utf8' WHEN NOT good THEN 'not_json_object'
    WHEN topic <> 'edr_envelope' AND NOT coalesce(json_type(js, '$.event_timestamp') = 'VARCHAR' AND regexp_full_match(stamp, {_STAMP}), false)
      THEN 'missing_event_time'
    WHEN topic = 'edr_envelope' AND seconds IS NOT NULL
         AND NOT (regexp_full_match(seconds, '-?[0-9]+') AND TRY_CAST(seconds AS BIGINT) IS NOT NULL) THEN 'wrong_type'
    WHEN topic = 'agent_flat' AND ({_wrong_integers("js", FLAT_SCHEMA)}) THEN 'wrong_type'
    WHEN topic = 'agent_nested' AND (coalesce(json_type(js, '$.Rawlog') NOT IN ('OBJECT', 'NULL'), false)
         OR {_wrong_integers("inner_js", NESTED_PAYLOAD_SCHEMA)}
         OR {_wrong_integers("js", T.StructType([T.StructField("Time", T.LongType())]))}) THEN 'wrong_type' END AS reason
  FROM k
)
SELECT topic, kafka_partition, kafka_offset, broker_time, value, reason FROM r WHERE reason IS NOT NULL
"""
