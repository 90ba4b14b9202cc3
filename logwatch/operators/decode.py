"""Decoding raw topic messages into typed rows, with a quarantine for the rest.

Messages arrive as bytes (``value BINARY``).  Every decoder here is a column
expression over the whole table or stream; bad messages are not dropped
silently but routed to a quarantine with a reason.

Reasons, in the order they are checked:

``null_value``          a tombstone (no value)
``not_utf8``            the bytes are not valid UTF-8
``not_json_object``     the text is not one JSON object
``missing_event_time``  no string ``event_timestamp`` in ISO-8601 UTC form (``...T...Z``)
``bad_value``           a field that must be an integer or timestamp is not one
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
INTEGER_TEXT = r"^-?\d+$"
_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def utf8_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else null."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def lenient_text(value: Column) -> Column:
    """The value as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_one(text: Column, ddl: str) -> Column:
    """The JSON value of type ``ddl`` that makes up the whole text, or null.

    The text is parsed as the only element of an array.  Text after the value breaks the array, and
    a second value makes it longer, so neither passes.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ddl}>", STRICT_JSON)
    return F.get(F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0)))), F.lit(0))


def is_json_object(text: Column) -> Column:
    return parse_one(text, "map<string,string>").isNotNull()


def iso_timestamp(text: Column) -> Column:
    """Timestamp of an ISO-8601 UTC text with ``T`` and ``Z``; null otherwise."""
    return F.when(text.rlike(ISO_UTC), text.try_cast("timestamp"))


def message_reason(value: Column, needs_event_time: Column | bool = False,
                   text: Column | None = None, event_timestamp: Column | None = None,
                   is_object: Column | None = None) -> Column:
    """The first quarantine reason that applies to a message, or ``ok``.

    ``text``, ``event_timestamp`` and ``is_object`` may be given when already
    computed, so that the message is decoded and parsed only once.
    """
    text = utf8_text(value) if text is None else text
    needs = F.lit(needs_event_time) if isinstance(needs_event_time, bool) else needs_event_time
    ts = F.get_json_object(text, "$.event_timestamp") if event_timestamp is None else event_timestamp
    obj = is_json_object(text) if is_object is None else is_object
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(text.isNull(), F.lit("not_utf8"))
            .when(~F.coalesce(obj, F.lit(False)), F.lit("not_json_object"))
            .when(needs & ~F.coalesce(ts.rlike(ISO_UTC), F.lit(False)), F.lit("missing_event_time"))
            .otherwise(F.lit("ok")))


def _strict(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, failed flag) for one text field."""
    if isinstance(dtype, _INT_TYPES):
        v = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(dtype))
    elif isinstance(dtype, T.TimestampType):
        v = iso_timestamp(raw)
    elif isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    else:
        v = raw.try_cast(dtype)
    return v, raw.isNotNull() & v.isNull()


def bind(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    A plain ``withColumn`` lets the optimizer copy the expression into every
    filter that reads the column, which would parse a JSON message once per
    field.  A one-element ``explode`` is a barrier that filters cannot cross.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_object(text: Column, names: Sequence[str]) -> Column:
    """One parse of a text that is exactly one JSON object into string fields; null for any other text."""
    return parse_one(text, f"struct<{','.join(f'`{n}`:string' for n in names)}>")


def split_decoded(df: DataFrame, columns: list[Column], reason: Column,
                  keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantine rows) from per-row columns and a reason (``ok`` keeps)."""
    d = df.withColumn("__reason", reason)
    good = d.where(F.col("__reason") == "ok").select(*columns)
    bad_cols = [c for c in ("topic", "kafka_partition", "kafka_offset", "broker_time", "value") if c in df.columns]
    bad = d.where(F.col("__reason") != "ok").select(*dict.fromkeys([*bad_cols, *keep]), F.col("__reason").alias("reason"))
    return good, bad


def decode_flat(wire: DataFrame, schema: T.StructType, value_col: str = "value",
                keep: Sequence[str] = (), time_field: str = "event_timestamp") -> tuple[DataFrame, DataFrame]:
    """Flat agent-log JSON into the columns of ``schema`` (event_time from the wire's ``time_field``)."""
    renames = {"event_time": time_field}
    wire_names = [renames.get(f.name, f.name) for f in schema.fields]
    staged = wire.withColumn("__text", utf8_text(F.col(value_col)))
    staged = bind(staged, "__p", parse_object(F.col("__text"), wire_names))
    cols, bad = _typed_fields(F.col("__p"), schema, wire_names)
    base = message_reason(F.col(value_col), True, F.col("__text"), F.col("__p").getField(time_field),
                          F.col("__p").isNotNull())
    staged = staged.withColumn("__base", base)
    reason = F.when(F.col("__base") != "ok", F.col("__base")).when(bad, F.lit("bad_value")).otherwise(F.lit("ok"))
    return split_decoded(staged, [*[F.col(k) for k in keep], *cols], reason, keep)


def _typed_fields(parsed: Column, schema: T.StructType, wire_names: Sequence[str]) -> tuple[list[Column], Column]:
    cols, bad = [], F.lit(False)
    for f, key in zip(schema.fields, wire_names):
        v, failed = _strict(parsed[key], f.dataType)
        cols.append(v.alias(f.name))
        bad = bad | failed
    return cols, bad


def decode_declared_strings(wire: DataFrame, names: Sequence[str], value_col: str = "value",
                            keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """JSON objects into string columns: strings as is, numbers as their text, absent as null."""
    staged = wire.withColumn("__text", utf8_text(F.col(value_col)))
    staged = bind(staged, "__p", parse_object(F.col("__text"), names))
    cols = [F.col("__p")[n].alias(n) for n in names]
    reason = message_reason(F.col(value_col), text=F.col("__text"), is_object=F.col("__p").isNotNull())
    return split_decoded(staged, [*[F.col(k) for k in keep], *cols], reason, keep)


def _lookup_ignoring_case(m: Column, key: str) -> Column:
    """Value of the first entry whose key equals ``key`` ignoring case."""
    hits = F.map_filter(m, lambda k, _v: F.lower(k) == F.lit(key.lower()))
    return F.get(F.map_values(hits), 0)


def decode_envelope_lenient(wire: DataFrame, value_col: str = "value",
                            keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Envelope with keys matched ignoring case; Time as epoch seconds (number or digit text).

    Columns: Ver, Mid, Plugin, Tag, Time BIGINT, Rawlog, event_time.
    """
    staged = wire.withColumn("__text", utf8_text(F.col(value_col)))
    staged = bind(staged, "__m", parse_one(F.col("__text"), "map<string,string>"))
    m = F.col("__m")
    get = {k: _lookup_ignoring_case(m, k) for k in ("Ver", "Mid", "Plugin", "Tag", "Time", "Rawlog")}
    time_raw = get["Time"]
    time = F.when(time_raw.rlike(INTEGER_TEXT), time_raw.try_cast("bigint"))
    bad_time = time_raw.isNotNull() & time.isNull()
    cols = [get["Ver"].alias("Ver"), get["Mid"].alias("Mid"), get["Plugin"].alias("Plugin"),
            get["Tag"].alias("Tag"), time.alias("Time"), get["Rawlog"].alias("Rawlog"),
            F.timestamp_seconds(time).alias("event_time")]
    base = message_reason(F.col(value_col), text=F.col("__text"), is_object=m.isNotNull())
    reason = F.when(base != "ok", base).when(bad_time, F.lit("bad_value")).otherwise(F.lit("ok"))
    return split_decoded(staged, [*[F.col(k) for k in keep], *cols], reason, keep)


def decode_nested(wire: DataFrame, payload_schema: T.StructType, value_col: str = "value",
                  keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Envelope plus a ``Rawlog`` struct.

    The payload's ``EventTime`` comes from wire key ``Time``; absent INT payload
    fields are 0, absent BIGINT or STRING fields null; unknown keys are ignored;
    a null or absent payload stays null.  Columns: Ver, Mid, Plugin, Tag,
    Time BIGINT, event_time, Rawlog.
    """
    names = ["Ver", "Mid", "Plugin", "Tag", "Time", "event_timestamp", "Rawlog"]
    pwire = ["Time" if f.name == "EventTime" else f.name for f in payload_schema.fields]
    staged = wire.withColumn("__text", utf8_text(F.col(value_col)))
    staged = bind(staged, "__e", parse_object(F.col("__text"), names))
    staged = bind(staged, "__pp", parse_object(F.col("__e.Rawlog"), pwire))
    env = F.col("__e")
    time, bad_time = _strict(env["Time"], T.LongType())
    raw = env["Rawlog"]
    payload_is_object = F.col("__pp").isNotNull()
    pcols, pbad = _typed_fields(F.col("__pp"), payload_schema, pwire)
    fixed = []
    for f, c in zip(payload_schema.fields, pcols):
        if isinstance(f.dataType, T.IntegerType):
            c = F.coalesce(c, F.lit(0))
        fixed.append(c.alias(f.name))
    payload = F.when(raw.isNotNull(), F.struct(*fixed))
    bad_payload = raw.isNotNull() & (~payload_is_object | pbad)
    base = message_reason(F.col(value_col), True, F.col("__text"), env["event_timestamp"], env.isNotNull())
    reason = (F.when(base != "ok", base).when(bad_time | bad_payload, F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    cols = [env["Ver"].alias("Ver"), env["Mid"].alias("Mid"), env["Plugin"].alias("Plugin"),
            env["Tag"].alias("Tag"), time.alias("Time"),
            iso_timestamp(env["event_timestamp"]).alias("event_time"), payload.alias("Rawlog")]
    return split_decoded(staged, [*[F.col(k) for k in keep], *cols], reason, keep)
