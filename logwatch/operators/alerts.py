"""Alerts: result rows encoded as JSON objects, stamped, and given stable ids.

An alert is one result row as a JSON object keyed by column name.  Null values
are left out, timestamps become epoch milliseconds, integers stay JSON numbers
and strings JSON strings.  A stamp adds ``notify_id`` (a random UUID per alert)
and ``notify_time`` (epoch milliseconds when sent).  Because a retried
micro-batch can send an alert twice, ``stable_alert_id`` gives an id that
depends only on the rule and the alert's values, for deduplication downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _json_ready(value: Column, kind: T.DataType) -> Column:
    """The value with every timestamp and date in it, at any depth, as epoch milliseconds."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.unix_millis(value.cast("timestamp"))
    if isinstance(kind, T.StructType):
        fields = [_json_ready(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields)) if fields else value
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _json_ready(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: _json_ready(x, kind.valueType))
    return value


def alert_json(df: DataFrame, extra: dict[str, Column] | None = None) -> Column:
    """The row (plus ``extra`` fields) as one JSON object; nulls omitted."""
    fields = [_json_ready(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields] + [v.alias(k) for k, v in (extra or {}).items()]
    return F.to_json(F.struct(*fields))


def stamp_fields() -> dict[str, Column]:
    """notify_id: a random UUID; notify_time: epoch milliseconds now."""
    return {"notify_id": F.expr("uuid()"), "notify_time": F.unix_millis(F.current_timestamp())}


def stamped_alerts(df: DataFrame) -> DataFrame:
    """value: each row as a stamped JSON alert (stamps replace columns of the same name)."""
    body = df.drop("notify_id", "notify_time")
    return body.select(alert_json(body, stamp_fields()).alias("value"))


def stable_alert_id(rule_id: Column, alert: Column) -> Column:
    """A hex id from rule id and alert text: equal inputs, equal ids, on any run."""
    return F.sha2(F.concat_ws("\u0001", rule_id.cast("string"), alert), 256)
