"""Delimited lines bound by position to typed columns, with a quarantine.

A line is split at the separator; fields are bound to the schema by position.
Integers may carry surrounding spaces.  A line with the wrong number of fields
or a field that does not convert is not dropped silently: it goes to the
quarantine output with its location and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _convert(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, _INT_TYPES):
        # Optional sign and ASCII digits only, after trimming spaces; out of range fails.
        t = F.trim(field)
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return field
    return field.try_cast(dtype)


def parse_delimited(lines: DataFrame, line_col: str, schema: T.StructType | str, sep: str = ",",
                    exact_fields: bool = True, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``line_col`` into the schema's typed columns.

    ``exact_fields``: a line must have exactly as many fields as the schema;
    otherwise extra fields are ignored and only too few fields fail.
    Returns ``(parsed, quarantine)``: parsed rows carry ``keep`` plus the typed
    columns; quarantined rows carry ``keep``, ``line_col`` and a ``reason``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    n = len(schema.fields)
    parts = F.split(F.col(line_col), _regex_quote(sep), -1)
    d = lines.withColumn("__parts", parts)
    typed = {f.name: _convert(F.get(F.col("__parts"), i), f.dataType) for i, f in enumerate(schema.fields)}
    d = d.withColumns({f"__v_{k}": v for k, v in typed.items()})
    count_ok = (F.size("__parts") == n) if exact_fields else (F.size("__parts") >= n)
    bad_field = None
    for i, f in enumerate(schema.fields):
        failed = F.col(f"__v_{f.name}").isNull() & F.get(F.col("__parts"), i).isNotNull()
        bad_field = failed if bad_field is None else (bad_field | failed)
    reason = (F.when(F.col(line_col).isNull(), F.lit("null_line"))
              .when(~count_ok, F.lit("field_count"))
              .when(bad_field, F.lit("bad_value")))
    d = d.withColumn("__reason", reason)
    parsed = d.where(F.col("__reason").isNull()).select(
        *keep, *[F.col(f"__v_{f.name}").alias(f.name) for f in schema.fields])
    quarantine = d.where(F.col("__reason").isNotNull()).select(
        *keep, F.col(line_col), F.col("__reason").alias("reason"))
    return parsed, quarantine


def _regex_quote(sep: str) -> str:
    import re
    return re.escape(sep)
