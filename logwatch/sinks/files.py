"""File writers: a single delimited text file and a typed CSV table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, sep: str = "", single_file: bool = True) -> None:
    """Write each row as its fields joined by ``sep`` (empty by default), replacing ``path``.

    The CSV writer rejects an empty separator, so rows are formatted as text
    lines.  ``single_file`` puts every line in one part file (one writer task);
    leave it off for large outputs.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    out = df.select(line)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").text(path)


def write_csv_table(df: DataFrame, path: str, schema: T.StructType | str,
                    single_file: bool = True, sep: str = ",") -> None:
    """Insert ``df`` by position into a named, typed CSV table (no header), replacing it.

    Column count and types must match the table's schema; the table's names
    replace the query's names.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"table has {len(schema.fields)} columns, query gives {len(df.columns)}")
    for got, want in zip(df.schema.fields, schema.fields):
        if got.dataType != want.dataType:
            raise TypeError(f"column {want.name}: table type {want.dataType.simpleString()}, "
                            f"query type {got.dataType.simpleString()}")
    out = df.toDF(*schema.fieldNames())
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("header", False).option("sep", sep).csv(path)
