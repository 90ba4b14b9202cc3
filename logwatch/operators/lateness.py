"""Event-time watermarks reconstructed from arrival order.

A bounded-delay watermark is "greatest event time seen so far minus the delay".
For a row, "seen so far" means every row that arrived strictly earlier; rows that
arrive at the same instant do not move each other's watermark.  A row whose
event time is below its watermark is late: windows and patterns drop it, while
stateless queries pass it on.  An ascending watermark is the same with no delay,
where a row below it is out of order but kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.operators.ordered import prior_max


def with_watermark(df: DataFrame, arrival_col: str, event_col: str, delay_seconds: float,
                   out: str = "watermark") -> DataFrame:
    """Add the watermark each row meets on arrival (null for the first arrivals)."""
    d = prior_max(df, arrival_col, event_col, "__prior")
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(delay_seconds)))
    return d.withColumn(out, F.col("__prior") - delay).drop("__prior")


def is_late(event_col: str = "event_time", watermark_col: str = "watermark"):
    return F.coalesce(F.col(event_col) < F.col(watermark_col), F.lit(False))


def drop_late(df: DataFrame, arrival_col: str, event_col: str, delay_seconds: float) -> DataFrame:
    """Rows a watermark with this delay would keep, in the input's columns."""
    cols = df.columns
    marked = with_watermark(df, arrival_col, event_col, delay_seconds, "__wm")
    return marked.where(~is_late(event_col, "__wm")).select(*cols)


def late_rows(df: DataFrame, arrival_col: str, event_col: str, delay_seconds: float) -> DataFrame:
    """Rows a watermark with this delay would drop, with ``watermark`` and ``lateness_ms``."""
    marked = with_watermark(df, arrival_col, event_col, delay_seconds)
    lateness = F.floor((F.unix_micros(F.col("watermark")) - F.unix_micros(F.col(event_col))) / 1000)
    return (marked.where(is_late(event_col, "watermark"))
            .withColumn("lateness_ms", lateness.cast("long")))


def mark_out_of_order(df: DataFrame, arrival_col: str, event_col: str, out: str = "out_of_order") -> DataFrame:
    """Every row, with a flag for rows below an ascending watermark (they are kept, not dropped)."""
    marked = with_watermark(df, arrival_col, event_col, 0, "__asc")
    return marked.withColumn(out, is_late(event_col, "__asc")).drop("__asc")


def out_of_order_summary(df: DataFrame, arrival_col: str, event_col: str) -> DataFrame:
    """One row: all rows and those below an ascending watermark (kept, only counted)."""
    return count_out_of_order(mark_out_of_order(df.select(arrival_col, event_col), arrival_col, event_col))


def count_out_of_order(marked: DataFrame) -> DataFrame:
    """rows, out_of_order of rows that ``mark_out_of_order`` has flagged."""
    return marked.agg(F.count(F.lit(1)).alias("rows"), F.count_if("out_of_order").alias("out_of_order"))
