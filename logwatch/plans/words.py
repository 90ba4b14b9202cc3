"""Jobs over shipped log lines: word counts, windowed word counts and list pushes.

``log_lines`` holds one row per line a machine shipped: log_name, mid,
line_offset, received_at (arrival time) and line.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.functions.strings import whitespace_tokens, word_tokens
from logwatch.session import materialize, new_work_dir
from logwatch.sinks.files import write_delimited
from logwatch.sinks.lists import list_contents
from logwatch.sources.files import read_table, read_table_stream
from logwatch.streaming.incremental import drain

LIST_KEY = "my_words"


# ---------------------------------------------------------------- operators

def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-cased ASCII word tokens and their counts: word, count.

    Works on tables and on streams (as an updating aggregate).  The aggregate
    is combined map-side, so frequent words do not concentrate rows.
    """
    words = lines.select(F.explode(word_tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_word_counts(lines: DataFrame, time_col: str, line_col: str = "line",
                       size: str = "1 second", slide: str | None = None) -> DataFrame:
    """Whitespace tokens counted per time window: window_start, window_end, word, count."""
    tokens = lines.select(F.col(time_col), F.explode(whitespace_tokens(line_col)).alias("word"))
    win = F.window(time_col, size, slide or size)
    return (tokens.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


# ---------------------------------------------------------------- jobs

def batch_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts over every shipped line (repeated lines count each time), also as text in ``<folder>/text``."""
    folder = folder or new_work_dir(spark, "batch_word_count")
    counts = materialize(word_counts(read_table(spark, data_dir, "log_lines").select("line")), f"{folder}/counts")
    write_delimited(counts, f"{folder}/text")
    return counts


def word_count_text_file(spark: SparkSession, in_path: str, out_path: str, sep: str = "") -> DataFrame:
    """Read a text file of lines, count words, write ``word<sep>count`` lines to one file."""
    counts = word_counts(spark.read.text(in_path), "value")
    write_delimited(counts, out_path, sep)
    return counts


def streaming_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts kept up to date per micro-batch; the final table after all input.

    The stream runs an updating aggregate; each micro-batch's changed counts are
    written under their batch id, and the latest count per word is the result.
    Spark's state store and checkpoint keep counts exact across restarts: a later run with
    the same folder counts only lines that are new.
    """
    stream = read_table_stream(spark, data_dir, "log_lines").select("line")
    work = folder or new_work_dir(spark, "streaming_word_count")
    q = (word_counts(stream).writeStream.outputMode("update")
         .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(f"{work}/updates/batch={i}"))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    drain(q)
    return latest_counts(spark, f"{work}/updates")


def latest_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """The newest count per word among update batches (counts only grow)."""
    schema = "word STRING, count BIGINT, batch BIGINT"
    try:
        updates = spark.read.schema(schema).parquet(updates_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # no batch carried data
        return spark.createDataFrame([], "word STRING, count BIGINT")
    return updates.groupBy("word").agg(F.max("count").alias("count"))


def socket_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts per one-second window of arrival time, from the line stream.

    Each window's counts are emitted once, when a later line has arrived (and at
    end of input for the last windows).
    """
    from logwatch.streaming.incremental import run_to_end
    from logwatch.streaming.windows import window_counts_job

    lines = read_table_stream(spark, data_dir, "log_lines").select("received_at", "line")
    tokens = lines.select("received_at", F.explode(whitespace_tokens("line")).alias("word"))
    job = window_counts_job(new_work_dir(spark, "socket_window_word_count"), "received_at", ["word"],
                            "word STRING", "1 second")
    return run_to_end(job, tokens, arrival="received_at")


def socket_window_word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts computed over the landed table in one pass."""
    lines = read_table(spark, data_dir, "log_lines").select("received_at", "line")
    return window_word_counts(lines, "received_at")


def print_window_word_counts(lines_stream: DataFrame, time_col: str = "received_at",
                             watermark: str = "1 second"):
    """Console output of each closed one-second window, for a live line stream."""
    counts = window_word_counts(lines_stream.withWatermark(time_col, watermark), time_col)
    return counts.writeStream.outputMode("append").format("console").option("truncate", False).start()


def lines_to_list_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single list ``my_words`` after pushing every non-null line, newest at the head."""
    lines = read_table(spark, data_dir, "log_lines").withColumn("key", F.lit(LIST_KEY))
    return list_contents(lines, "key", "line", "received_at", tiebreak=("log_name", "line_offset"))


def lines_by_machine_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-machine lists after pushing each non-null line under its machine id."""
    lines = read_table(spark, data_dir, "log_lines")
    return list_contents(lines, "mid", "line", "received_at", tiebreak=("log_name", "line_offset"))


# DuckDB: lower-case, split at runs of non-word ASCII, drop empties, count.
BATCH_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM log_lines
) WHERE word <> '' GROUP BY word
"""

# DuckDB: Java-style whitespace split (trailing empties dropped) per one-second window.
SOCKET_WINDOW_WORD_COUNT_SQL = r"""
WITH t AS (
  SELECT date_trunc('second', received_at) AS ws, line,
         regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed FROM log_lines WHERE line IS NOT NULL
), tok AS (
  SELECT ws, unnest(CASE WHEN line = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END) AS word FROM t
)
SELECT ws AS window_start, ws + INTERVAL 1 SECOND AS window_end, word, count(*) AS count
FROM tok GROUP BY ws, word
"""

# DuckDB: list positions, newest first (ties resolved like the job: log_name, line_offset descending).
LINES_TO_LIST_SQL = """
SELECT 'my_words' AS key,
       row_number() OVER (ORDER BY received_at DESC, log_name DESC NULLS LAST, line_offset DESC NULLS LAST) - 1
         AS position, line AS value
FROM log_lines WHERE line IS NOT NULL
"""

LINES_BY_MACHINE_SQL = """
SELECT mid AS key,
       row_number() OVER (PARTITION BY mid
                          ORDER BY received_at DESC, log_name DESC NULLS LAST, line_offset DESC NULLS LAST) - 1
         AS position, line AS value
FROM log_lines WHERE line IS NOT NULL
"""


def push_lines_stream(spark: SparkSession, data_dir: str, client_factory, checkpoint: str,
                      key: str | None = LIST_KEY, per_machine: bool = False):
    """Start pushing shipped lines onto lists as they arrive (LPUSH, newest at the head).

    One constant list ``key``, or one list per machine with ``per_machine``.  Each
    micro-batch pushes its lines in arrival order; batches follow each other, so a
    list receives every push in arrival order.  Null lines are skipped.
    """
    from logwatch.sinks.lists import push_to_lists

    stream = read_table_stream(spark, data_dir, "log_lines")

    def push(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("key", F.col("mid") if per_machine else F.lit(key))
        push_to_lists(rows, "key", "line", ["received_at", "log_name", "line_offset"], client_factory)

    return (stream.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
