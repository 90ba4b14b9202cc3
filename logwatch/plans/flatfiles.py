"""Jobs over exported text files (``flat_files``: path, line_no, line).

* ``team_score_totals``: analyst score CSV exports; the first line of each file
  is a header and is skipped whatever it says; other lines bind by position to
  ``rank INT, analyst STRING, team STRING, closed INT``.
* ``age_count_int_average``: agent age exports without header,
  ``name STRING, age INT`` (extra fields ignored); count and integer average,
  written to a one-file CSV table.

Unparsable lines are kept in a quarantine with path, line number and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.operators.delimited import parse_delimited
from logwatch.session import new_work_dir
from logwatch.sinks.files import write_csv_table
from logwatch.sources.files import read_table

SCORE_SCHEMA = "rank INT, analyst STRING, team STRING, closed INT"
AGE_SCHEMA = "name STRING, age INT"
AGE_RESULT_SCHEMA = "count BIGINT, avg_age INT"


def without_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file (smallest line_no of its path)."""
    first = lines.groupBy("path").agg(F.min("line_no").alias("__first"))
    return lines.join(first, "path").where(F.col("line_no") != F.col("__first")).drop("__first")


def score_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed score rows and quarantined lines of the ``.csv`` exports."""
    csv = without_headers(lines.where(F.col("path").endswith(".csv")))
    return parse_delimited(csv, "line", SCORE_SCHEMA, ",", exact_fields=True, keep=("path", "line_no"))


def team_totals(scores: DataFrame) -> DataFrame:
    return scores.groupBy("team").agg(F.sum(F.col("closed").cast("long")).alias("total_closed"))


def team_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _quarantine = score_lines(read_table(spark, data_dir, "flat_files"))
    return team_totals(parsed)


def team_score_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _parsed, quarantine = score_lines(read_table(spark, data_dir, "flat_files"))
    return quarantine


def age_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    txt = lines.where(F.col("path").endswith(".txt"))
    return parse_delimited(txt, "line", AGE_SCHEMA, ",", exact_fields=False, keep=("path", "line_no"))


def count_and_int_average(ages: DataFrame, col: str = "age") -> DataFrame:
    """One row: count of rows and the average truncated toward zero (null when empty)."""
    return ages.agg(F.count(F.lit(1)).alias("count"),
                    F.expr(f"CAST(sum(CAST(`{col}` AS BIGINT)) div count(`{col}`) AS INT)").alias("avg_age"))


def age_count_int_average(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """count, avg_age as the CSV table ``<folder>/table`` holds them; bad lines go to ``<folder>/quarantine``."""
    folder = folder or new_work_dir(spark, "age_count_int_average")
    _parsed, quarantine = age_lines(read_table(spark, data_dir, "flat_files"))
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return write_age_table(spark, data_dir, f"{folder}/table")


def write_age_table(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Compute the age summary, overwrite the one-file CSV table at ``out_path`` and read it."""
    parsed, _quarantine = age_lines(read_table(spark, data_dir, "flat_files"))
    write_csv_table(count_and_int_average(parsed), out_path, AGE_RESULT_SCHEMA)
    return spark.read.schema(AGE_RESULT_SCHEMA).csv(out_path)


TEAM_SCORE_TOTALS_SQL = """
WITH f AS (SELECT path, line_no, line FROM flat_files WHERE path LIKE '%.csv'),
hdr AS (SELECT path, min(line_no) AS first_no FROM f GROUP BY path),
body AS (SELECT f.line FROM f JOIN hdr USING (path) WHERE f.line_no <> hdr.first_no),
parts AS (SELECT string_split(line, ',') AS p FROM body)
SELECT p[3] AS team, sum(CAST(trim(p[4]) AS BIGINT)) AS total_closed FROM parts
WHERE len(p) = 4
  AND regexp_full_match(trim(p[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[1]) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(p[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[4]) AS INTEGER) IS NOT NULL
GROUP BY p[3]
"""

AGE_COUNT_INT_AVERAGE_SQL = """
WITH parts AS (SELECT string_split(line, ',') AS p FROM flat_files WHERE path LIKE '%.txt'),
ok AS (SELECT CAST(trim(p[2]) AS INTEGER) AS age FROM parts
       WHERE len(p) >= 2 AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+')
         AND TRY_CAST(trim(p[2]) AS INTEGER) IS NOT NULL)
SELECT count(*)::BIGINT AS count,
       CAST(CASE WHEN count(*) = 0 THEN NULL
                 ELSE sign(sum(age)) * (abs(sum(age)) // count(*)) END AS INTEGER) AS avg_age
FROM ok
"""

TEAM_SCORE_QUARANTINE_SQL = """
WITH f AS (SELECT path, line_no, line FROM flat_files WHERE path LIKE '%.csv'),
hdr AS (SELECT path, min(line_no) AS first_no FROM f GROUP BY path),
body AS (SELECT f.path, f.line_no, f.line, string_split(f.line, ',') AS p
         FROM f JOIN hdr USING (path) WHERE f.line_no <> hdr.first_no),
judged AS (
  SELECT path, line_no, line,
         CASE WHEN line IS NULL THEN 'null_line'
              WHEN len(p) <> 4 THEN 'field_count'
              WHEN NOT (regexp_full_match(trim(p[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[1]) AS INTEGER) IS NOT NULL
                        AND regexp_full_match(trim(p[4]), '[+-]?[0-9]+')
                        AND TRY_CAST(trim(p[4]) AS INTEGER) IS NOT NULL) THEN 'bad_value' END AS reason
  FROM body)
SELECT path, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""
