"""Jobs that use the SQL functions: the scaled string hash and the path splitter.

Both functions are registered as SQL functions whose bodies are Spark SQL
expressions, so queries that call them stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.functions.strings import register_scaled_hash, register_split_table_function
from logwatch.sources.files import read_table

HASH_FUNCTION = "hash_code"
HASH_FACTOR = 10
SPLIT_FUNCTION = "split_pieces"


def cmdline_hashes(events: DataFrame, factor: int = HASH_FACTOR) -> DataFrame:
    """cmdline, hash for every distinct non-null command line."""
    spark = events.sparkSession
    register_scaled_hash(spark, HASH_FUNCTION, factor)
    distinct = events.where(F.col("OptCmdline").isNotNull()).select(F.col("OptCmdline").alias("cmdline")).distinct()
    return distinct.selectExpr("cmdline", f"{HASH_FUNCTION}(cmdline) AS hash")


def cmdline_scaled_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmdline_hashes(read_table(spark, data_dir, "agent_events"))


def path_pieces(events: DataFrame, sep_regex: str = "/") -> DataFrame:
    """SubFilePath, word, length: each path joined laterally with its pieces."""
    spark = events.sparkSession
    register_split_table_function(spark, SPLIT_FUNCTION, sep_regex)
    paths = events.where(F.col("SubFilePath").isNotNull()).select("SubFilePath")
    return spark.sql(f"SELECT t.SubFilePath, p.word, p.length FROM {{t}} AS t, "
                     f"LATERAL {SPLIT_FUNCTION}(t.SubFilePath) AS p", t=paths)


def path_split_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_pieces(read_table(spark, data_dir, "agent_events"))


def values_relation_sql(names: list[str]) -> str:
    """An inline ``VALUES`` relation with one STRING column ``name``."""
    def lit(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    rows = ", ".join(f"({lit(n)})" for n in names) if names else "(CAST(NULL AS STRING))"
    where = "" if names else " WHERE false"
    return f"SELECT name FROM (VALUES {rows}) AS v(name){where}"


def hash_and_split(spark: SparkSession, relation_sql: str, factor: int = HASH_FACTOR,
                   sep_regex: str = "_") -> DataFrame:
    """name, hash, word, length over a relation written in SQL (such as inline VALUES)."""
    register_scaled_hash(spark, HASH_FUNCTION, factor)
    register_split_table_function(spark, SPLIT_FUNCTION, sep_regex)
    return spark.sql(f"SELECT t.name, {HASH_FUNCTION}(t.name) AS hash, p.word, p.length "
                     f"FROM ({relation_sql}) AS t, LATERAL {SPLIT_FUNCTION}(t.name) AS p")


def tag_hashes_and_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, hash, word, length of every distinct event tag, split at underscores."""
    read_table(spark, data_dir, "agent_events").createOrReplaceTempView("tagged_events")
    return hash_and_split(spark, "SELECT DISTINCT Tag AS name FROM tagged_events WHERE Tag IS NOT NULL")


PATH_SPLIT_LATERAL_SQL = r"""
WITH t AS (SELECT SubFilePath, regexp_replace(SubFilePath, '/+$', '') AS trimmed
           FROM agent_events WHERE SubFilePath IS NOT NULL),
p AS (SELECT SubFilePath, unnest(CASE WHEN SubFilePath = '' THEN ['']
                                      WHEN trimmed = '' THEN []::VARCHAR[]
                                      ELSE string_split(trimmed, '/') END) AS word FROM t)
SELECT SubFilePath, word,
       CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM p
"""

# DuckDB: UTF-16 code units from code points (surrogate pairs above U+FFFF), folded as h = 31*h + unit
# modulo 2^32, times 10, read as a signed 32-bit integer.
CMDLINE_SCALED_HASH_SQL = """
WITH d AS (SELECT DISTINCT OptCmdline AS cmdline FROM agent_events WHERE OptCmdline IS NOT NULL),
u AS (SELECT cmdline, flatten(list_transform(string_split(cmdline, ''), lambda c:
        CASE WHEN unicode(c) > 65535
             THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]::BIGINT[]
             ELSE [unicode(c)]::BIGINT[] END)) AS units FROM d),
h AS (SELECT cmdline, CASE WHEN cmdline = '' THEN 0 ELSE
        (list_reduce(list_prepend(0::BIGINT, units), lambda acc, x: (acc * 31 + x) % 4294967296) * 10)
        % 4294967296 END AS h10 FROM u)
SELECT cmdline, CAST(CASE WHEN h10 >= 2147483648 THEN h10 - 4294967296 ELSE h10 END AS INTEGER) AS hash FROM h
"""
