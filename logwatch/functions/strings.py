"""String functions with Java string semantics, written as Spark SQL expressions.

Everything here stays in the JVM (whole-stage codegen or higher-order
functions); no Python runs per row.  Each function exists twice: as a Column
builder for DataFrame code and as SQL text for ``CREATE TEMPORARY FUNCTION``.

Java semantics reproduced:

* ``String.split(regex)`` keeps leading and inner empty pieces, drops trailing
  empty pieces, and gives ``[""]`` for the empty string.
* ``String.length()`` counts UTF-16 code units, so a character outside the
  Basic Multilingual Plane counts two.
* ``String.hashCode()`` folds ``h = 31*h + unit`` over UTF-16 units with 32-bit
  wraparound.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Java's \s without Unicode classes: space, tab, newline, vertical tab, form feed, carriage return.
JAVA_WHITESPACE = r"[ \t\n\x0B\f\r]"
# Java's \W: anything but ASCII letters, ASCII digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(s, sep_regex: str) -> Column:
    """Pieces of ``s`` at each match of ``sep_regex``, with Java's trailing-empty rule.

    Null in, null out.  ``""`` gives ``[""]``; a string of separators gives ``[]``.
    """
    s = _col(s)
    pieces = F.split(s, sep_regex, -1)
    # Index (1-based) of the last non-empty piece, found from the reversed array.
    first_nonempty_from_end = F.array_position(F.transform(F.reverse(pieces), lambda x: x != F.lit("")),
                                               F.lit(True))
    keep = F.when(first_nonempty_from_end > 0,
                  F.size(pieces) - first_nonempty_from_end + 1).otherwise(F.lit(0))
    trimmed = F.slice(pieces, F.lit(1), keep.cast("int"))
    return F.when(s == F.lit(""), F.array(F.lit(""))).otherwise(trimmed)


def utf16_length(s) -> Column:
    """Number of UTF-16 code units, as Java's ``String.length()``."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def whitespace_tokens(s) -> Column:
    """Tokens at every single whitespace character; case and punctuation kept."""
    return java_split(s, JAVA_WHITESPACE)


def word_tokens(s) -> Column:
    """Lower-cased runs of ASCII word characters; everything else separates."""
    return F.filter(F.split(F.lower(_col(s)), NON_WORD_RUN, -1), lambda w: w != F.lit(""))


def scaled_hash(s, factor: int) -> Column:
    """Java string hash of ``s`` times ``factor``, modulo 2^32, as a signed INT."""
    return F.expr(scaled_hash_sql(_sql_name(s), factor))


def _sql_name(s) -> str:
    if isinstance(s, str):
        return f"`{s}`"
    raise TypeError("scaled_hash takes a column name")


def scaled_hash_sql(arg: str, factor: int) -> str:
    """SQL text of the scaled hash of the string expression ``arg``.

    The UTF-16 code units are read once (four hex digits each) and folded in a
    single pass with ``aggregate``; the fold stays below 2^32 * 32, inside BIGINT.
    """
    units = f"regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '[0-9A-F]{{4}}', 0)"
    fold = (f"aggregate({units}, 0L, "
            f"(acc, u) -> (acc * 31 + CAST(conv(u, 16, 10) AS BIGINT)) % 4294967296L)")
    f = int(factor) % 4294967296
    scaled = f"CAST(pmod(CAST({fold} AS DECIMAL(20, 0)) * CAST({f} AS DECIMAL(20, 0)), 4294967296) AS BIGINT)"
    return (f"CASE WHEN {arg} IS NULL THEN NULL "
            f"ELSE CAST(IF({scaled} >= 2147483648L, {scaled} - 4294967296L, {scaled}) AS INT) END")


def register_scaled_hash(spark: SparkSession, name: str, factor: int) -> None:
    """Make ``name(s STRING) -> INT`` callable from SQL, with the factor fixed."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {scaled_hash_sql('s', factor)}")


def register_split_table_function(spark: SparkSession, name: str, sep_regex: str) -> None:
    """Make ``name(s STRING)`` a SQL table function of ``(word STRING, length INT)``.

    Use it with a lateral join: ``FROM t, LATERAL name(t.col)``; a row whose
    string yields no piece disappears.
    """
    sep = sep_regex.replace("\\", "\\\\").replace("'", "\\'")
    pieces = (f"CASE WHEN s = '' THEN array('') ELSE slice(split(s, '{sep}', -1), 1, "
              f"CAST(IF(array_position(transform(reverse(split(s, '{sep}', -1)), x -> x != ''), true) > 0, "
              f"size(split(s, '{sep}', -1)) - array_position(transform(reverse(split(s, '{sep}', -1)), "
              f"x -> x != ''), true) + 1, 0) AS INT)) END")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
              f"RETURNS TABLE (word STRING, length INT) RETURN "
              f"SELECT w AS word, CAST(octet_length(encode(w, 'UTF-16BE')) div 2 AS INT) AS length "
              f"FROM (SELECT explode({pieces}) AS w)")


def pieces_with_length(s, sep_regex: str) -> Column:
    """Array of ``struct(word, length)`` for the Java-split pieces of ``s``."""
    return F.transform(java_split(s, sep_regex),
                       lambda w: F.struct(w.alias("word"), utf16_length(w).alias("length")))
