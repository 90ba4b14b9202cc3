"""Java-semantics string functions: hash, split, lengths and tokenizers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from logwatch.functions import strings as S


def java_hash(s: str, factor: int) -> int:
    """Plain loop over UTF-16 code units, the definition of the scaled hash."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    h = (h * factor) % 2**32
    return h - 2**32 if h >= 2**31 else h


def java_split(s: str, sep: str):
    import re
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


HASH_GOLDEN = {"proc_inject": 1706893828, "": 0, "世界": 6497180, "😀": 17728990}


def test_hash_golden(spark):
    df = spark.createDataFrame([(k,) for k in HASH_GOLDEN] + [(None,)], "s STRING")
    got = {r.s: r.h for r in df.select("s", S.scaled_hash("s", 10).alias("h")).collect()}
    assert got.pop(None) is None
    assert got == HASH_GOLDEN


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20), st.integers(-2**31, 2**31 - 1))
def test_hash_matches_loop(spark, texts, factor):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r.h for r in df.select(S.scaled_hash("s", factor).alias("h")).collect()]
    assert got == [java_hash(t, factor % 2**32) for t in texts]


def test_hash_registered_for_sql(spark):
    S.register_scaled_hash(spark, "hash_code", 10)
    assert spark.sql("SELECT hash_code('proc_inject') AS h").first().h == 1706893828


def test_split_golden(spark):
    cases = {"proc_inject": [("proc", 4), ("inject", 6)], "_a__b_": [("", 0), ("a", 1), ("", 0), ("b", 1)],
             "__": [], "": [("", 0)], "x😀_y": [("x😀", 3), ("y", 1)]}
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    out = df.select("s", S.pieces_with_length("s", "_").alias("p")).collect()
    for r in out:
        assert [(p.word, p.length) for p in r.p] == cases[r.s]


def test_split_table_function_lateral(spark):
    S.register_split_table_function(spark, "split_pieces", "_")
    rows = spark.sql("SELECT t.name, p.word, p.length FROM VALUES ('proc_inject'), ('__'), ('') AS t(name), "
                     "LATERAL split_pieces(t.name) AS p").collect()
    assert sorted((r.name, r.word, r.length) for r in rows) == [("", "", 0), ("proc_inject", "inject", 6),
                                                                 ("proc_inject", "proc", 4)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab_/ 😀", max_size=12), min_size=1, max_size=20))
def test_split_matches_java_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [[p.word for p in r.p] for r in df.select(S.pieces_with_length("s", "/").alias("p")).collect()]
    assert got == [java_split(t, "/") for t in texts]


def test_whitespace_tokens(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "   ": [], "a\u00a0b\tc": ["a\u00a0b", "c"]}
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    for r in df.select("s", S.whitespace_tokens("s").alias("t")).collect():
        assert r.t == cases[r.s]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Hello, héllo_1 世界!",), ("Überwachung 🔥",)], "s STRING")
    got = [r.t for r in df.select(S.word_tokens("s").alias("t")).collect()]
    assert got == [["hello", "h", "llo_1"], ["berwachung"]]
