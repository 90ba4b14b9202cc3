"""Hard negatives, importance resampling and repeated strings against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwatch.llm.negatives import NormIndex, mine_hard_negatives
from logwatch.llm.resampling import resample
from logwatch.llm.suffixes import multikey_order, without_repeated_strings


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    rows = []
    for n in range(400):
        v = centres[n % 4] + 0.7 * rng.normal(size=12)
        rows.append((n, (v / np.linalg.norm(v)).tolist(), n % 4, "x"))
    rows += [(n + 400, rows[1][1], n % 4, "x") for n in range(60)]  # one common vector under all labels
    rows += [(1000, None, 1, None), (1001, [float("nan")] * 12, 1, None), (1002, [None] * 12, 2, None), (1003, [0.0] * 12, 2, None),
             (1004, [0.3] * 12, None, None), (None, [0.3] * 12, 3, None), (1010, [0.5] * 3, 1, None), (1011, [0.4] * 3, 1, None),
             (1012, [0.2] * 3, 2, None), (1020, [0.4] * 12, 9, None), (20, [0.1] * 12, 99, None)]
    return rows


def test_hard_negatives_equal_brute_force(spark):
    rows = _vectors()
    # Columns named like those the operator uses inside.
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, anchor string").repartition(5)
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 20 == 0, negatives=7).collect()))
    good = {}
    for i, v, label, _ in sorted((r for r in rows if r[0] is not None and r[2] is not None), key=lambda r: (r[0], r[2])):
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            good.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    want = []
    for a in (i for i in good if i % 20 == 0):
        near = sorted((-sum(x * y for x, y in zip(good[a][1], v)), i, label) for i, (label, v) in good.items()
                      if i != a and len(v) == len(good[a][1]))
        for s, p, _ in [r for r in near if r[2] == good[a][0]][:5]:
            fit = [r for r in near if r[2] != good[a][0] and 30 * -s <= 100 * -r[0] <= 90 * -s][:7]
            want += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fit)]
    assert len(want) > 300
    assert got == sorted(want)


def test_hard_negatives_of_nothing(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(df, F.lit(True)).count() == 0


@pytest.mark.parametrize("threshold", [-math.inf, 20.0, 150.0, 400.0])
def test_index_finds_all_pairs_above_a_threshold(threshold):
    rng = np.random.default_rng(1)
    rows, asked = (np.floor(6 * rng.normal(size=(n, 29)) * np.linspace(2, 0.1, 29)) for n in (300, 40))
    index = NormIndex(rows)
    query = asked[:, index.order]
    rest = index.rests(query)
    index.hold(threshold, float(rest[:, 0].max()))
    row, point, score = index.reach(query, rest)
    exact = asked @ rows.T
    assert sorted(zip(row, point)) == sorted(zip(*np.nonzero(exact >= threshold)))
    assert (score == exact[row, point]).all()


def test_resampling_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "gamma,", "Δelta", "x1", "the", "OF", "a-b", "ÉTÉ", "　"]
    texts = [" ".join(rng.choice(words, size=n)) + "  .\n" for n in rng.integers(0, 60, 300)] + [None, "", "...", "the " * 5_000]
    docs = [(n, t) for n, t in enumerate(texts)] + [(7, texts[7])]
    target = [("the gamma, x1 x1",), (None,), ("Δelta x9",)]
    got = resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(target, "text string"),
                   lengths=(1, 2), buckets=500).collect()

    def features(text):
        low = "".join(c.lower() if c < "\x80" else c for c in text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return found, [crc32(f.encode()) % 500 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    s, t = np.zeros(500, int), np.zeros(500, int)
    for counts, column in ((s, [d[1] for d in docs]), (t, [r[0] for r in target])):
        for text in column:
            np.add.at(counts, features(text)[1], 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 500) / ((a + 1) * (t.sum() + 500)))) for a, b in zip(s, t)]
    want = []
    for i, text in docs:
        found, buckets = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        want.append([len(found) >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(buckets), weight])
    want.sort(key=lambda r: (not r[0], -r[1], r[2]))
    drawn = 10 * sum(r[0] for r in want) // 100
    assert drawn > 10
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank or 0) for r in got) == sorted(
        (i, n, w, score, at + 1 if at < drawn else 0) for at, (_, score, i, n, w) in enumerate(want))


def test_resampling_of_nothing(spark):
    docs, target = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "text string"))
    assert resample(docs, target).count() == 0
    one = resample(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), target).first()
    assert (one.doc_id, one.n_features, one.rank) == (None, 2, None)


def _texts():
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("abcdeé"), size=rng.integers(2, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 12, 14, 30, 60)]
    texts = []
    for n in range(160):
        parts = [" ".join(word() for _ in range(rng.integers(0, 30))) for _ in range(3)]
        parts[1:1] = [passages[rng.integers(5)], passages[0]][:rng.integers(0, 3)]
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3], None, "", "a" * 49, "a" * 50, "a" * 3_000, "ab" * 900, "\0" * 70, "\0" * 80, passages[4] * 40]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)] + [(5, "a" * 60), (None, texts[3]), (None, texts[3])]


@pytest.mark.parametrize("least,sizes", [(50, {}), (50, {"pack": 4_000, "bucket": 25}), (30, {"pack": 9_000, "bucket": 100})])
def test_removed_strings_equal_brute_force(spark, least, sizes):
    rows = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in _texts()]
    first: dict[bytes, int] = {}
    for i, text in sorted(rows):
        for k in range(len(text) - least + 1):
            first.setdefault(text[k:k + least], i)
    want = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - least + 1):
            if first[text[k:k + least]] < i:
                gone[k:k + least] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((i, len(text), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), kept))
    df = spark.createDataFrame(_texts(), "doc_id long, text string").repartition(3)
    got = [(2**63 - 1 if r.id is None else r.id, r.n_bytes, sum(s.length for s in r.spans), len(r.spans), bytes(r.kept))
           for r in without_repeated_strings(df, least=least, **sizes).collect()]
    assert sum(w[2] for w in want) > 5_000
    assert sorted(got) == sorted(want)


def test_removed_strings_of_nothing(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_multikey_order_sorts_byte_strings():
    rng = np.random.default_rng(0)
    strings = rng.integers(0, 3, size=(500, 21)).astype(np.uint8)
    strings[250:] = strings[:250]
    order, start = multikey_order(strings)
    ordered = [strings[k].tobytes() for k in order]
    assert ordered == sorted(ordered)
    assert start.tolist() == [k for k, s in enumerate(ordered) if not k or ordered[k - 1] != s]
