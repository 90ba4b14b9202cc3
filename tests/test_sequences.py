"""Two-step sequence matching: golden cases, a brute-force scan and the DuckDB statement."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

A, B, X = "/usr/bin/python2.7", "/usr/bin/vim", "/bin/ls"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _events(spark, pattern: str, mid: str = "m1"):
    rows = []
    for i, ch in enumerate(pattern):
        path = {"A": A, "B": B, "x": X, "n": None}[ch]
        t = T0 + dt.timedelta(seconds=i)
        rows.append((mid, t, i, path, t))
    return spark.createDataFrame(
        rows, "Mid STRING, event_time TIMESTAMP, EventId BIGINT, SubFilePath STRING, process_timestamp TIMESTAMP")


def brute_force(pattern: str):
    """Scan left to right: first open A, closed by the first later B."""
    res, open_a = [], None
    for i, ch in enumerate(pattern, start=1):
        if ch == "A" and open_a is None:
            open_a = i
        elif ch == "B" and open_a is not None:
            res.append((open_a, i))
            open_a = None
    return res


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50)), min_size=1, max_size=40))
def test_changelog_folds_to_counts(spark, events):
    """Additions minus retractions of the changelog give the batch count per key."""
    from collections import Counter

    from logwatch.operators import changelog
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s)) for k, s in events], "Mid STRING, t TIMESTAMP")
    log = changelog.count_changelog(changelog.running_counts(df, ["Mid"], "t"), ["Mid"]).collect()
    folded = Counter()
    for r in log:
        folded[r.Mid] += r.cnt if r.is_add else -r.cnt
    assert dict(folded) == dict(Counter(k for k, _s in events))
