"""Pushing rows onto per-key lists in a key-value store (``LPUSH key value``).

Any client with ``lpush(key, *values)`` works (a Redis client does); it is made
by a factory on the executors, one per partition.  Rows of a key go to one
partition, sorted by arrival, so each list receives its pushes in order and
the newest ends up at the head.  Pushes are not idempotent: a retried task
pushes its rows again (at least once).  One list is one ordered object in the
store, so its pushes run in one task by necessity; load spreads over keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.operators.ordered import CHUNK_SECONDS, exclusive_running_count


def push_to_lists(df: DataFrame, key_col: str, value_col: str, order: Sequence[str],
                  client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """LPUSH each row's value onto the list named by its key, oldest first."""
    rows = (df.where(F.col(value_col).isNotNull())
            .select(F.col(key_col).alias("k"), F.col(value_col).alias("v"), *order)
            .repartition("k").sortWithinPartitions("k", *order))

    def push_partition(it):
        client = client_factory()
        key, pending = None, []
        for r in it:
            if r.k != key or len(pending) >= batch_size:
                if pending:
                    client.lpush(key, *pending)
                key, pending = r.k, []
            pending.append(r.v)
        if pending:
            client.lpush(key, *pending)
        close = getattr(client, "close", None)
        if close:
            close()

    rows.foreachPartition(push_partition)


def list_contents(df: DataFrame, key_col: str, value_col: str, time_col: str,
                  tiebreak: Sequence[str] = (), chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """What the lists hold after pushing every non-null value in ``time_col`` order.

    One row per entry: key, position (0 is the head, the newest) and value.  The
    position is a running count over the key in descending time, computed in
    time chunks so that one large list does not land in one task.
    """
    order: list[Column] = [F.col(time_col).desc(), *[F.col(c).desc_nulls_last() for c in tiebreak]]
    d = df.where(F.col(value_col).isNotNull()).select(
        F.col(key_col).alias("key"), F.col(value_col).alias("value"), time_col, *tiebreak)
    ranked = exclusive_running_count(d, ["key"], time_col, order, "position",
                                     descending=True, chunk_seconds=chunk_seconds)
    return ranked.select("key", "position", "value")
