"""Live file-reputation lookup through an injected client, with a per-task cache.

Keys are made distinct first (one shuffle), so a hash seen in millions of events
is asked about once, by one task.  Each task keeps a bounded cache of successful
answers; failures (timeouts, other statuses, unusable bodies) are never cached,
so the key is asked again the next time it is seen.  The client is made on the
executor by ``client_factory``; it is a callable ``ask(key) -> (status, body)``
that raises on timeout or connection errors.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.session import materialize

NO_LEVEL = -1


def parse_reply(status, body) -> int | None:
    """Level of a reply, or None when the reply is a failure (not to be cached)."""
    if status != 200 or not body:
        return None
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, list) or not doc or not isinstance(doc[0], dict):
        return None
    level = doc[0].get("SafeLevel")
    if isinstance(level, bool):
        return 0
    if isinstance(level, int):
        return level
    if isinstance(level, str) and level.strip().lstrip("+-").isdigit():
        return int(level)
    return 0


def http_client(base_url: str, timeout_s: float = 0.2) -> Callable[[str], tuple]:
    """``ask(key)``: POST ``<base_url>/query?md5=<key>`` (key escaped) with a read timeout."""
    def ask(key: str):
        url = f"{base_url.rstrip('/')}/query?md5={urllib.parse.quote(key, safe='')}"
        req = urllib.request.Request(url, data=b"", method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, ""
    return ask


def lookup_levels(keys: DataFrame, key_col: str, client_factory: Callable[[], Callable[[str], tuple]],
                  cache_size: int = 100_000) -> DataFrame:
    """md5, safe_level, requests, failures for every distinct non-null key.

    ``requests`` counts the questions sent for that key in this run (one, unless a
    repeated key reaches another task); ``failures`` those that failed.
    """
    distinct = keys.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("md5")).distinct()

    def ask_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ask = client_factory()
        cache: OrderedDict[str, int] = OrderedDict()
        for pdf in batches:
            levels, requests, failures = [], [], []
            for key in pdf["md5"]:
                if key in cache:
                    cache.move_to_end(key)
                    levels.append(cache[key])
                    requests.append(0)
                    failures.append(0)
                    continue
                try:
                    status, body = ask(key)
                    level = parse_reply(status, body)
                except Exception:  # timeout or connection error: a failure, not cached
                    level = None
                requests.append(1)
                if level is None:
                    levels.append(NO_LEVEL)
                    failures.append(1)
                else:
                    cache[key] = level
                    if len(cache) > cache_size:
                        cache.popitem(last=False)
                    levels.append(level)
                    failures.append(0)
            yield pd.DataFrame({"md5": pdf["md5"], "safe_level": pd.Series(levels, dtype="int32"),
                                "requests": pd.Series(requests, dtype="int64"),
                                "failures": pd.Series(failures, dtype="int64")})

    return distinct.mapInPandas(ask_partition, "md5 STRING, safe_level INT, requests BIGINT, failures BIGINT")


def lookup_missing(keys: DataFrame, key_col: str, client_factory: Callable[[], Callable[[str], tuple]],
                   folder: str) -> DataFrame:
    """The answers of a run that asks only for keys without a kept answer, as ``lookup_levels`` gives them.

    ``<folder>/kept`` holds the successful answers of all runs; those of this run are added to it.
    Failed requests are counted, not kept, so the next run asks for their keys again.
    """
    spark = keys.sparkSession
    try:
        kept = spark.read.parquet(f"{folder}/kept")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        kept = spark.createDataFrame([], "md5 STRING, safe_level INT")  # the first run
    missing = keys.join(kept, keys[key_col] == kept["md5"], "left_anti")
    answers = materialize(lookup_levels(missing, key_col, client_factory), f"{folder}/answers-{uuid.uuid4().hex[:12]}")
    answers.where("requests > failures").select("md5", "safe_level").write.mode("append").parquet(f"{folder}/kept")
    return answers


def enrich_with_lookup(events: DataFrame, client_factory, key_col: str = "SubFileMd5") -> DataFrame:
    """Events with a file hash, with the looked-up level (one lookup per distinct hash)."""
    levels = lookup_levels(events, key_col, client_factory).select("md5", "safe_level")
    ev = events.where(F.col(key_col).isNotNull())
    return ev.join(levels, ev[key_col] == levels["md5"], "left").drop("md5")
