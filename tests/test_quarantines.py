"""Jobs write what they set aside and what they promise to write, beside the rows they return."""

from __future__ import annotations

import pytest

from logwatch.plans import alerts, flatfiles, words
from logwatch.session import new_work_dir


def test_word_counts_and_age_summary_are_written(spark, sf001):
    folder = new_work_dir(spark, "written_test")
    counts = words.batch_word_count(spark, sf001, folder)
    assert spark.read.text(f"{folder}/text").count() == counts.count()
    flatfiles.age_count_int_average(spark, sf001, f"{folder}/ages")
    lines = flatfiles.read_table(spark, sf001, "flat_files").where("path LIKE '%.txt'").count()
    summary = spark.read.schema("count BIGINT, avg_age INT").csv(f"{folder}/ages/table").first()
    assert summary["count"] + spark.read.parquet(f"{folder}/ages/quarantine").count() == lines
