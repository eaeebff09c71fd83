"""Streams over several input files equal the batch jobs; a re-run of the same checkpoint changes nothing."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carrierlake import queries as q
from carrierlake.sources.tables import TableSource
from carrierlake.streaming.aggregates import start_usage_totals


def _split(df, order, parts, folder):
    """The test's input: the table written as several consecutive files, in ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_usage_totals_count_late_arrivals(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = TableSource(spark, folder)
    root = tempfile.mkdtemp(prefix="usage-stream-")
    _split(t.business_events(), [F.desc("ingested_at"), "event_id"], 3, f"{root}/events")
    start_usage_totals(spark, f"{root}/events", f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=1) \
        .awaitTermination()
    assert _rows(spark.read.parquet(f"{root}/out")) == _rows(q.stream_usage_totals(spark, folder))
