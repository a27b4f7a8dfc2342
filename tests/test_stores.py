"""Versioned tables and per-batch commit logs: replays are skipped, unfinished writes stay invisible."""

from __future__ import annotations

import tempfile

from ratingflow.plans.store import TableStore
from ratingflow.streaming.sinks import BatchLog


def test_table_store_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert not store.has("t") and store.last_batch("t") == -1
    store.publish("t", spark.createDataFrame([(1,)], "x int"), batch_id=0)
    store.publish("t", spark.createDataFrame([(2,), (3,)], "x int"), batch_id=1)
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    assert store.last_batch("t") == 1


def test_batch_log_commits_each_batch_once(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = BatchLog(spark, root)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    log.write("out", df, 0)
    log.write("out", df, 0)  # a replay of batch 0 adds nothing
    log.write("out", spark.createDataFrame([(3,)], "x int"), 1)
    # An unfinished write (no commit record) is never read.
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{root}/out/batch=2-unfinished")
    assert sorted(r.x for r in log.read("out", "x int").collect()) == [1, 2, 3]
    assert log.committed("out", 1) and not log.committed("out", 2)
