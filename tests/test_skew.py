"""Spread joins against plain joins, with a key that holds most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingflow.operators.skew import hot_keys, spread_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_plain_join(spark, how):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 7 > 0, F.concat(F.lit("k"), F.col("id") % 50)).alias("key"),
        F.when(F.col("id") % 11 > 0, F.col("id")).alias("user"))
    table = spark.createDataFrame([("hot", i) for i in range(5)] + [("k1", 1), ("k2", 2), ("k2", 3), (None, 4), ("unused", 5)],
                                  "key string, value long")
    hot = hot_keys(rows, ["key"], 150)
    assert {r["key"]: r["_parts"] for r in hot.collect()} == {"hot": 14}
    got = spread_join(rows, table, ["key"], hot, "user", how)
    want = rows.join(table, "key", how)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_no_task_gets_all_rows_of_a_hot_key(spark):
    rows = spark.range(10_000).select(F.lit("hot").alias("key"), F.col("id").alias("user"))
    table = spark.createDataFrame([("hot", i) for i in range(20)], "key string, value long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_join(rows, table, ["key"], hot_keys(rows, ["key"], 200), "user")
        shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(shares) == 200_000 and max(shares) < 100_000
