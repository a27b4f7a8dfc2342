"""Bucketed tables: upserts, replays, stops, and how much a small batch rewrites."""

from __future__ import annotations

import pytest

from ratingflow.streaming.buckets import BucketTable

SCHEMA = "a string, b long, n long"


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), ["a", "b"], SCHEMA, buckets=16)
    assert table.read().count() == 0 and table.last_batch() == -1
    want = {(f"k{i % 9}" if i % 9 else None, i): i for i in range(200)}

    def rows(values):
        return spark.createDataFrame([(a, b, n) for (a, b), n in values.items()], SCHEMA)

    def stored():
        found = table.read().collect()
        assert len(found) == len({(r["a"], r["b"]) for r in found})
        return {(r["a"], r["b"]): r["n"] for r in found}

    table.upsert(rows(want), 0)
    before = table._paths()[1]
    change = {(None, 0): -1, ("new", None): -2}
    table.upsert(rows(change), 1)
    want |= change
    assert stored() == want
    # another number of buckets doesn't move what is stored
    table = BucketTable(spark, str(tmp_path / "t"), ["a", "b"], SCHEMA, buckets=5)
    after = table._paths()[1]
    assert len(after) == 16 and 1 <= sum(after[b] != before[b] for b in after) <= 2
    table.upsert(rows({(None, 0): 99}), 1)  # a replay of a stored batch
    table.upsert(rows({}), 2)
    assert stored() == want


def test_a_stop_before_the_manifest_changes_nothing(spark, tmp_path, monkeypatch):
    table = BucketTable(spark, str(tmp_path / "t"), ["a"], SCHEMA, buckets=4)
    table.upsert(spark.createDataFrame([("x", 1, 1)], SCHEMA), 0)
    change = spark.createDataFrame([("x", 1, 2), ("y", 1, 3)], SCHEMA)
    with monkeypatch.context() as m:
        def stop(*args):
            raise RuntimeError("stopped")
        m.setattr(type(spark), "createDataFrame", stop)  # the manifest is the last thing a batch makes
        with pytest.raises(RuntimeError):
            table.upsert(change, 1)
    assert [tuple(r) for r in table.read().collect()] == [("x", 1, 1)]
    table.upsert(change, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("x", 1, 2), ("y", 1, 3)]
