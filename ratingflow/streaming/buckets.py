"""A stored table that grows with a stream but is rewritten only where a batch changes it."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.plans.workspace import materialize


class BucketTable:
    """Rows by key, in hash buckets of the key.

    A batch writes new files for the buckets it touches and then adds one
    manifest that names them.  Readers take each bucket from its latest
    manifest, so a stop before the manifest changes nothing, and a batch that is
    replayed after it is skipped.  The number of buckets is fixed by the first
    batch; with more of them a small batch rewrites a smaller share.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, buckets: int = 64):
        self.spark, self.root, self.keys, self.schema, self.buckets = spark, root.rstrip("/"), keys, schema, buckets

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_manifests")
        except AnalysisException:  # nothing stored yet
            return None

    def last_batch(self) -> int:
        """Highest batch id stored, or -1."""
        manifests = self._manifests()
        return -1 if manifests is None else manifests.agg(F.max("batch_id")).first()[0]

    def _paths(self) -> tuple[int, dict[int, str]]:
        """The number of buckets, and where each is stored: one row per bucket."""
        manifests = self._manifests()
        if manifests is None:
            return self.buckets, {}
        rows = manifests.groupBy("bucket").agg(F.max_by("path", "batch_id").alias("path"), F.max("buckets").alias("buckets")).collect()
        return rows[0]["buckets"], {r["bucket"]: r["path"] for r in rows}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(list(self._paths()[1].values()))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows``, one per key, in the place of those with the same keys."""
        if self.last_batch() >= batch_id:
            return
        buckets, paths = self._paths()
        folder = f"{self.root}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        new = materialize(rows.withColumn("bucket", bucket), f"{folder}/new")
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        old = self._read([paths[b] for b in touched if b in paths]).withColumn("bucket", bucket)
        same = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in self.keys]
        kept = old.alias("o").join(new.alias("n"), same, "left_anti")
        kept.unionByName(new).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/table")
        (self.spark.createDataFrame([(batch_id, buckets, b, f"{folder}/table/bucket={b}") for b in touched],
                                    "batch_id long, buckets int, bucket int, path string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_manifests"))
