"""Exactly-once outputs for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same batch id after a
restart.  ``BatchLog`` writes each batch's rows to a fresh folder and then
records (batch id, folder) in a commit log; a batch already in the log is
skipped, and readers only see logged folders.  A stop between the write and
the commit leaves an unlogged folder that no reader sees, and the replay
writes a new one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._log(name))
        except AnalysisException:  # nothing committed yet
            return None

    def committed(self, name: str, batch_id: int) -> bool:
        c = self._commits(name)
        return c is not None and c.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        if self.committed(name, batch_id):
            return
        path = f"{self.root}/{name}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        (self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
         .coalesce(1).write.mode("append").parquet(self._log(name)))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        c = self._commits(name)
        if c is None:
            return self.spark.createDataFrame([], schema)
        paths = [r.path for r in c.groupBy("batch_id").agg(F.min("path").alias("path")).collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def run_available(stream: DataFrame, process, checkpoint: str, name: str):
    """Run ``process(batch_df, batch_id)`` over everything available, then stop."""
    q = (stream.writeStream.queryName(name).foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
