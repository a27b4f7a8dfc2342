"""A folder of named, versioned tables shared by the training and scoring jobs.

Publishing a table writes a new version folder and then records it in a small
version log; readers take the latest logged version.  Nothing is overwritten
or deleted, so a reader never sees a half-written table and a failed publish
leaves the previous version current.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def new_version_path(self, name: str) -> tuple[str, str]:
        """Versions count up, whatever the clocks of the machines say."""
        number = int((self.current_version(name) or "0").split("-")[0]) + 1
        version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/{name}/v={version}"

    def record(self, name: str, version: str, batch_id: int | None = None) -> None:
        (self.spark.createDataFrame([(version, batch_id)], "version string, batch_id long")
         .coalesce(1).write.mode("append").parquet(self._log(name)))

    def publish(self, name: str, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        version, path = self.new_version_path(name)
        df.write.mode("errorifexists").parquet(path)
        self.record(name, version, batch_id)
        return self.spark.read.parquet(path)

    def last_batch(self, name: str) -> int:
        """Highest stream batch id applied to ``name``, or -1."""
        try:
            row = self.spark.read.parquet(self._log(name)).agg(F.max("batch_id")).first()
        except AnalysisException:  # nothing published yet
            return -1
        return -1 if row is None or row[0] is None else int(row[0])

    def current_version(self, name: str, batch_id: int | None = None) -> str | None:
        """The latest version, or the latest that stream batch ``batch_id`` published."""
        try:
            log = self.spark.read.parquet(self._log(name))
            row = (log if batch_id is None else log.where(F.col("batch_id") == batch_id)).agg(F.max("version")).first()
        except AnalysisException:  # no version logged yet
            return None
        return row[0] if row else None

    def path(self, name: str, batch_id: int | None = None) -> str | None:
        v = self.current_version(name, batch_id)
        return None if v is None else f"{self.root}/{name}/v={v}"

    def read(self, name: str, batch_id: int | None = None) -> DataFrame:
        p = self.path(name, batch_id)
        if p is None:
            raise FileNotFoundError(f"no published version of {name} under {self.root}")
        return self.spark.read.parquet(p)

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None
