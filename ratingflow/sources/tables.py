"""Access to the parquet tables of a data folder.

Every job takes the folder as an argument; a table ``name`` lives at
``<folder>/<name>.parquet``.  Reading through ``spark.read.parquet`` keeps
column pruning and filter pushdown available to every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("reviews", "users", "businesses", "review_feed", "cohorts",
          "score_requests", "pairs", "score_payloads")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).reviews`` reads ``d/reviews.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.data_dir, name)
