"""Where jobs put the files they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), so that
written tables and checkpoints survive the loss of any executor.  Only when
neither is set -- a local session in tests -- is a fresh temporary folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ratingflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, for one job's output."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ratingflow/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at a fresh ``path`` and read it back.

    This cuts lineage at a table in shared storage: later stages restart from
    the written files instead of recomputing the plan after a lost executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
