"""A SparkSession with settings suited to the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ratingflow",
                  shuffle_partitions: int | None = None,
                  advisory_partition_bytes: str = "256m", checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session.

    Adaptive execution stays on so Spark coalesces small shuffle partitions and
    splits skewed join partitions at run time (one business may hold a tenth of
    all reviews).  ``shuffle_partitions`` is the starting partition count of
    every shuffle; on a large cluster set it high (for example a few times the
    total cores, or input size / 256 MB) and let adaptive execution merge
    partitions towards ``advisory_partition_bytes``.  The session time zone is
    pinned to UTC so dates derived from timestamps do not move with the
    machine's zone.  ``checkpoint_dir`` is the shared folder for intermediate
    tables; jobs on a cluster refuse to run without one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
