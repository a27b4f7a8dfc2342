"""Places of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 without gaps within ``group``, and ``n``, the group's number of rows.

    Rows are sorted over all tasks at once, so a group that holds most of them
    is spread like the others.  What meets afterwards is one count per group
    and task.  ``group`` has no nulls; rows that tie in ``order`` stand in any
    order.
    """
    names = rows.columns
    ordered = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("at", F.monotonically_increasing_id())
                     .withColumn("task", F.shiftright("at", 33)), "numbered")
    mine = Window.partitionBy(group)
    counts = ordered.groupBy(group, "task").agg(F.count("*").alias("here"), F.min("at").alias("first"))
    starts = counts.select(group, "task", F.sum("here").over(mine).alias("n"),
                           (F.sum("here").over(mine.orderBy("task")) - F.col("here") - F.col("first")).alias("shift"))
    return ordered.join(starts, [group, "task"]).select(*names, (F.col("at") + F.col("shift")).alias("place"), "n")
