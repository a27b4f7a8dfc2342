"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``links`` (``a``, ``b``).

    Every round gives each component the smallest label next to it and then
    follows labels one step further, so rounds grow with the logarithm of the
    longest path.  Labels are minimums, combined before each shuffle; a node
    with very many links is never gathered in one place.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        hooks = (labels.join(near, "node").groupBy("label").agg(F.min("near").alias("near"))
                 .select(F.col("label").alias("root"), F.least("label", "near").alias("next")))
        jumps = (hooks.alias("h").join(hooks.alias("j"), F.col("h.next") == F.col("j.root"), "left")
                 .select(F.col("h.root").alias("label"), F.coalesce("j.next", "h.next").alias("to")))
        moved = stored(labels.join(jumps, "label", "left")
                       .select("node", F.coalesce("to", "label").alias("label"), (F.col("to") < F.col("label")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
