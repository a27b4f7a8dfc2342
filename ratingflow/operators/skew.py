"""Joins whose work per task doesn't follow the share of one hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a single task joins.
ROWS_PER_PART = 100_000


def hot_keys(rows: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``keys`` with more than ``rows_per_part`` rows, and the number of ``_parts`` to spread each over.

    The table has less than one row for every ``rows_per_part`` of ``rows``, so it
    can be broadcast: ten billion rows have at most 100,000 hot keys.
    """
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_part)
            .select(*keys, F.ceil(F.col("_n") / rows_per_part).cast("int").alias("_parts")))


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], hot: DataFrame, spread_by: str,
                how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table`` on ``keys``, with the rows of hot keys spread over several tasks.

    A hot key's rows are dealt to its parts by a hash of ``spread_by``, and its
    rows of ``table`` are repeated for every part; other keys have one part.
    The result is that of the plain join, inner or left.
    """
    parts = F.coalesce("_parts", F.lit(1))
    left = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts")
    right = table.join(F.broadcast(hot), keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"], how).drop("_part")
