"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.plans.workspace import materialize, run_dir

#: One word: a run of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
#: Words of 64 bits in a filter of ids: 2 MB.
FILTER_WORDS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there."""
    return materialize(df, run_dir(df.sparkSession, name))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def texts_of(docs: DataFrame, nodes: DataFrame, text: str, key: str) -> DataFrame:
    """``node`` and ``text`` of the documents among ``nodes``, and of few others.

    A filter of fixed size says which ids can't be among them.  It is applied
    before any text is moved; with very many nodes it only lets more through.
    """
    def at(node: str) -> tuple[Column, Column]:
        spread = F.xxhash64(node)
        return F.pmod(F.shiftright(spread, 6), F.lit(FILTER_WORDS)), F.pmod(spread, F.lit(64)).cast("int")

    word, bit = at("node")
    marks = nodes.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).where(F.length("text") > 0)
    return (texts.withColumn("word", word).join(F.broadcast(marks), "word")
            .where(F.call_function("shiftright", F.col("bits"), bit).bitwiseAND(F.lit(1)) == 1).select("node", "text"))
