"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document an expected
number of copies: more for longer documents, so that together they meet the
target.  Of, say, 2.3 expected copies two are taken for certain and one more
with probability 0.3.  The extra copies form a Pareto sample: documents are
ranked by their random odds over their inclusion odds, and the first ones are
taken until their words reach what the certain copies leave open.  A document
that is larger than what is still missing is passed over, and later ones that
fit are taken.  One more document, the one whose size comes nearest to the
words still missing, closes the gap.

The random numbers are hashes of the document, so a rerun takes the same
documents.  Rank sums come from counts per source and rank bucket, so no
source is ever sorted as a whole, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.tables import WORD, stored
from ratingflow.sources.tables import load

#: No document is used more often than this.
MOST_COPIES = 3
#: Rank buckets per source: a source's cut falls into one of them, which alone is sorted.
BUCKETS = 4096
#: Share of a target that the closing document is left with.
SMALL_GAP = 0.001
#: A document of twice the length is expected 2**0.25, or 1.19, times as often.
LENGTH_FAVOR = 0.25


def cycled_weight(source: str = "source") -> Column:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return ((rank - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` words.

    All words are shared among the sources by weight.  A source's target stops
    at ``MOST_COPIES`` times its size; the others share the rest by weight.
    Sources reach that limit in the order of limit over weight, so the common
    level of the others follows from running sums over the table of sources,
    which holds one row per source.
    """
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("w", weight if weight is not None else cycled_weight())
              .withColumn("top", MOST_COPIES * F.col("source_size")))
    everything = Window.partitionBy(F.lit(1))
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("top") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(before), F.lit(0)))
             / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    # The first source in this order that stays below its limit sets the level.
    open_level = F.min(F.when(F.col("top") >= F.col("level") * F.col("w"), F.struct("rank", "level"))).over(everything)
    return (totals.withColumns({"level": level, "rank": F.row_number().over(order)})
            .withColumn("level", open_level["level"])
            .select("source", "source_size",
                    F.least(F.col("top").cast("double"),
                            F.coalesce(F.col("level") * F.col("w"), F.col("top").cast("double"))).alias("target")))


def _length_class() -> Column:
    return F.floor(F.log2(F.greatest(F.col("size"), F.lit(1)))).cast("int")


def expected_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``expected``, the copies of a document by its length class (the power of two below its size).

    Copies grow with the length until they reach ``MOST_COPIES``.  The longest
    classes reach it first, so the level of the others follows from running
    sums over a source's classes, some twenty.
    """
    classes = (sizes.groupBy("source", _length_class().alias("class")).agg(F.sum("size").alias("words"))
               .withColumn("favor", F.pow(F.lit(2.0), F.col("class") * LENGTH_FAVOR)).alias("a")
               .join(targets.alias("t"), _same_source("a", "t")).select("a.*", "t.target"))
    mine = Window.partitionBy("source")
    longer = mine.orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    shorter = mine.orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = ((F.col("target") - MOST_COPIES * F.coalesce(F.sum("words").over(longer), F.lit(0)))
             / F.nullif(F.sum(F.col("words") * F.col("favor")).over(shorter), F.lit(0.0)))
    # The longest class that stays below the limit sets the level.
    below = F.max(F.when(F.col("level") * F.col("favor") <= MOST_COPIES, F.struct("class", "level"))).over(mine)["level"]
    found = (classes.withColumn("level", level).withColumn("level", below)
             .withColumn("copies", F.coalesce(F.least(F.lit(float(MOST_COPIES)), F.greatest(F.col("level") * F.col("favor"), F.lit(0.0))), F.lit(float(MOST_COPIES))))
             .groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("class", "copies"))).alias("expected")))
    return targets.alias("t").join(found.alias("f"), _same_source("t", "f")).select("t.*", "f.expected")


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def _with_rank(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` joined with their source's target, with their rank in its Pareto sample."""
    expected = F.try_element_at("expected", _length_class())
    u = (F.shiftrightunsigned("seed", 11) + 0.5) / F.lit(float(1 << 53))
    return (rows.alias("a").join(targets.alias("t"), _same_source("a", "t"))
            .select("a.*", *[F.col(f"t.{c}") for c in targets.columns if c != "source"])
            .withColumn("certain", F.floor(expected + 1e-12).cast("int"))
            .withColumn("p", F.greatest(expected - F.col("certain"), F.lit(0.0)))
            .withColumn("rank", F.when(F.col("p") > 1e-12, (u / (1 - u)) / (F.col("p") / (1 - F.col("p")))))
            .withColumn("bucket", F.least(F.floor(BUCKETS * F.col("rank") / (1 + F.col("rank"))), F.lit(BUCKETS - 1)).cast("int")))


def _cuts(fitting: DataFrame) -> DataFrame:
    """How far down the ranks each source's rows of ``fitting`` go until their words exceed ``missing``."""
    upto = Window.partitionBy("source").orderBy("bucket")
    cut = stored(
        fitting.groupBy("source", "bucket", "missing").agg(F.sum("size").alias("words"))
        .withColumn("through", F.sum("words").over(upto)).groupBy("source", "missing")
        .agg(F.min(F.when(F.col("through") > F.col("missing"), F.struct("bucket", (F.col("through") - F.col("words")).alias("before")))).alias("cut"))
        .select("source", "missing", F.col("cut.bucket").alias("cut_bucket"), "cut.before"), "mix-cuts")
    at_cut = (fitting.alias("a").join(cut.alias("c"), _same_source("a", "c") & (F.col("a.bucket") == F.col("c.cut_bucket")))
              .select("a.*", "c.before"))
    # Row by row, so that each cut takes at least one row.  Rows that repeat in full share a rank and come in together.
    inside = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (at_cut.withColumn("through", F.col("before") + F.sum("size").over(inside)).where("through <= missing")
            .groupBy("source").agg(F.max("rank").alias("cut_rank")))
    return (cut.alias("c").join(last.alias("l"), _same_source("c", "l"), "left")
            .select("c.source", F.struct(F.col("c.missing").alias("most"), F.col("c.cut_bucket").alias("bucket"),
                                         F.col("l.cut_rank").alias("rank")).alias("cut")))


def mixing_plan(sizes: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per source that says which of its documents the mix takes.

    ``sizes`` needs ``source``, ``size`` and ``seed``.  Besides the target, a
    row holds the cuts of the sample and the seed of the document that closes
    the gap.  Each cut takes the documents of at most ``most`` words down to a
    bucket, and a rank within that bucket.
    """
    plan = stored(expected_copies(sizes, stored(source_targets(sizes, weight), "mix-shares")).withColumn(
        "cuts", F.array().cast("array<struct<most: double, bucket: int, rank: double>>")), "mix-targets")
    while True:
        sampled = _with_rank(sizes, plan)
        left = stored(sampled.groupBy("source").agg((F.max("target") - F.sum(_copies() * F.col("size"))).alias("missing"),
                                                    F.max("target").alias("target")), "mix-left")
        others = (sampled.where(F.col("rank").isNotNull() & ~_in_sample()).alias("a").join(left.alias("l"), _same_source("a", "l"))
                  .select("a.source", "a.size", "a.seed", "a.rank", "a.bucket", "l.missing", "l.target"))
        fitting = others.where((F.col("size") <= F.col("missing")) & (F.col("missing") > SMALL_GAP * F.col("target")))
        if fitting.isEmpty():
            break
        plan = stored(plan.alias("t").join(_cuts(fitting).alias("c"), _same_source("t", "c"), "left")
                      .select(*[f"t.{c}" for c in plan.columns if c != "cuts"],
                              F.when(F.col("c.cut").isNull(), F.col("t.cuts")).otherwise(F.array_append("t.cuts", F.col("c.cut"))).alias("cuts")),
                      "mix-limits")
    off = F.abs(F.col("missing") - F.col("size"))
    closing = (others.where(off < F.col("missing")).groupBy("source")
               .agg(F.min(F.struct(off.alias("off"), F.col("seed")))["seed"].alias("closing")))
    return plan.alias("t").join(closing.alias("c"), _same_source("t", "c"), "left").select("t.*", "c.closing")


def _in_sample() -> Column:
    def takes(cut: Column) -> Column:
        return (F.col("size") <= cut["most"]) & F.coalesce(
            cut["bucket"].isNull() | (F.col("bucket") < cut["bucket"]) | ((F.col("bucket") == cut["bucket"]) & (F.col("rank") <= cut["rank"])),
            F.lit(False))

    return F.exists("cuts", takes)


def _copies() -> Column:
    return F.col("certain") + (F.col("rank").isNotNull() & _in_sample()).cast("int")


def _seed() -> Column:
    return F.xxhash64(F.col("doc_id"), F.col("source"), F.col("text"), F.lit("mix"))


def _size() -> Column:
    return F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and the ``seed`` of a document's random number."""
    return docs.select("doc_id", "source", _size().alias("size"), _seed().alias("seed"))


def count_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and ``copies``, how often the mix takes them (0 to 3).

    Rows that repeat in full share their seed, so the mix takes all or none of them.
    """
    closes = F.coalesce(F.col("seed") == F.col("closing"), F.lit(False)).cast("int")
    return _with_rank(rows, plan).withColumn("copies", _copies() + closes)


def mixed_documents(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns.

    A null text has no words; it is taken like the other documents of its
    source.  Null is a source like any other.
    """
    plan = stored(mixing_plan(stored(word_sizes(docs), "mix-sizes"), weight), "mix-plan")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source"),
                       _size().alias("size"), _seed().alias("seed"))
    taken = count_copies(rows, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, by weights 1, 2, 3 repeating over the sources."""
    sizes = stored(word_sizes(load(spark, data_dir, "documents")), "mix-sizes")
    return count_copies(sizes, stored(mixing_plan(sizes), "mix-plan")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
