"""Shards of nearly equal size whose documents are alike in their metadata.

A k-d tree cuts the table again and again: each part is cut across the
dimension in which it is widest, at the place that leaves every side the bytes
of its shards.  The cut, a weighted median, is found by counting: bytes per
range of values, then per finer range inside the one where the cut falls,
until it lies between two documents.  Counts are combined in every task before
they travel, so a source that holds most documents costs no more than others.

Documents with the same value are told apart by a hash of their text and then
of their id, so a cut falls where it should even if all values are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.places import numbered
from ratingflow.llm.tables import stored
from ratingflow.sources.tables import load

#: Bits of a value, of the hash of a text and of the hash of an id: together a document's place along a dimension.
VALUE_BITS, TEXT_BITS, ID_BITS = 20, 20, 20
#: The search for a cut counts 2**12 ranges at a time.
RANGE_BITS = 12
#: Bytes that a document takes beside its text.
OVERHEAD = 16


def _hash(column: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - bits)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and what the tree needs: ``values`` from 0 to 1 for each dimension, and ``tie``.

    The dimensions are id, size, language and source.  Only equality counts
    for the last two, so their values are hashes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              _hash(F.col("lang"), VALUE_BITS).alias("lang"), _hash(F.col("source"), VALUE_BITS).alias("source"),
                              F.shiftleft(_hash(F.col("text"), TEXT_BITS), ID_BITS).bitwiseOR(_hash(F.col("doc_id"), ID_BITS)).alias("tie")), "shard-sizes")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    span = max(1, (high or 0) - (low or 0))
    top = (1 << VALUE_BITS) - 1
    return rows.select("doc_id", "size", "text_crc32", "tie", F.array(
        F.coalesce(F.floor((F.col("doc_id") - (low or 0)) / span * top), F.lit(0)), F.least(F.floor(F.log2("size") * (top / 40)), F.lit(top)),
        F.col("lang"), F.col("source")).alias("values"))


def _parts(rows: DataFrame) -> DataFrame:
    """Parts to cut: their ``first`` shard, widest ``axis`` and the bytes that go ``left``."""
    spans = [F.struct((F.max(F.col("values")[a]) - F.min(F.col("values")[a])).alias("span"), F.lit(a).alias("axis")) for a in range(4)]
    return (rows.where("shards > 1").groupBy("first", "shards").agg(F.greatest(*spans)["axis"].alias("axis"), F.sum("size").alias("bytes"))
            .select("first", "axis", (F.col("bytes") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("left")))


def _place() -> Column:
    return F.shiftleft(F.element_at("values", F.col("axis") + 1), TEXT_BITS + ID_BITS).bitwiseOR(F.col("tie"))


def find_cuts(rows: DataFrame) -> DataFrame:
    """``first``, ``axis`` and ``cut`` of each part: documents placed before ``cut`` go left."""
    nothing = F.lit(0).cast("long")
    cuts = stored(_parts(rows).withColumns({"low": nothing, "below": nothing}), "shard-parts")
    for bits in range(VALUE_BITS + TEXT_BITS + ID_BITS - RANGE_BITS, -1, -RANGE_BITS):
        inside = F.shiftright(_place(), bits + RANGE_BITS) == F.shiftright("low", bits + RANGE_BITS)
        counts = (rows.where("shards > 1").join(cuts.select("first", "axis", "left", "low", "below"), "first").where(inside)
                  .groupBy("first", "axis", "left", "below", F.shiftright(_place(), bits).alias("range"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
        before = F.col("below") + F.sum("size").over(Window.partitionBy("first").orderBy("range")) - F.col("size")
        cuts = stored(counts.withColumn("before", before).where(F.col("before") + F.col("size") >= F.col("left"))
                      .groupBy("first", "axis", "left").agg(F.min(F.struct("range", "before", "size", "rows")).alias("hit"))
                      .select("first", "axis", "left", F.shiftleft("hit.range", bits).alias("low"), F.col("hit.before").alias("below"),
                              "hit.size", "hit.rows"), "shard-cuts")
        if bits == 0 or cuts.where("rows > 1").isEmpty():
            break
    # The document at the cut goes to the side that it brings nearer to its bytes.
    width = F.when(F.col("left") - F.col("below") > F.col("size") / 2, F.lit(1 << bits)).otherwise(F.lit(0))
    return cuts.select("first", "axis", (F.col("low") + width).alias("cut"))


def assign_shards(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, the place in the shard by ``doc_id``.

    Give either the number of ``shards`` or the ``target_bytes`` of each.  A
    null text has no bytes but takes ``OVERHEAD``.  With fewer documents than
    shards, some shards stay empty.
    """
    rows = measure(docs)
    if shards is None:
        shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    rows = rows.withColumns({"first": F.lit(0), "shards": F.lit(shards)})
    while shards > 1:
        half = F.floor(F.col("shards") / 2).cast("int")
        goes_left = F.coalesce(_place() < F.col("cut"), F.lit(True))
        rows = stored(rows.join(find_cuts(rows), "first", "left").select(
            "doc_id", "size", "text_crc32", "tie", "values",
            F.when(goes_left, F.col("first")).otherwise(F.col("first") + half).alias("first"),
            F.when(F.col("shards") == 1, 1).when(goes_left, half).otherwise(F.col("shards") - half).alias("shards")), "shard-level")
        shards -= shards // 2
    return numbered(rows.select("doc_id", "size", "text_crc32", F.col("first").alias("shard")), "shard", "doc_id").withColumnRenamed("place", "slot").drop("n")


def write_shards(docs: DataFrame, shards: DataFrame, folder: str) -> None:
    """Write ``docs`` to a new ``folder`` with a subfolder ``shard=...`` for each of the ``shards`` found by ``assign_shards``.

    Rows that repeat an id and text go to one shard.  A column ``shard`` of ``docs`` is left out.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"])
    homes = shards.dropDuplicates(["doc_id", "text_crc32"]).select(F.col("doc_id").alias("id"), "text_crc32", "shard")
    rows = docs.select(kept.alias("row"), F.crc32(F.coalesce("text", F.lit(""))).alias("crc"))
    placed = rows.join(homes, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("crc") == F.col("text_crc32")))
    (placed.select("row.*", "shard").repartition("shard").sortWithinPartitions("shard", "doc_id")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return assign_shards(load(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
