"""JSON sources and sinks: JSON-lines review files and JSON array files.

* ``write_json_arrays`` writes each output partition as one valid JSON array
  file, streaming rows through; nothing is collected into one value.
* ``read_json_arrays`` reads array files with a declared schema and reports
  files that are not one valid array instead of dropping or splitting them.
* ``read_review_lines`` reads JSON-lines files as text, numbers the lines of
  each file in parallel and parses every line with a declared review schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.functions.exprs import UNICODE_TRIM
from ratingflow.plans.workspace import materialize, run_dir, shared_root
from ratingflow.functions.json_fields import (number_or_numeric_text, one_object, string_field,
                                              whole_number_field)

# Timestamps keep their microseconds through a JSON round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT,
                "timestampNTZFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd"}

REVIEW_LINE_SCHEMA = ("review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, "
                      "useful BIGINT, funny BIGINT, cool BIGINT, text STRING, date STRING")
REVIEW_LINE_FIELDS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                      "text", "date"]


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object text per row, nulls written as JSON null."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("j"))


def _frame_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn a partition's JSON records into the lines of one JSON array.

    The first record is prefixed with '[', the others with ',', and a final
    ']' line closes the array.  A partition without records gives no
    file, but for the first, whose file is always written: it gives ``[]``.
    Batches stream through; memory stays bounded.
    """
    started = False
    for pdf in batches:
        if pdf.empty:
            continue
        prefix = pd.Series(",", index=pdf.index)
        if not started:
            prefix.iloc[0] = "["
            started = True
        yield pd.DataFrame({"value": prefix + pdf["j"]})
    if started or TaskContext.get().partitionId() == 0:
        yield pd.DataFrame({"value": ["]" if started else "[]"]})


# Most bytes of a file when the number of files is derived from the data.
FILE_BYTES = 128 << 20


def _running_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``end``, where each record ends in the text of its partition."""
    end = 0
    for batch in batches:
        if batch.num_rows:
            ends = pc.add(pc.cumulative_sum(batch["bytes"]), end)
            end = ends[-1].as_py()
            yield pa.RecordBatch.from_arrays([*batch.columns, ends], names=[*batch.schema.names, "end"])


def _by_bytes(df: DataFrame, file_bytes: int, order_by: str | None) -> DataFrame | None:
    """JSON records of ``df``, in one partition for each file of at most ``file_bytes``; None without rows.

    The records are stored once with their place in the running byte total of
    their partition, so a repeated task puts them into the same files.  Sums
    over the partitions before turn that place into one in the whole text,
    which is cut every half ``file_bytes``; a record belongs where it starts.
    A record of over half ``file_bytes`` is the last to start in its stretch
    and gets a file of its own.
    """
    spark = df.sparkSession
    if order_by:
        df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    # Each record takes its own bytes, a bracket or comma, and a line end.
    records = to_json_records(df).select("j", (F.octet_length("j") + 2).cast("long").alias("bytes"),
                                         F.spark_partition_id().alias("part"))
    placed = materialize(records.mapInArrow(_running_bytes, "j string, bytes long, part int, end long"),
                         run_dir(spark, "json_records"))
    parts = placed.groupBy("part").agg(F.max("end").alias("total"), F.max("bytes").alias("longest"))
    total, longest = parts.agg(F.sum("total"), F.max("longest")).first()
    if total is None:
        return None
    stretch = max(1, (file_bytes - 2) // 2)  # the closing bracket has a line of its own
    # One row per partition: a window over all of them is tiny.
    before = parts.select("part", F.coalesce(F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    file = F.floor((F.col("before") + F.col("end") - F.col("bytes")) / stretch)
    files = (total - 1) // stretch + 1
    if longest > stretch:
        file, files = 2 * file + (F.col("bytes") > stretch).cast("int"), 2 * files
    return (placed.join(F.broadcast(before), "part").withColumn("file", file.cast("int"))
            .repartitionById(files, "file").sortWithinPartitions("part", "end").select("j"))


def write_json_arrays(df: DataFrame, path: str, shards: int | None = 8, order_by: str | None = None,
                      file_bytes: int = FILE_BYTES) -> None:
    """Write ``df`` as at most ``shards`` files, each one JSON array of whole records.

    A JSON array file is written (and later parsed) by a single task, so the
    number of files has to grow with the data: with ``shards=None`` no file
    exceeds ``file_bytes``, unless it holds a single record that does.
    With ``order_by`` the rows are range-partitioned and sorted on that column,
    so reading the files in name order gives the records in that order.
    Zero rows give a single file holding ``[]``.
    """
    spark = df.sparkSession
    if shards is None:
        records = _by_bytes(df, file_bytes, order_by)
    elif df.isEmpty():
        records = None
    elif order_by:
        records = to_json_records(df.repartitionByRange(shards, order_by).sortWithinPartitions(order_by))
    else:
        records = to_json_records(df.repartition(shards))
    if records is None:
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.text(path)
    else:
        records.mapInPandas(_frame_array, "value string").write.text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType | str,
                     file_col: str = "_file") -> tuple[DataFrame, DataFrame]:
    """Rows of JSON array files, and the files that are not one valid array.

    Each file is parsed whole (``multiLine``), one task per file.  A file with
    any unparseable content is reported by name and contributes no rows.
    Returns ``(rows, corrupt_files)``; ``corrupt_files`` has one column ``file``.
    """
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_corrupt = StructType(list(s.fields) + [StructType.fromDDL("_corrupt_record STRING").fields[0]])
    raw = (spark.read.schema(with_corrupt)
           .option("multiLine", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .option("timestampFormat", TIMESTAMP_FORMAT)
           .json(path)
           .withColumn(file_col, F.col("_metadata.file_path")))
    # Counting a data column next to the corrupt-record flag keeps the scan
    # from being one over the corrupt-record column alone, which Spark refuses.
    first = s.fields[0].name
    per_file = raw.groupBy(file_col).agg(F.max(F.col("_corrupt_record").isNotNull()).alias("_bad"),
                                         F.count(first).alias("_n"))
    parse_bad = per_file.where(F.col("_bad") & (F.col("_n") >= 0)).select(F.col(file_col).alias("file"))
    bad = (parse_bad.unionByName(_files_not_starting_with_array(spark, path))
           .unionByName(_files_with_more_than_an_array(spark, path)).distinct())
    rows = (raw.join(bad.withColumnRenamed("file", file_col), file_col, "left_anti")
            .select(*[f.name for f in s.fields]))
    return rows, bad


def _files_not_starting_with_array(spark: SparkSession, path: str) -> DataFrame:
    """Files whose first non-blank character is not '[' (a lone object, for example).

    The files are read as text split at '[': the first record of a file is
    everything before its first '[', which must be blank.  Only the first
    split of each file is kept.
    """
    chunks = (spark.read.option("lineSep", "[").text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_b"),
                      "value")
              .where(F.col("_b") == 0)
              .withColumn("_id", F.monotonically_increasing_id()))
    first = chunks.groupBy("file").agg(F.min_by("value", "_id").alias("_head"))
    return first.where(~F.col("_head").rlike(r"(?U)^\s*$")).select("file")


def _files_with_more_than_an_array(spark: SparkSession, path: str) -> DataFrame:
    """Files with content after their first array, which Spark's JSON source ignores.

    Inside brackets of its own, one array is one element, and two with ``,0``.
    """
    t = F.col("value")
    single = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2)
    return (spark.read.text(path, wholetext=True).where(~F.coalesce(single, F.lit(False)))
            .select(F.col("_metadata.file_path").alias("file")))


def parse_review_line(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed review fields and the corrupt flag of each JSON-lines line.

    A field that is absent, JSON null or of another JSON type is null; a string
    holding a decimal number fills ``stars``; vote counts must be whole
    numbers.  When the line is not one JSON object every field is null.  The
    line is parsed once into a VARIANT column and each field is read from it.

    The result is checkpointed to the shared checkpoint folder.  Otherwise a
    later filter on a parsed field would be pushed below the projections and
    inline the parse once per reference.
    """
    shared_root(df.sparkSession)
    parsed = df.withColumn("_ok", one_object(line_col)).withColumn(
        "_v", F.when(F.col("_ok"), F.try_parse_json(F.regexp_replace(F.col(line_col), UNICODE_TRIM, ""))))
    fields = parsed.select("*", *[F.try_variant_get("_v", f"$.{f}", "variant").alias(f"_f_{f}")
                                  for f in REVIEW_LINE_FIELDS])
    return fields.select(
        *df.columns,
        string_field(F.col("_f_review_id")).alias("review_id"),
        string_field(F.col("_f_user_id")).alias("user_id"),
        string_field(F.col("_f_business_id")).alias("business_id"),
        number_or_numeric_text(F.col("_f_stars")).alias("stars"),
        whole_number_field(F.col("_f_useful")).alias("useful"),
        whole_number_field(F.col("_f_funny")).alias("funny"),
        whole_number_field(F.col("_f_cool")).alias("cool"),
        string_field(F.col("_f_text")).alias("text"),
        string_field(F.col("_f_date")).alias("date"),
        (~F.col("_ok")).alias("corrupt")).checkpoint(eager=True)


def numbered_lines(spark: SparkSession, root: str, file_column: str | None = None) -> DataFrame:
    """Every line of the text files under ``root`` with its file and 1-based line number.

    Files are read split by split.  Within a split the rows keep file order,
    so a row's index in its split is its ``monotonically_increasing_id``
    minus the smallest id of the split; a per-split count table then gives
    each split's offset in its file.  Only that small table is aggregated.

    ``feed_file`` is the file's path relative to ``root``.  When the files
    sit in Hive-style folders ``<file_column>=<name>/`` (one file each), the
    folder value is the file name instead.
    """
    base = root.rstrip("/")
    shared_root(spark)
    reader = spark.read if file_column else spark.read.option("recursiveFileLookup", True)
    raw = reader.text(base)
    name = F.col(file_column) if file_column else None
    text = (raw.select(F.col("value").alias("line"),
                       F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       *([name.cast("string").alias("_name")] if file_column else []))
            .withColumn("_id", F.monotonically_increasing_id())
            .checkpoint(eager=True))
    blocks = text.groupBy("_path", "_block").agg(F.min("_id").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    feed_file = F.col("_name") if file_column else relative_path(F.col("_path"), base)
    return (text.join(blocks, ["_path", "_block"])
            .select(feed_file.alias("feed_file"),
                    (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def relative_path(path_col, base: str):
    """Path of a file relative to the folder ``base`` (any scheme prefix removed)."""
    tail = base.split(":", 1)[-1].strip("/")
    return F.regexp_replace(path_col, r"^.*?" + re.escape(tail) + "/", "")


def read_review_lines(spark: SparkSession, root: str, file_column: str | None = None) -> DataFrame:
    """Review records of the JSON-lines files under ``root``, one row per line.

    Columns: feed_file, line_no, the declared review fields and ``corrupt``.
    See ``numbered_lines`` for ``file_column``.
    """
    return parse_review_line(numbered_lines(spark, root, file_column)).drop("line")
