"""Review-feed jobs: quarantine, ingest from JSON-lines files, array conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import feed as FD
from ratingflow.plans.store import TableStore
from ratingflow.plans.workspace import materialize
from ratingflow.sources.json_files import (REVIEW_LINE_FIELDS, REVIEW_LINE_SCHEMA, read_json_arrays,
                                           read_review_lines, write_json_arrays)
from ratingflow.sources.tables import Tables


def quarantine_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that cannot become a review, with its first failing reason."""
    return FD.quarantine(FD.parse_feed(Tables(spark, data_dir).review_feed))


def merged_reviews_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump with the feed's valid lines upserted, from the landed feed table."""
    t = Tables(spark, data_dir)
    latest = FD.latest_versions(FD.feed_versions(FD.parse_feed(t.review_feed)))
    return FD.merge_reviews(t.reviews, latest)


def parsed_feed_files(spark: SparkSession, feed_root: str, arrivals: DataFrame,
                      file_column: str | None = None) -> DataFrame:
    """Feed files read with the declared review schema, joined to their arrival record.

    ``arrivals`` holds (feed_file, line_no, line_id, arrived_at) for every
    landed line; file names are as ``read_review_lines`` gives them.
    """
    lines = read_review_lines(spark, feed_root, file_column)
    # A line with no arrival record is kept (its arrival is unknown and ranks
    # below any recorded one) rather than lost.
    return FD.with_reason(lines.join(arrivals, ["feed_file", "line_no"], "left"))


def ingest_feed_files(spark: SparkSession, dump: DataFrame, feed_root: str, arrivals: DataFrame,
                      store: TableStore, file_column: str | None = None) -> DataFrame:
    """Land feed files: quarantine bad lines, upsert valid reviews, publish both tables.

    Both tables are published as new versions in ``store``; a stopped run
    leaves the previous versions current, and a rerun on the same input
    publishes an identical table.
    """
    parsed = parsed_feed_files(spark, feed_root, arrivals, file_column)
    store.publish("feed_quarantine", FD.quarantine(parsed))
    merged = FD.merge_reviews(dump, FD.latest_versions(FD.feed_versions(parsed)))
    return store.publish("reviews_merged", merged)


def convert_jsonl_to_arrays(spark: SparkSession, src_root: str, dst: str, shards: int | None = None,
                            file_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rewrite JSON-lines review files as JSON array files.

    Lines that are one JSON object are written as whole review records; the
    others are listed as rejected (feed_file, line_no) in the folder
    ``<dst>-rejected``.  The number of files follows their bytes
    unless ``shards`` is given.  Returns the records read back from the written
    files and the rejected lines.
    """
    staged = read_review_lines(spark, src_root, file_column)
    write_json_arrays(staged.where(~F.col("corrupt")).select(*REVIEW_LINE_FIELDS), dst, shards)
    rows, _bad = read_json_arrays(spark, dst, REVIEW_LINE_SCHEMA)
    rejected = materialize(staged.where(F.col("corrupt")).select("feed_file", "line_no"), f"{dst.rstrip('/')}-rejected")
    return rows, rejected
