"""The review feed: validating lines and merging new and edited reviews.

A feed line is *valid* when it is one JSON object with string ids and stars
(a number, or a decimal number in a string) within [1, 5].  The latest
arriving valid version of a review replaces the dump's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import valid_stars
from ratingflow.operators.quality import dedupe_reviews
from ratingflow.sources.json_files import parse_review_line

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
                  "review_date"]
MERGED_COLUMNS = REVIEW_COLUMNS + ["source"]
# 'YYYY-MM-DD', optionally followed by ' HH:MM:SS'.
FEED_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def failure_reason() -> F.Column:
    """First reason a parsed feed line cannot become a review, or null when valid."""
    ids_ok = (F.col("review_id").isNotNull() & F.col("user_id").isNotNull()
              & F.col("business_id").isNotNull())
    return (F.when(F.col("corrupt"), F.lit("not_json"))
            .when(~ids_ok, F.lit("missing_key"))
            .when(~valid_stars("stars"), F.lit("bad_stars")))


def parse_feed(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the declared review fields, ``corrupt`` and ``reason`` to raw feed lines."""
    return parse_review_line(feed, line_col).withColumn("reason", failure_reason())


def with_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", failure_reason())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "feed_file", "line_no", "reason")


def feed_review_date(date_col: str = "date") -> F.Column:
    d = F.col(date_col)
    return F.when(d.rlike(FEED_DATE_PATTERN), F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd"))


def feed_versions(parsed: DataFrame) -> DataFrame:
    """Valid feed lines as review rows with their arrival order."""
    return (parsed.where(F.col("reason").isNull())
            .select(*REVIEW_COLUMNS[:-1], feed_review_date("date").alias("review_date"),
                    "arrived_at", "line_id"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest-arriving version of each review_id (arrived_at, then line_id).

    ``max(struct)`` is a grouped aggregate combined map-side, so many copies
    of one line cost one row per partition before the shuffle.
    """
    order = F.struct("arrived_at", "line_id", *[F.col(c) for c in REVIEW_COLUMNS[1:]])
    return (versions.groupBy("review_id").agg(F.max(order).alias("v"))
            .select("review_id", *[F.col(f"v.{c}").alias(c) for c in REVIEW_COLUMNS[1:]]))


def merge_reviews(dump: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: feed versions replace dump rows by review_id; other dump rows stay."""
    base = dedupe_reviews(dump).select(*REVIEW_COLUMNS)
    kept = base.join(latest.select("review_id"), "review_id", "left_anti").withColumn("source", F.lit("dump"))
    return latest.select(*REVIEW_COLUMNS).withColumn("source", F.lit("feed")).unionByName(kept)
