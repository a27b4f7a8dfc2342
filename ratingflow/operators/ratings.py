"""From the review log to one rating per (user, business)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import md5_bucket, valid_stars

# Test ratings are the pairs whose md5 bucket sorts below this value
# (0x33 / 0x100, about one fifth).
TEST_BUCKET_LIMIT = "33"
# Validation slice of the training ratings used to fit blend weights and to
# tune item CF: buckets in ['33', '4c').
VALIDATION_BUCKET_LIMIT = "4c"

RATING_COLUMNS = ["user_id", "business_id", "stars", "review_date", "review_id", "bucket", "split"]


def build_ratings(reviews: DataFrame) -> DataFrame:
    """One rating per (user_id, business_id) with a stable train/test split.

    Rows with a null key or stars outside [1, 5] are dropped.  Per pair the
    latest review wins: review_date descending with nulls last, then review_id
    descending.  Exact repeated rows need no separate pass: copies carry the
    same (review_date, review_id) and so yield the same winner.

    The winner is taken with ``max(struct(...))`` in a grouped aggregate, which
    Spark evaluates partially before the shuffle (map-side combine), and the
    shuffle is keyed by the pair, which is never hot even when one business
    holds a large share of all reviews.  The split comes from an md5 of the
    pair, so it never depends on row order, arrival or partitioning.
    """
    latest = (reviews
              .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                     & valid_stars("stars"))
              .groupBy("user_id", "business_id")
              .agg(F.max(F.struct("review_date", "review_id", "stars")).alias("w")))
    return assign_split(latest.select(
        "user_id", "business_id",
        F.col("w.stars").alias("stars"),
        F.col("w.review_date").alias("review_date"),
        F.col("w.review_id").alias("review_id")))


def assign_split(ratings: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``split`` to rows keyed by (user_id, business_id)."""
    bucket = md5_bucket("user_id", "business_id")
    return (ratings.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < TEST_BUCKET_LIMIT, "test").otherwise("train"))
            .select(*RATING_COLUMNS))


def train_rows(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("split") == "train")


def test_rows(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("split") == "test")


def outside_validation() -> F.Column:
    """Whether a training row is outside the validation slice (bucket >= '4c')."""
    return F.col("bucket") >= VALIDATION_BUCKET_LIMIT


def fit_rows(ratings: DataFrame) -> DataFrame:
    """Training rows outside the validation slice."""
    return train_rows(ratings).where(outside_validation())


def validation_rows(ratings: DataFrame) -> DataFrame:
    """Training rows with '33' <= bucket < '4c'."""
    return ratings.where((F.col("split") == "train") & (F.col("bucket") >= TEST_BUCKET_LIMIT)
                         & (F.col("bucket") < VALIDATION_BUCKET_LIMIT))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) requests with both ids present."""
    return (pairs.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", "business_id").distinct())
