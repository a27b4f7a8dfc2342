"""Subsets of the review log by user or business cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_members(cohorts: DataFrame, name: str) -> DataFrame:
    """Distinct non-null member ids of one named cohort."""
    return (cohorts.where((F.col("cohort") == name) & F.col("member_id").isNotNull())
            .select(F.col("member_id").alias("id")).distinct())


def reviews_with_key_in(reviews: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Whole reviews whose ``key`` equals one of ``ids`` exactly; repeats kept.

    A left semi join never multiplies rows.  Spark broadcasts the id set when
    its measured size is small and otherwise shuffles; adaptive execution
    splits the partition of a hot business if it is skewed.
    """
    return reviews.join(ids.withColumnRenamed("id", key), key, "left_semi").select(*reviews.columns)


def reviews_for_users(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    return reviews_with_key_in(reviews, ids, "user_id")


def reviews_for_businesses(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    return reviews_with_key_in(reviews, ids, "business_id")


def cohort_flags(reviews: DataFrame, user_ids: DataFrame, business_ids: DataFrame) -> DataFrame:
    """Reviews in either cohort, tagged with the outputs they belong to.

    One pass over the reviews: two left joins against the (distinct) member
    sets give two flags, and each kept review lists its outputs in ``outputs``.
    """
    u = user_ids.select(F.col("id").alias("user_id"), F.lit(True).alias("_in_u"))
    b = business_ids.select(F.col("id").alias("business_id"), F.lit(True).alias("_in_b"))
    flagged = reviews.join(u, "user_id", "left").join(b, "business_id", "left")
    outputs = F.filter(F.array(F.when(F.col("_in_u"), F.lit("user_reviews")),
                               F.when(F.col("_in_b"), F.lit("business_reviews"))),
                       lambda x: x.isNotNull())
    return (flagged.where(F.col("_in_u") | F.col("_in_b"))
            .select(*reviews.columns, outputs.alias("outputs")))
