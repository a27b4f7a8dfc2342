"""Approximate per-business statistics from mergeable sketches.

Both aggregates keep a fixed-size sketch per group that Spark merges
map-side, so a business holding a large share of the reviews costs one
sketch per partition rather than all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import valid_stars
from ratingflow.operators.quality import dedupe_reviews

# A sketch has up to 2**14 registers (0.8% standard error), but stays as small as a small group.
DISTINCT_LG_SIZE = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_reviewers(reviews: DataFrame, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    return (reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_size))).alias("reviewers")))


def approx_star_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    d = dedupe_reviews(reviews).where(F.col("business_id").isNotNull() & valid_stars("stars"))
    q = F.percentile_approx("stars", [0.5, 0.9], accuracy)
    return (d.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("q"))
            .select("business_id", "n_reviews", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
