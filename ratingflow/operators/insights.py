"""Review analytics beyond the recommender: rating trends and taste profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.exprs import valid_stars
from ratingflow.operators.quality import business_categories, dedupe_reviews


def business_rating_trend(reviews: DataFrame) -> DataFrame:
    """Monthly review count and mean stars of each business, with the change
    from its previous month that had reviews.

    Reviews are aggregated per (business, month) first, so the window that
    looks back one month runs over one row per month of a business, however
    many reviews the business has.
    """
    monthly = (dedupe_reviews(reviews)
               .where(F.col("business_id").isNotNull() & F.col("review_date").isNotNull() & valid_stars("stars"))
               .groupBy("business_id", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")))
    prev = F.lag("mean_stars").over(Window.partitionBy("business_id").orderBy("month"))
    return (monthly.withColumn("prev_mean_stars", prev)
            .withColumn("change", F.col("mean_stars") - F.col("prev_mean_stars")))


def user_category_preferences(train: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each user's training ratings per business category, and the category's
    lift over the user's own mean (positive: rated above their usual).

    Ratings are joined to the (business, category) rows -- one row per
    category a business carries -- and summed per (user, category).
    """
    user_mean = train.groupBy("user_id").agg(F.avg("stars").alias("_user_mean"))
    per = (train.select("user_id", "business_id", "stars")
           .join(business_categories(businesses), "business_id")
           .groupBy("user_id", "category")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars")))
    return (per.join(user_mean, "user_id")
            .select("user_id", "category", "n_ratings", "mean_stars",
                    (F.col("mean_stars") - F.col("_user_mean")).alias("lift")))


def neighbor_report(similarity: DataFrame, neighbors: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Each business's k best neighbors with both names and the number of shared raters.

    ``similarity`` holds each unordered pair once (business_id < neighbor_id);
    the shared-rater count is joined back for both directions of a neighbor
    edge.  Names come from the catalog; unknown businesses get a null name.
    """
    n_common = similarity.select(F.least("business_id", "neighbor_id").alias("_a"),
                                 F.greatest("business_id", "neighbor_id").alias("_b"), "n_common")
    names = businesses.select("business_id", "name")
    top = neighbors.where(F.col("rank") <= k)
    return (top.join(n_common, (F.least(top.business_id, top.neighbor_id) == F.col("_a"))
                     & (F.greatest(top.business_id, top.neighbor_id) == F.col("_b")))
            .join(names.withColumnRenamed("name", "business_name"), "business_id", "left")
            .join(names.select(F.col("business_id").alias("neighbor_id"), F.col("name").alias("neighbor_name")),
                  "neighbor_id", "left")
            .select("business_id", "business_name", "rank", "neighbor_id", "neighbor_name", "similarity",
                    "n_common"))


#: Stands for "the review has a term" among the counted terms; no term is empty.
ANY_TERM = ""


def review_term_counts(reviews: DataFrame) -> DataFrame:
    """(business_id, term, n_reviews): the business's reviews that hold the term, each counted once.

    A term is a run of letters and combining marks in lower case.  The row of
    ``ANY_TERM`` counts the reviews that hold any term.  Texts are reduced to
    their distinct terms before repeated rows are removed.
    """
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    rows = (reviews.where(F.col("business_id").isNotNull() & F.col("text").isNotNull())
            .select("review_id", "business_id", terms.alias("terms")).where(F.size("terms") > 0))
    return (dedupe_reviews(rows)
            .select("business_id", F.explode(F.array_append("terms", F.lit(ANY_TERM))).alias("term"))
            .groupBy("business_id", "term").agg(F.count(F.lit(1)).alias("n_reviews")))


def typical_terms(counts: DataFrame, min_reviews: int = 3, k: int = 10) -> DataFrame:
    """Each business's k terms that its reviews hold most above their share of all reviews.

    The score is the number of standard deviations between the reviews that
    hold the term and those expected from its share p of all reviews.
    """
    is_term = F.col("term") != ANY_TERM
    totals = counts.where(~is_term).select("business_id", F.col("n_reviews").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    shares = (counts.where(is_term).groupBy("term").agg((F.sum("n_reviews") / F.lit(float(total))).alias("p"))
              .where(F.col("p") < 1))
    n, p = F.col("n"), F.col("p")
    score = F.round((F.col("n_reviews") - n * p) / F.sqrt(n * p * (1 - p)), 6)
    w = Window.partitionBy("business_id").orderBy(F.col("score").desc(), F.col("term").asc())
    return (counts.where(is_term & (F.col("n_reviews") >= min_reviews)).join(totals, "business_id").join(shares, "term")
            .withColumn("score", score).where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("business_id", "term", "n_reviews", "score", "rank"))
