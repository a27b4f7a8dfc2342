"""Analytics jobs over the review log: rating trends and category tastes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import cf, insights as I, ratings as R
from ratingflow.plans.quality import CATEGORIES_CTE
from ratingflow.plans.recommender import RATINGS_CTE, similarity_cte
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.tables import Tables

BUSINESS_RATING_TREND_SQL = """
WITH m AS (
  SELECT business_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews,
         avg(stars) AS mean_stars
  FROM (SELECT DISTINCT * FROM reviews) d
  WHERE business_id IS NOT NULL AND review_date IS NOT NULL AND stars BETWEEN 1 AND 5
  GROUP BY 1, 2
)
SELECT *, mean_stars - prev_mean_stars AS change FROM (
  SELECT *, lag(mean_stars) OVER (PARTITION BY business_id ORDER BY month) AS prev_mean_stars FROM m) x"""

USER_CATEGORY_PREFERENCES_SQL = f"""WITH {RATINGS_CTE},{CATEGORIES_CTE},
um AS (SELECT user_id, avg(stars) AS user_mean FROM train GROUP BY user_id),
p AS (SELECT t.user_id, c.category, count(*) AS n_ratings, avg(t.stars) AS mean_stars
      FROM train t JOIN cats c ON c.business_id = t.business_id GROUP BY 1, 2)
SELECT p.user_id, p.category, p.n_ratings, p.mean_stars, p.mean_stars - um.user_mean AS lift
FROM p JOIN um USING (user_id)"""


NEIGHBOR_REPORT_SQL = f"""WITH {RATINGS_CTE},{similarity_cte()}
SELECT nb.business_id, b.name AS business_name, nb.rank, nb.neighbor_id, n.name AS neighbor_name,
       nb.similarity, s.n_common
FROM nb JOIN sim s ON s.business_id = least(nb.business_id, nb.neighbor_id)
                  AND s.neighbor_id = greatest(nb.business_id, nb.neighbor_id)
LEFT JOIN businesses b ON b.business_id = nb.business_id
LEFT JOIN businesses n ON n.business_id = nb.neighbor_id
WHERE nb.rank <= 10"""


BUSINESS_REVIEW_TERMS_SQL = r"""
WITH r AS (
  SELECT * FROM (
    SELECT business_id, list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{M}]+'),
                                                     lambda e: lower(e))) AS terms
    FROM (SELECT DISTINCT * FROM reviews) d WHERE business_id IS NOT NULL AND text IS NOT NULL) x
  WHERE len(terms) > 0),
b AS (SELECT business_id, count(*) AS n FROM r GROUP BY 1),
bt AS (SELECT business_id, term, count(*) AS n_reviews
       FROM (SELECT business_id, unnest(terms) AS term FROM r) u GROUP BY 1, 2),
p AS (SELECT term, sum(n_reviews) / (SELECT count(*) FROM r) AS p FROM bt GROUP BY 1),
s AS (SELECT business_id, term, n_reviews, round((n_reviews - n * p) / sqrt(n * p * (1 - p)), 6) AS score
      FROM bt JOIN b USING (business_id) JOIN p USING (term) WHERE n_reviews >= 3 AND p < 1)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term) AS INT) AS rank
  FROM s WHERE score > 0) x WHERE rank <= 10"""


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month review count and mean stars per business, with the change."""
    return I.business_rating_trend(Tables(spark, data_dir).reviews)


def user_category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and category: training ratings, mean stars and lift over the user's mean."""
    t = Tables(spark, data_dir)
    return I.user_category_preferences(R.train_rows(R.build_ratings(t.reviews)), t.businesses)


def business_review_terms(spark: SparkSession, data_dir: str, min_reviews: int = 3, k: int = 10) -> DataFrame:
    """The k words most typical of each business's reviews compared with all reviews."""
    counts = materialize(I.review_term_counts(Tables(spark, data_dir).reviews),
                         f"{run_dir(spark, 'business_review_terms')}/counts")
    return I.typical_terms(counts, min_reviews, k)


def neighbor_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each business's k best neighbors by item similarity, with names and shared raters."""
    t = Tables(spark, data_dir)
    sim = cf.item_similarity(R.train_rows(R.build_ratings(t.reviews)))
    return I.neighbor_report(sim, cf.similar_businesses(sim), t.businesses, k)
