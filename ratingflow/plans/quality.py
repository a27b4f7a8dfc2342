"""Data-quality and catalog-analysis jobs over the review dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import cohorts as K, quality as Q, ratings as R, sketches
from ratingflow.plans.recommender import RATINGS_CTE
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.tables import Tables, table_path

DISTINCT_CTE = "d AS (SELECT DISTINCT * FROM reviews)"

DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

VALIDATE_REVIEWS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM reviews)
SELECT 'repeated_row' AS issue, CAST((SELECT count(*) FROM reviews) - (SELECT count(*) FROM d) AS BIGINT) AS n_rows
UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM d
UNION ALL SELECT 'null_business_id', count(*) FILTER (WHERE business_id IS NULL) FROM d
UNION ALL SELECT 'null_stars', count(*) FILTER (WHERE stars IS NULL) FROM d
UNION ALL SELECT 'stars_out_of_range', count(*) FILTER (WHERE stars IS NOT NULL AND NOT stars BETWEEN 1 AND 5) FROM d
UNION ALL SELECT 'stars_not_whole', count(*) FILTER (WHERE stars BETWEEN 1 AND 5 AND stars <> floor(stars)) FROM d
UNION ALL SELECT 'null_review_date', count(*) FILTER (WHERE review_date IS NULL) FROM d
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE text IS NULL
          OR regexp_full_match(text, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) FROM d
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM users)) FROM d
UNION ALL SELECT 'unknown_business', count(*) FILTER (WHERE business_id IS NOT NULL
          AND business_id NOT IN (SELECT business_id FROM businesses)) FROM d
UNION ALL SELECT 'late_load', count(*) FILTER (WHERE loaded_at > CAST(review_date AS TIMESTAMP) + INTERVAL 30 DAY) FROM d
UNION ALL SELECT 'repeated_pair', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM d WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  GROUP BY user_id, business_id) p"""

ORPHAN_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT review_id, user_id, business_id FROM reviews),
f AS (
  SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS mu,
         business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses) AS mb
  FROM d)
SELECT review_id, user_id, business_id,
       CASE WHEN mu AND mb THEN 'both' WHEN mu THEN 'user' ELSE 'business' END AS missing
FROM f WHERE mu OR mb"""


def _reconcile_sql(table: str, key: str, stars: str) -> str:
    return f"""
WITH o AS (
  SELECT {key}, count(*) AS observed_reviews, avg(stars) AS observed_stars
  FROM (SELECT DISTINCT * FROM reviews) d
  WHERE {key} IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY {key})
SELECT c.{key}, c.review_count AS catalog_review_count,
       coalesce(o.observed_reviews, 0) AS observed_reviews,
       c.review_count - coalesce(o.observed_reviews, 0) AS count_gap,
       c.{stars} AS catalog_{stars}, o.observed_stars, c.{stars} - o.observed_stars AS stars_gap
FROM {table} c LEFT JOIN o ON o.{key} = c.{key}"""


RECONCILE_BUSINESS_STATS_SQL = _reconcile_sql("businesses", "business_id", "stars")
RECONCILE_USER_STATS_SQL = _reconcile_sql("users", "user_id", "average_stars")

MEMBER_DATE_CTE = r"""
md AS (
  SELECT user_id, member_since, t,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d1,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS d2,
    CASE WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE) END AS d3
  FROM (SELECT *, regexp_replace(member_since, '^\s+|\s+$', '', 'g') AS t FROM users) u
)"""

NORMALIZE_MEMBER_SINCE_SQL = f"""WITH {MEMBER_DATE_CTE}
SELECT user_id, member_since, coalesce(d1, d2, d3) AS member_date,
       CASE WHEN member_since IS NULL OR t = '' THEN 'missing' WHEN d1 IS NOT NULL THEN 'datetime'
            WHEN d2 IS NOT NULL THEN 'date' WHEN d3 IS NOT NULL THEN 'day_first' ELSE 'invalid' END AS format
FROM md"""

CATEGORIES_CTE = r"""
cats AS (
  SELECT DISTINCT business_id, lower(regexp_replace(e, '^\s+|\s+$', '', 'g')) AS category
  FROM businesses, unnest(string_split(categories, ',')) AS x(e)
  WHERE categories IS NOT NULL AND regexp_replace(e, '^\s+|\s+$', '', 'g') <> ''
)"""

BUSINESS_CATEGORIES_SQL = f"WITH {CATEGORIES_CTE}\nSELECT business_id, category FROM cats"

PREPARE_RESTAURANT_DATA_SQL = f"""WITH {CATEGORIES_CTE}
SELECT DISTINCT * FROM reviews WHERE business_id IN (SELECT business_id FROM cats WHERE category = 'restaurants')"""

CATEGORY_RATING_SUMMARY_SQL = f"""WITH {RATINGS_CTE},{CATEGORIES_CTE}
SELECT c.category, count(DISTINCT c.business_id) AS n_businesses, count(r.stars) AS n_ratings,
       avg(r.stars) AS mean_stars
FROM cats c LEFT JOIN ratings r ON r.business_id = c.business_id
GROUP BY c.category"""

BUSINESS_OPENING_HOURS_SQL = r"""
WITH e AS (
  SELECT business_id, d.day, d.entry FROM (
    SELECT business_id, unnest([
      {'day': 'Monday', 'entry': hours.Monday}, {'day': 'Tuesday', 'entry': hours.Tuesday},
      {'day': 'Wednesday', 'entry': hours.Wednesday}, {'day': 'Thursday', 'entry': hours.Thursday},
      {'day': 'Friday', 'entry': hours.Friday}, {'day': 'Saturday', 'entry': hours.Saturday},
      {'day': 'Sunday', 'entry': hours.Sunday}]) AS d
    FROM businesses WHERE hours IS NOT NULL) x
  WHERE regexp_full_match(d.entry, '\d{1,2}:\d{1,2}-\d{1,2}:\d{1,2}')
),
p AS (
  SELECT business_id, day,
         CAST(regexp_extract(entry, '^(\d+):(\d+)-(\d+):(\d+)$', 1) AS INT) AS h1,
         CAST(regexp_extract(entry, '^(\d+):(\d+)-(\d+):(\d+)$', 2) AS INT) AS m1,
         CAST(regexp_extract(entry, '^(\d+):(\d+)-(\d+):(\d+)$', 3) AS INT) AS h2,
         CAST(regexp_extract(entry, '^(\d+):(\d+)-(\d+):(\d+)$', 4) AS INT) AS m2
  FROM e
)
SELECT business_id, day, h1 * 60 + m1 AS open_minute,
       CASE WHEN h1 = 0 AND m1 = 0 AND h2 = 0 AND m2 = 0 THEN 1440 ELSE h2 * 60 + m2 END AS close_minute,
       CASE WHEN h1 = 0 AND m1 = 0 AND h2 = 0 AND m2 = 0 THEN false ELSE h2 * 60 + m2 <= h1 * 60 + m1 END AS overnight
FROM p WHERE h1 <= 23 AND h2 <= 23 AND m1 <= 59 AND m2 <= 59"""

REVIEW_VOLUME_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews,
       count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS mean_stars
FROM (SELECT DISTINCT * FROM reviews) d WHERE review_date IS NOT NULL GROUP BY 1"""


def _cohort_sql(key: str, cohort: str) -> str:
    return f"""
SELECT r.* FROM reviews r
WHERE r.{key} IN (SELECT member_id FROM cohorts WHERE cohort = '{cohort}' AND member_id IS NOT NULL)"""


REVIEWS_FOR_USERS_SQL = _cohort_sql("user_id", "user_panel_a")
REVIEWS_FOR_BUSINESSES_SQL = _cohort_sql("business_id", "business_panel_a")


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_reviews(Tables(spark, data_dir).reviews)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.validate_reviews(t.reviews, t.users, t.businesses)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.orphan_reviews(t.reviews, t.users, t.businesses)


def reconcile_business_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.reconcile_business_stats(t.businesses, t.reviews)


def reconcile_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.reconcile_user_stats(t.users, t.reviews)


def normalize_member_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.normalize_member_since(Tables(spark, data_dir).users)


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.business_categories(Tables(spark, data_dir).businesses)


def prepare_restaurant_data(spark: SparkSession, data_dir: str, category: str = "restaurants",
                            out: str | None = None) -> DataFrame:
    """Cut the dump down to the businesses of one category, their reviews and the people who wrote them.

    The three tables are written as ``reviews``, ``businesses`` and ``users``
    parquet tables under ``out``, which other jobs take as their data folder.
    Rows stay unchanged; repeated review rows are kept once.
    """
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "restaurant_data")
    businesses = materialize(Q.businesses_in_category(t.businesses, category), table_path(out, "businesses"))
    kept = t.reviews.join(businesses.select("business_id"), "business_id", "left_semi").select(*t.reviews.columns)
    reviews = materialize(Q.dedupe_reviews(kept), table_path(out, "reviews"))
    materialize(t.users.join(reviews.select("user_id").distinct(), "user_id", "left_semi").select(*t.users.columns),
                table_path(out, "users"))
    return reviews


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.category_rating_summary(t.businesses, R.build_ratings(t.reviews))


def business_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.business_opening_hours(Tables(spark, data_dir).businesses)


def review_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.review_volume_monthly(Tables(spark, data_dir).reviews)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_reviewers(Tables(spark, data_dir).reviews)


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_star_quantiles(Tables(spark, data_dir).reviews)


def reviews_for_users(spark: SparkSession, data_dir: str, cohort: str = "user_panel_a") -> DataFrame:
    t = Tables(spark, data_dir)
    return K.reviews_for_users(t.reviews, K.cohort_members(t.cohorts, cohort))


def reviews_for_businesses(spark: SparkSession, data_dir: str, cohort: str = "business_panel_a") -> DataFrame:
    t = Tables(spark, data_dir)
    return K.reviews_for_businesses(t.reviews, K.cohort_members(t.cohorts, cohort))
