"""Jobs that write files for other systems: JSON arrays, JSON lines, page records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import catalog as C, cohorts as K, ratings as R, scores as S
from ratingflow.plans.catalog import BUSINESS_PROFILES_SQL as C_BUSINESS_PROFILES
from ratingflow.plans.catalog import USER_PROFILES_SQL as C_USER_PROFILES
from ratingflow.plans.recommender import RATINGS_CTE
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.json_files import JSON_OPTIONS, read_json_arrays, write_json_arrays
from ratingflow.sources.tables import Tables

USER_CARD_COLUMNS = ["position", "user_id", "image", "name", "member_since", "review_count",
                     "average_stars", "useful"]
BUSINESS_CARD_COLUMNS = ["position", "business_id", "image", "name", "location", "categories",
                         "review_count", "stars", "saturday_hours"]


def write_json_arrays_job(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write the users table as at most ``shards`` JSON array files and read it back."""
    users = Tables(spark, data_dir).users
    out = run_dir(spark, "users_json")
    write_json_arrays(users, out, shards)
    rows, _bad = read_json_arrays(spark, out, users.schema)
    return rows


def _cards(profiles: DataFrame, positions: DataFrame, key: str, columns: list[str],
           name: str, shards: int | None, out: str | None) -> DataFrame:
    cards = profiles.join(positions, key).select(*columns)
    base = out or run_dir(cards.sparkSession, name)
    snapshot = materialize(cards, f"{base}/table")
    write_json_arrays(snapshot, f"{base}/json", shards, order_by="position")
    return snapshot


def publish_user_cards(spark: SparkSession, data_dir: str, shards: int | None = None,
                       out: str | None = None) -> DataFrame:
    """Every user card with its catalog position, also written as ordered JSON arrays under ``out/json``."""
    users = Tables(spark, data_dir).users
    return _cards(C.user_profiles(users), C.positions(users, "user_id"), "user_id",
                  USER_CARD_COLUMNS, "user_cards", shards, out)


def publish_business_cards(spark: SparkSession, data_dir: str, shards: int | None = None,
                           out: str | None = None) -> DataFrame:
    """Every business card with its catalog position, also written as ordered JSON arrays under ``out/json``."""
    b = Tables(spark, data_dir).businesses
    return _cards(C.business_profiles(b), C.positions(b, "business_id"), "business_id",
                  BUSINESS_CARD_COLUMNS, "business_cards", shards, out)


def export_review_cohorts(spark: SparkSession, data_dir: str, user_cohort: str = "user_panel_a",
                          business_cohort: str = "business_panel_a", shards: int | None = None) -> DataFrame:
    """Reviews of a user cohort and of a business cohort, from one snapshot, as two JSON outputs.

    The flagged reviews are written once as a snapshot; both outputs are
    filtered from that snapshot, so they see the same reviews.  Without
    ``shards`` the files of each output are sized by their bytes, so a cohort
    holding a hot business is still written by many tasks.
    """
    t = Tables(spark, data_dir)
    reviews = t.reviews
    flagged = K.cohort_flags(reviews, K.cohort_members(t.cohorts, user_cohort),
                             K.cohort_members(t.cohorts, business_cohort))
    base = run_dir(spark, "review_cohorts")
    snap = materialize(flagged, f"{base}/snapshot")
    for output in ("user_reviews", "business_reviews"):
        part = snap.where(F.array_contains("outputs", output)).select(*reviews.columns)
        write_json_arrays(part, f"{base}/{output}", shards)
    return snap.select(F.explode("outputs").alias("output"), *reviews.columns)


def export_rating_splits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write train and test ratings as JSON-lines folders (``split=train``, ``split=test``) and read them back."""
    ratings = R.build_ratings(Tables(spark, data_dir).reviews)
    out = out or run_dir(spark, "rating_splits")
    (ratings.select("user_id", "business_id", "stars", "review_date", "split")
     .write.partitionBy("split").options(**JSON_OPTIONS).json(out))
    return (spark.read.schema("user_id STRING, business_id STRING, stars DOUBLE, review_date DATE, split STRING")
            .option("dateFormat", "yyyy-MM-dd").json(out)
            .select("user_id", "business_id", "stars", "review_date", F.col("split").cast("string")))


def render_score_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score page content for every served score, also written as one JSON record per page under ``out/json``."""
    t = Tables(spark, data_dir)
    pages = S.score_pages(t.score_payloads, t.users, t.businesses)
    base = out or run_dir(spark, "score_pages")
    snap = materialize(pages, f"{base}/table")
    snap.write.options(**JSON_OPTIONS).json(f"{base}/json")
    return snap


# SQL statements of the rows these jobs return (DuckDB dialect).
WRITE_JSON_ARRAYS_SQL = "SELECT * FROM users"

PUBLISH_USER_CARDS_SQL = f"""WITH p AS ({C_USER_PROFILES}),
pos AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS position FROM users)
SELECT pos.position, p.* FROM p JOIN pos USING (user_id)"""

PUBLISH_BUSINESS_CARDS_SQL = f"""WITH p AS ({C_BUSINESS_PROFILES}),
pos AS (SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS BIGINT) AS position
        FROM businesses)
SELECT pos.position, p.* FROM p JOIN pos USING (business_id)"""

EXPORT_REVIEW_COHORTS_SQL = """
SELECT 'user_reviews' AS output, r.* FROM reviews r
WHERE r.user_id IN (SELECT member_id FROM cohorts WHERE cohort = 'user_panel_a' AND member_id IS NOT NULL)
UNION ALL
SELECT 'business_reviews', r.* FROM reviews r
WHERE r.business_id IN (SELECT member_id FROM cohorts
                        WHERE cohort = 'business_panel_a' AND member_id IS NOT NULL)"""

EXPORT_RATING_SPLITS_SQL = f"""WITH {RATINGS_CTE}
SELECT user_id, business_id, stars, review_date, split FROM ratings"""
