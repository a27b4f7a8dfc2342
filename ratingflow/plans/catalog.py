"""Catalog jobs: profile cards, id search and paging, catalog positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import catalog as C
from ratingflow.sources.tables import Tables

PLACEHOLDER = C.DEFAULT_PLACEHOLDER

USER_PROFILES_SQL = f"""
SELECT user_id,
       CASE WHEN image IS NULL OR image = '' THEN '{PLACEHOLDER}' ELSE image END AS image,
       CASE WHEN name IS NULL OR name = '' THEN 'N/A' ELSE name END AS name,
       CASE WHEN member_since IS NULL OR member_since = '' THEN 'N/A' ELSE member_since END AS member_since,
       CASE WHEN review_count IS NULL OR review_count = 0 THEN 'N/A'
            ELSE CAST(review_count AS VARCHAR) END AS review_count,
       CASE WHEN average_stars IS NULL OR average_stars = 0 THEN 'N/A'
            ELSE regexp_replace(CAST(average_stars AS VARCHAR), '\\.0$', '') END AS average_stars,
       coalesce(CAST(useful AS VARCHAR), '0') AS useful
FROM users"""

BUSINESS_PROFILES_SQL = f"""
SELECT business_id,
       CASE WHEN image IS NULL OR image = '' THEN '{PLACEHOLDER}' ELSE image END AS image,
       CASE WHEN name IS NULL OR name = '' THEN 'N/A' ELSE name END AS name,
       concat_ws(',', CASE WHEN address IS NULL OR address = '' THEN 'N/A' ELSE address END,
                      CASE WHEN city IS NULL OR city = '' THEN 'N/A' ELSE city END,
                      CASE WHEN state IS NULL OR state = '' THEN 'N/A' ELSE state END) AS location,
       coalesce(categories, '') AS categories,
       CASE WHEN review_count IS NULL OR review_count = 0 THEN 'N/A'
            ELSE CAST(review_count AS VARCHAR) END AS review_count,
       CASE WHEN stars IS NULL OR stars = 0 THEN 'N/A'
            ELSE regexp_replace(CAST(stars AS VARCHAR), '\\.0$', '') END AS stars,
       CASE WHEN hours IS NULL OR struct_extract(hours, 'Saturday') IS NULL
                 OR struct_extract(hours, 'Saturday') = '' THEN 'N/A'
            ELSE struct_extract(hours, 'Saturday') END AS saturday_hours
FROM businesses"""

SEARCH_USERS_SQL = "SELECT user_id FROM users WHERE starts_with(user_id, 'a')"
SEARCH_BUSINESSES_SQL = "SELECT business_id FROM businesses WHERE starts_with(business_id, 'a')"

POSITIONS_CTE = """
upos AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS position FROM users),
bpos AS (SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS BIGINT) AS position
         FROM businesses)"""

CATALOG_POSITIONS_SQL = f"""WITH {POSITIONS_CTE}
SELECT 'user' AS kind, position, user_id AS id FROM upos
UNION ALL
SELECT 'business', position, business_id FROM bpos"""

RESOLVE_PAIRS_SQL = f"""WITH {POSITIONS_CTE}
SELECT r.request_id, u.user_id, b.business_id
FROM score_requests r JOIN upos u ON u.position = r.user_index
JOIN bpos b ON b.position = r.business_index"""


def _browse_sql(table: str, col: str) -> str:
    return f"""
WITH m AS (SELECT {col}, row_number() OVER (ORDER BY {col}) - 1 AS pos
           FROM {table} WHERE starts_with({col}, 'a'))
SELECT {col}, CAST(pos + 1 AS INT) AS slot, (SELECT count(*) FROM m) > 10 AS has_more
FROM m WHERE pos < 10"""


BROWSE_USER_IDS_SQL = _browse_sql("users", "user_id")
BROWSE_BUSINESS_IDS_SQL = _browse_sql("businesses", "business_id")

PAGINATE_CATALOG_SQL = """
WITH m AS (SELECT user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS pos FROM users),
t AS (SELECT count(*) AS n FROM m)
SELECT id, CAST(pos // 10 + 1 AS BIGINT) AS page, CAST(pos % 10 + 1 AS INT) AS slot,
       (pos // 10 + 1) * 10 < n AS has_more
FROM m CROSS JOIN t"""


def user_profiles(spark: SparkSession, data_dir: str, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Profile card text of every user."""
    return C.user_profiles(Tables(spark, data_dir).users, placeholder)


def business_profiles(spark: SparkSession, data_dir: str, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Profile card text of every business."""
    return C.business_profiles(Tables(spark, data_dir).businesses, placeholder)


def search_users(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    return C.search_users(Tables(spark, data_dir).users, prefix)


def search_businesses(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    return C.search_businesses(Tables(spark, data_dir).businesses, prefix)


def browse_user_ids(spark: SparkSession, data_dir: str, prefix: str = "a", page: int = 1) -> DataFrame:
    """One page of ten user ids starting with ``prefix``."""
    return C.browse_page(C.search_users(Tables(spark, data_dir).users, prefix), "user_id", page, 10)


def browse_business_ids(spark: SparkSession, data_dir: str, prefix: str = "a", page: int = 1) -> DataFrame:
    """One page of ten business ids starting with ``prefix``."""
    return C.browse_page(C.search_businesses(Tables(spark, data_dir).businesses, prefix),
                         "business_id", page, 10)


def paginate_catalog(spark: SparkSession, data_dir: str, kind: str = "user", prefix: str = "",
                     size: int = 10) -> DataFrame:
    """Every matching id with its page, slot and more-pages flag."""
    t = Tables(spark, data_dir)
    if kind == "user":
        ids = C.search_users(t.users, prefix)
        return C.paginate(ids, "user_id", size)
    ids = C.search_businesses(t.businesses, prefix)
    return C.paginate(ids, "business_id", size)


def catalog_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.catalog_positions(t.users, t.businesses)


def catalog_position_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return C.positions(t.users, "user_id"), C.positions(t.businesses, "business_id")


def resolve_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests given as catalog positions, turned into ids."""
    up, bp = catalog_position_tables(spark, data_dir)
    req = Tables(spark, data_dir).score_requests
    return C.resolve_pairs(req, up, bp).select("request_id", "user_id", "business_id")
