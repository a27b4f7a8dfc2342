"""Catalog, score and data-quality jobs against their SQL statements."""

from __future__ import annotations

import pytest

from ratingflow.plans import catalog as cat, quality as q, scores as sc
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    ("user_profiles", cat.user_profiles, cat.USER_PROFILES_SQL),
    ("business_profiles", cat.business_profiles, cat.BUSINESS_PROFILES_SQL),
    ("search_users", cat.search_users, cat.SEARCH_USERS_SQL),
    ("search_businesses", cat.search_businesses, cat.SEARCH_BUSINESSES_SQL),
    ("catalog_positions", cat.catalog_positions, cat.CATALOG_POSITIONS_SQL),
    ("resolve_pairs", cat.resolve_pairs, cat.RESOLVE_PAIRS_SQL),
    ("browse_user_ids", cat.browse_user_ids, cat.BROWSE_USER_IDS_SQL),
    ("browse_business_ids", cat.browse_business_ids, cat.BROWSE_BUSINESS_IDS_SQL),
    ("paginate_catalog", cat.paginate_catalog, cat.PAGINATE_CATALOG_SQL),
    ("parse_scores", sc.parse_scores, sc.PARSE_SCORES_SQL),
    ("score_bands", sc.score_bands, sc.SCORE_BANDS_SQL),
    ("score_report", sc.score_report, sc.SCORE_REPORT_SQL),
    ("score_band_daily", sc.score_band_daily, sc.SCORE_BAND_DAILY_SQL),
    ("dedupe_reviews", q.dedupe_reviews, q.DEDUPE_REVIEWS_SQL),
    ("validate_reviews", q.validate_reviews, q.VALIDATE_REVIEWS_SQL),
    ("orphan_reviews", q.orphan_reviews, q.ORPHAN_REVIEWS_SQL),
    ("reconcile_business_stats", q.reconcile_business_stats, q.RECONCILE_BUSINESS_STATS_SQL),
    ("reconcile_user_stats", q.reconcile_user_stats, q.RECONCILE_USER_STATS_SQL),
    ("normalize_member_since", q.normalize_member_since, q.NORMALIZE_MEMBER_SINCE_SQL),
    ("business_categories", q.business_categories, q.BUSINESS_CATEGORIES_SQL),
    ("category_rating_summary", q.category_rating_summary, q.CATEGORY_RATING_SUMMARY_SQL),
    ("business_opening_hours", q.business_opening_hours, q.BUSINESS_OPENING_HOURS_SQL),
    ("review_volume_monthly", q.review_volume_monthly, q.REVIEW_VOLUME_MONTHLY_SQL),
    ("reviews_for_users", q.reviews_for_users, q.REVIEWS_FOR_USERS_SQL),
    ("reviews_for_businesses", q.reviews_for_businesses, q.REVIEWS_FOR_BUSINESSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_paginate_businesses_with_prefix(spark, sf01):
    sql = """
    WITH m AS (SELECT business_id AS id, row_number() OVER (ORDER BY business_id) - 1 AS pos
               FROM businesses WHERE starts_with(business_id, 'A')),
    t AS (SELECT count(*) AS n FROM m)
    SELECT id, CAST(pos // 3 + 1 AS BIGINT) AS page, CAST(pos % 3 + 1 AS INT) AS slot,
           (pos // 3 + 1) * 3 < n AS has_more FROM m CROSS JOIN t"""
    assert_same_rows(cat.paginate_catalog(spark, sf01, kind="business", prefix="A", size=3), duck(sf01), sql)


def test_browse_second_page(spark, sf01):
    sql = """
    WITH m AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS pos FROM users
               WHERE starts_with(user_id, 'a'))
    SELECT user_id, CAST(pos - 10 + 1 AS INT) AS slot, (SELECT count(*) FROM m) > 20 AS has_more
    FROM m WHERE pos >= 10 AND pos < 20"""
    assert_same_rows(cat.browse_user_ids(spark, sf01, page=2), duck(sf01), sql)


@pytest.mark.parametrize("cohort", ["user_panel_b", "user_panel_c", "no_such_cohort"])
def test_other_user_cohorts(spark, sf01, cohort):
    assert_same_rows(q.reviews_for_users(spark, sf01, cohort), duck(sf01),
                     q.REVIEWS_FOR_USERS_SQL.replace("user_panel_a", cohort))
