"""Plan checks: no cartesian products, no Python UDFs, pushdown and pruning reach the scan."""

from __future__ import annotations

import re

import pytest

from ratingflow.plans import catalog, insights, models, quality, recommender, scores, tuning
from tests.conftest import data_dir

JOBS = [recommender.build_ratings, recommender.item_similarity, recommender.similar_businesses,
        recommender.baseline_predictions, recommender.predict_item_cf, recommender.evaluate_rmse,
        recommender.rmse_by_user_activity, catalog.user_profiles, catalog.business_profiles,
        catalog.catalog_positions, catalog.resolve_pairs, catalog.browse_user_ids, catalog.paginate_catalog,
        scores.parse_scores, scores.score_bands, scores.score_report, scores.score_band_daily,
        quality.validate_reviews, quality.orphan_reviews, quality.reconcile_business_stats,
        quality.reconcile_user_stats, quality.normalize_member_since, quality.business_categories,
        quality.category_rating_summary, quality.business_opening_hours, quality.review_volume_monthly,
        quality.reviews_for_users, quality.approx_distinct_reviewers, quality.approx_star_quantiles,
        models.user_features, models.business_features, models.pair_features,
        models.score_requests_item_cf, tuning.tune_item_cf, insights.business_rating_trend,
        insights.user_category_preferences, insights.neighbor_report]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_python_udf(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_prefix_search_is_pushed_to_the_scan(spark):
    plan = _plan(catalog.search_users(spark, data_dir("sf0.01"), "a_"))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(user_id,a_\)", plan)


def test_ratings_scan_reads_only_needed_columns(spark):
    plan = _plan(recommender.build_ratings(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "text" not in schema and "loaded_at" not in schema and "useful" not in schema


def test_history_cap_is_limited_before_the_shuffle(spark):
    plan = _plan(recommender.item_similarity(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
