"""Item-CF jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from ratingflow.plans import recommender as rec
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("build_ratings", rec.build_ratings, rec.BUILD_RATINGS_SQL),
    ("item_similarity", rec.item_similarity, rec.ITEM_SIMILARITY_SQL),
    ("similar_businesses", rec.similar_businesses, rec.SIMILAR_BUSINESSES_SQL),
    ("baseline_predictions", rec.baseline_predictions, rec.BASELINE_PREDICTIONS_SQL),
    ("predict_item_cf", rec.predict_item_cf, rec.PREDICT_ITEM_CF_SQL),
    ("evaluate_rmse", rec.evaluate_rmse, rec.EVALUATE_RMSE_SQL),
    ("rmse_by_user_activity", rec.rmse_by_user_activity, rec.RMSE_BY_USER_ACTIVITY_SQL),
    ("recommend_top_n", rec.recommend_top_n, rec.RECOMMEND_TOP_N_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    from tests.conftest import data_dir
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
