"""File-writing jobs return the rows their SQL statements describe."""

from __future__ import annotations

import pytest

from ratingflow.plans import publish as pub, scores as sc
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    ("write_json_arrays", pub.write_json_arrays_job, pub.WRITE_JSON_ARRAYS_SQL),
    ("publish_user_cards", pub.publish_user_cards, pub.PUBLISH_USER_CARDS_SQL),
    ("publish_business_cards", pub.publish_business_cards, pub.PUBLISH_BUSINESS_CARDS_SQL),
    ("export_review_cohorts", pub.export_review_cohorts, pub.EXPORT_REVIEW_COHORTS_SQL),
    ("export_rating_splits", pub.export_rating_splits, pub.EXPORT_RATING_SPLITS_SQL),
    ("render_score_pages", pub.render_score_pages, sc.RENDER_SCORE_PAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
