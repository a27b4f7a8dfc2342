"""Trend and taste-profile jobs against their SQL statements."""

from __future__ import annotations

import pytest

from ratingflow.plans import insights
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    ("business_rating_trend", insights.business_rating_trend, insights.BUSINESS_RATING_TREND_SQL),
    ("user_category_preferences", insights.user_category_preferences, insights.USER_CATEGORY_PREFERENCES_SQL),
    ("neighbor_report", insights.neighbor_report, insights.NEIGHBOR_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
