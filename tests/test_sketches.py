"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest

from ratingflow.plans import quality as q
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r.business_id: (r.n_rows, r.reviewers) for r in q.approx_distinct_reviewers(spark, d).collect()}
    exact = duck(d).sql("""SELECT business_id, count(*), count(DISTINCT user_id) FROM reviews
                           WHERE business_id IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for b, n, u in exact:
        gn, gu = got[b]
        assert gn == n
        assert abs(gu - u) <= 0.05 * u
        assert (u == 0) or gu > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    got = {r.business_id: r for r in q.approx_star_quantiles(spark, d).collect()}
    rows = duck(d).sql("""SELECT business_id, list(stars ORDER BY stars) FROM (SELECT DISTINCT * FROM reviews)
                          WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY 1""").fetchall()
    assert len(got) == len(rows)
    for b, values in rows:
        n = len(values)
        r = got[b]
        assert r.n_reviews == n
        for qv, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in values
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            target = qv * n
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1) or \
                any(abs(k - math.ceil(target)) == 0 for k in ranks)
