"""Feed-line validation against a plain-Python statement of the rules."""

from __future__ import annotations

import pytest

from ratingflow.operators import feed as FD
from ratingflow.plans import feed
from tests import feed_reference as ref
from tests.conftest import data_dir, duck

FIELDS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", "corrupt"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_quarantine_matches_python_rules(spark, folder):
    d = data_dir(folder)
    got = {r.line_id: r.reason for r in feed.quarantine_review_feed(spark, d).collect()}
    rows = duck(d).sql("SELECT line_id, line FROM review_feed").fetchall()
    want = {lid: ref.reason(ref.parse(line)) for lid, line in rows}
    want = {k: v for k, v in want.items() if v is not None}
    assert got == want


def test_parsed_fields_of_made_up_lines(spark):
    # Made-up feed lines covering each rule.
    lines = [
        '{"review_id": "a", "user_id": "u", "business_id": "b", "stars": 4.0, "useful": 1, "text": "x}{\\"y", "date": "2025-01-02"}',
        '{"review_id": "a", "user_id": "u", "business_id": "b", "stars": "3.5", "useful": 2.0, "funny": 2.5}',
        '{"review_id": "a", "user_id": "u", "business_id": "b", "stars": true}',
        '{"review_id": "a", "user_id": "u", "business_id": "b", "stars": "NaN"}',
        '{"review_id": 7, "user_id": "u", "business_id": "b", "stars": 3}',
        '{"review_id": "a", "user_id": "u", "business_id": "b", "stars": 3},',
        '{"review_id": "a"}{"review_id": "b"}',
        '{"review_id": "a"}, {"review_id": "b"}',
        '[{"review_id": "a"}]',
        '   {"review_id": "a", "user_id": "u", "business_id": "b", "stars": 6, "extra": {"k": [1, 2]}}\t',
        '',
        'x',
        '{"review_id": "a", "user_id": "u", "business_id": "b", "stars": 2',
        '{"text": "tab\\there é 😀 \\n newline", "stars": 1e0, "review_id": "r", "user_id": "u", "business_id": "b"}',
    ]
    df = spark.createDataFrame([(i, f"f{i}", 1, None, s) for i, s in enumerate(lines)],
                               "line_id long, feed_file string, line_no long, arrived_at timestamp, line string")
    got = {r.line_id: r for r in FD.parse_feed(df).collect()}
    for i, s in enumerate(lines):
        p = ref.parse(s)
        row = got[i]
        for f in FIELDS:
            assert getattr(row, f) == p[f], (s, f, getattr(row, f), p[f])
        assert row.reason == ref.reason(p), s
