"""A five-business rating matrix small enough to check item CF by hand."""

from __future__ import annotations

import math

from ratingflow.operators import cf, ratings as R

# Made-up ratings: rows are users, columns businesses A-E (None = not rated).
MATRIX = {
    "u1": [5, 4, 1, 3, 5],
    "u2": [3, 2, 3, 3, 3],
    "u3": [4, 3, 2, 3, 3],
    "u4": [None, 2, 5, None, 4],
}
BUSINESSES = "ABCDE"


def _train(spark):
    rows = [(u, b, float(v), "ff") for u, vals in MATRIX.items() for b, v in zip(BUSINESSES, vals) if v is not None]
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double, bucket string")


def test_similarities(spark):
    sim = {(r.business_id, r.neighbor_id): r.similarity
           for r in cf.item_similarity(_train(spark), min_common=3).collect()}
    want = {("A", "B"): 1.0, ("A", "C"): -1.0, ("A", "E"): 0.866025404, ("B", "C"): -0.866400225,
            ("B", "E"): 0.636363636, ("C", "E"): -0.254824267}
    assert set(sim) == set(want)  # D is constant and has no edges
    for k, v in want.items():
        assert math.isclose(sim[k], v, abs_tol=1e-6)


def test_predictions_and_fallbacks(spark):
    train = _train(spark)
    nb = cf.similar_businesses(cf.item_similarity(train, min_common=3))
    pairs = spark.createDataFrame([("u4", "A"), ("u4", "D"), ("nobody", "A"), ("u4", "Z"), ("nobody", "Z")],
                                  "user_id string, business_id string")
    got = {(r.user_id, r.business_id): r for r in cf.predict_item_cf(pairs, train, nb).collect()}
    assert math.isclose(got[("u4", "A")].score, 4 + (1 * (2 - 2.75) + 0.866025 * (4 - 3.75)) / 1.866025, abs_tol=1e-5)
    assert got[("u4", "A")].n_neighbors == 2
    assert math.isclose(got[("u4", "D")].score, 11 / 3 + 3 - 58 / 18, abs_tol=1e-6)
    assert math.isclose(got[("nobody", "A")].score, 4.0, abs_tol=1e-9)
    assert math.isclose(got[("u4", "Z")].score, 11 / 3, abs_tol=1e-6)
    assert math.isclose(got[("nobody", "Z")].score, 58 / 18, abs_tol=1e-6)


def test_latest_review_wins(spark):
    # Made-up reviews of one pair; the later date wins, then the larger id.
    rows = [("r1", "u", "b", 2.0, "2020-01-01"), ("r2", "u", "b", 5.0, "2021-01-01"),
            ("r3", "u", "c", 3.0, None), ("r4", "u", "c", 4.0, None), ("r5", "u", "c", 7.0, "2022-01-01"),
            ("r6", None, "c", 4.0, "2022-01-01")]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, d string") \
        .selectExpr("*", "CAST(d AS DATE) AS review_date")
    got = {(r.user_id, r.business_id): (r.review_id, r.stars) for r in R.build_ratings(df).collect()}
    assert got == {("u", "b"): ("r2", 5.0), ("u", "c"): ("r4", 4.0)}
