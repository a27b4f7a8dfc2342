"""Feature tables against SQL, and the laws the fitted models must obey."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ratingflow.operators import boosted as B
from ratingflow.plans import models as M
from ratingflow.plans import recommender as rec
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    ("user_features", M.user_features, M.USER_FEATURES_SQL),
    ("business_features", M.business_features, M.BUSINESS_FEATURES_SQL),
    ("pair_features", M.pair_features, M.PAIR_FEATURES_SQL),
    ("score_requests_item_cf", M.score_requests_item_cf, M.SCORE_REQUESTS_ITEM_CF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    df = job(spark, d)
    cols = [c for c in df.columns if c != "payload"]
    assert_same_rows(df, duck(d), sql, columns=cols)


def test_payload_reads_back_to_score(spark, sf01):
    for r in M.score_requests_item_cf(spark, sf01).collect():
        assert json.loads(r.payload)["score"] == r.score


@pytest.fixture(scope="module")
def art(spark):
    return M.artifacts(spark, data_dir("sf0.01"))


def test_importances(spark, art):
    imp = {r.feature: r.importance for r in M.train_boosted(spark, data_dir("sf0.01")).collect()}
    assert set(imp) == set(M.FT.FEATURE_COLUMNS)
    assert all(v >= 0 for v in imp.values())
    assert math.isclose(sum(imp.values()), 1.0, rel_tol=1e-9)


def test_reloaded_model_predicts_the_same(spark, art):
    feats = art.features.where(F.col("split") == "test")
    a = {(r.user_id, r.business_id): r.score for r in B.predict_boosted(art.model, feats).collect()}
    b = {(r.user_id, r.business_id): r.score for r in B.predict_boosted(B.load(art.model_path), feats).collect()}
    assert a == b


def test_scores_and_blend_laws(spark, art):
    d = data_dir("sf0.01")
    rows = M.predict_hybrid(spark, d).collect()
    assert rows
    for r in rows:
        assert 1 <= r.score <= 5 and 1 <= r.boosted <= 5
        lo, hi = min(r.boosted, r.cf), max(r.boosted, r.cf)
        assert lo - 1e-9 <= r.score <= hi + 1e-9
        if r.n_neighbors == 0:
            assert r.score == r.boosted
    alpha = M.fit_hybrid_alpha(spark, d).first()
    assert 0 <= alpha.alpha <= 1 and alpha.n_validation > 0


def test_compare_models(spark, art):
    d = data_dir("sf0.01")
    got = {r.model: r for r in M.compare_models(spark, d).collect()}
    assert set(got) == set(M.MODELS)
    fixed = {r.model: r for r in rec.evaluate_rmse(spark, d).collect()}
    for m in ("global_mean", "baseline", "item_cf"):
        assert got[m].n == fixed[m].n and got[m].n_scored == fixed[m].n_scored
        assert math.isclose(got[m].rmse, fixed[m].rmse, rel_tol=1e-9)
    assert got["item_cf"].reduction == 0 and got["item_cf"].relative_reduction == 0
    assert got["boosted"].rmse < got["global_mean"].rmse


def test_hybrid_recommendations_are_unseen_and_ranked(spark, art):
    d = data_dir("sf0.01")
    recs = M.recommend_top_n_hybrid(spark, d)
    seen = art.train.select("user_id", "business_id")
    assert recs.join(seen, ["user_id", "business_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m")).collect()
    assert all(r.n == r.m and r.n <= 10 for r in per_user)


def test_score_selected_pairs(spark, art):
    d = data_dir("sf0.01")
    rows = M.score_selected_pairs(spark, d).collect()
    from ratingflow.plans import catalog
    resolved = {r.request_id for r in catalog.resolve_pairs(spark, d).collect()}
    assert {r.request_id for r in rows} == resolved
    for r in rows:
        assert 1 <= r.score <= 5
        assert r.pct == math.floor(r.score * 100 / 5 + 0.5)


def test_test_labels_never_reach_features(spark):
    from ratingflow.operators import features as FT, ratings as R
    d = data_dir("sf0.01")
    users = spark.read.parquet(f"{d}/users.parquet")
    businesses = spark.read.parquet(f"{d}/businesses.parquet")
    ratings = R.build_ratings(spark.read.parquet(f"{d}/reviews.parquet")).cache()
    flipped = ratings.withColumn("stars", F.when(F.col("split") == "test", 6.0 - F.col("stars"))
                                 .otherwise(F.col("stars")))
    cols = ["user_id", "business_id", "split", *FT.FEATURE_COLUMNS]

    def feats(r):
        train = R.train_rows(r)
        mu = train.agg(F.avg("stars")).first()[0]
        rows = r.select("user_id", "business_id", "stars", "bucket", "split")
        return sorted(tuple(x) for x in FT.pair_features(rows, train, users, businesses, mu).select(*cols).collect())

    assert feats(ratings) == feats(flipped)


def test_own_label_is_left_out(spark):
    from ratingflow.operators import features as FT
    # Made-up ratings of one user: the training row in a fold must not count itself.
    rows = [("u", f"b{i}", float(1 + i % 5), f"{i:02x}", "train") for i in range(0x33, 0x33 + 10)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double, bucket string, split string")
    empty = spark.createDataFrame([], "user_id string, member_since string, review_count bigint, "
                                      "average_stars double, useful bigint")
    ebiz = spark.createDataFrame([], "business_id string, review_count bigint, stars double, categories string, "
                                     "hours struct<Saturday:string>")
    got = {r.business_id: r for r in FT.pair_features(df, df, empty, ebiz, 3.0).collect()}
    for b, stars, bucket, *_ in [(r[1], r[2], r[3]) for r in rows]:
        fold = int(bucket, 16) % 5
        others = [s for (_u, _b, s, bk, _sp) in rows if int(bk, 16) % 5 != fold]
        assert got[b].u_n == len(others)
        assert abs(got[b].u_mean - sum(others) / len(others)) < 1e-9
