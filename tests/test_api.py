"""The operator catalogue composes into the same results as the jobs."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from ratingflow import api
from ratingflow.plans import recommender
from tests.conftest import data_dir


def test_cf_chain_matches_job(spark):
    d = data_dir("sf0.01")
    reviews = spark.read.parquet(f"{d}/reviews.parquet")
    ratings = api.build_ratings(reviews)
    nb = api.similar_businesses(api.item_similarity(ratings))
    pairs = spark.read.parquet(f"{d}/pairs.parquet")
    got = sorted(tuple(r) for r in api.predict_item_cf(pairs, ratings, nb).collect())
    want = sorted(tuple(r) for r in recommender.predict_item_cf(spark, d).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3] == w[3] and math.isclose(g[2], w[2], abs_tol=1e-9)


def test_list_cohorts_and_compare(spark):
    d = data_dir("odd")
    reviews = spark.read.parquet(f"{d}/reviews.parquet")
    some = [r.user_id for r in reviews.where(F.col("user_id").isNotNull()).select("user_id").limit(3).collect()]
    sub = api.reviews_for_users(reviews, some + [some[0], None])
    assert sub.count() == reviews.where(F.col("user_id").isin(some)).count()
    ratings = api.build_ratings(reviews)
    truth = ratings.where(F.col("split") == "test")
    pred = truth.select("user_id", "business_id", F.lit(3.0).alias("score"))
    out = {r.model: r for r in api.compare_models({"three": pred, "truth": truth.withColumnRenamed("stars", "score")},
                                                  truth, "three").collect()}
    assert out["three"].reduction == 0 and out["truth"].rmse == 0


def test_read_reviews_with_a_schema(spark):
    root = tempfile.mkdtemp(prefix="jsonl-")
    with open(os.path.join(root, "a.jsonl"), "w") as h:
        h.write('{"review_id": "r1", "stars": 4}\n{"review_id": "r2", "stars"\n')  # made-up, second line cut
    rows = {r.review_id: r.corrupt for r in api.read_reviews(spark, root, "review_id STRING, stars DOUBLE").collect()}
    assert rows == {"r1": False, None: True}
