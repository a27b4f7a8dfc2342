"""Incremental refreshes equal full recomputation on the merged review log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingflow.functions.exprs import md5_bucket
from ratingflow.operators import cf, feed as FD, ratings as R
from ratingflow.plans import feed, refresh
from ratingflow.plans.store import TableStore
from ratingflow.plans.workspace import run_dir
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _full_recommendations(reviews):
    train = R.train_rows(R.build_ratings(reviews))
    return cf.recommend_top_n(train, cf.similar_businesses(cf.item_similarity(train)))


def _assert_same_recommendations(got, full):
    a, b = ({(r.user_id, r["rank"]): (r.business_id, r.score) for r in df.collect()} for df in (got, full))
    assert a.keys() == b.keys()
    for key, (business, score) in b.items():
        assert a[key][0] == business and a[key][1] == pytest.approx(score, abs=1e-9), key


def test_refresh_ratings_equals_full_rebuild(spark):
    d = data_dir("sf0.01")
    full = R.build_ratings(feed.merged_reviews_from_table(spark, d))
    assert _rows(refresh.refresh_ratings(spark, d), R.RATING_COLUMNS) == _rows(full, R.RATING_COLUMNS)


def test_refresh_similarity_equals_full_rebuild(spark):
    d = data_dir("sf0.01")
    train = R.train_rows(R.build_ratings(feed.merged_reviews_from_table(spark, d)))
    cols = ["business_id", "neighbor_id", "n_common", "similarity"]
    assert _rows(refresh.refresh_item_similarity(spark, d), cols) == _rows(cf.item_similarity(train), cols)


def test_refresh_recommendations_equals_full_run(spark):
    d = data_dir("sf0.01")
    _assert_same_recommendations(refresh.refresh_recommendations(spark, d),
                                 _full_recommendations(feed.merged_reviews_from_table(spark, d)))


def test_one_rating_of_a_new_user_updates_everyone_it_reaches_and_no_one_else(spark):
    """Two refreshes in a row, the second moving the new review to another business."""
    reviews = spark.read.parquet(f"{data_dir('sf0.01')}/reviews.parquet")
    store = TableStore(spark, run_dir(spark, "one_rating"))
    built = refresh.build_tables(store, reviews)
    busy = [r.business_id for r in reviews.groupBy("business_id").count().where("business_id IS NOT NULL")
            .orderBy(F.desc("count")).limit(2).collect()]
    in_train = (spark.range(100).select(F.format_string("a-new-user-%d", "id").alias("user_id"), F.explode(F.lit(busy)).alias("b"))
                .groupBy("user_id").agg(F.min(md5_bucket("user_id", "b")).alias("least")).where(F.col("least") >= R.TEST_BUCKET_LIMIT))
    user = in_train.first().user_id
    columns = reviews.select(*FD.REVIEW_COLUMNS)
    versions = None
    for arrival, business in enumerate(busy):
        # A made-up review that exists for this test only.
        made_up = (columns.limit(1).withColumn("review_id", F.lit("a-new-review")).withColumn("user_id", F.lit(user))
                   .withColumn("business_id", F.lit(business)).withColumn("stars", F.lit(1.0))
                   .withColumn("arrived_at", F.timestamp_seconds(F.lit(arrival))).withColumn("line_id", F.lit(arrival)))
        versions = made_up if versions is None else versions.unionByName(made_up)
        new = refresh.refresh_tables(store, reviews, versions)
        full = _full_recommendations(FD.merge_reviews(reviews, FD.latest_versions(versions)))
        _assert_same_recommendations(new.read("recommendations"), full)
        users = built.read("recommendations").select("user_id").distinct()
        assert 1 < new.read("touched_users").count() < users.count()


def test_a_refresh_continues_from_the_stored_tables(spark, tmp_path):
    d, state = data_dir("sf0.001"), str(tmp_path / "state")
    first = _rows(refresh.refresh_ratings(spark, d, state), R.RATING_COLUMNS)
    assert _rows(refresh.refresh_ratings(spark, d, state), R.RATING_COLUMNS) == first
    assert TableStore(spark, state).current_version("up_to_ratings").startswith("000000000003")
