"""Model jobs compute each table once, and only what they need of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratingflow.functions.exprs import bucket_fold
from ratingflow.operators import cf, features as FT, ratings as R, refresh as RF
from ratingflow.plans import models as M
from tests.conftest import data_dir


def _train(spark):
    return R.train_rows(R.build_ratings(spark.read.parquet(data_dir("sf0.001") + "/reviews.parquet")))


def test_neighbor_lists_compute_the_similarity_once(spark):
    plan = cf.similar_businesses(cf.item_similarity(_train(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1


def test_pairs_to_score_take_only_whole_train_statistics(spark):
    train = _train(spark)
    every = FT.out_of_fold_stats(train, "user_id", "u_").where(f"target = {FT.ALL_TRAIN}")
    wanted = FT.out_of_fold_stats(train, "user_id", "u_", (FT.ALL_TRAIN,))
    assert sorted(map(tuple, wanted.collect())) == sorted(map(tuple, every.collect()))


def test_left_out_folds_share_one_join_and_keep_their_own_history_limits(spark):
    train = _train(spark).withColumn("fold", bucket_fold("bucket")).cache()
    sums = cf.left_out_pair_sums(train, 5, max_items_per_user=3)
    got = sorted(map(tuple, sums.select("cv", "business_id", "neighbor_id", *RF.SUM_COLUMNS).collect()))
    want = []
    for f in range(5):
        alone = cf.pair_sums(cf.capped_history(train.where(F.col("fold") != f), 3))
        want += map(tuple, alone.select(F.lit(f), "business_id", "neighbor_id", *RF.SUM_COLUMNS).collect())
    assert got == sorted(want)


def test_pairs_do_not_meet_every_neighbor_of_a_popular_business(spark):
    """One rating per user and 150 neighbors: a pair passes on one row, not 150."""
    train = spark.range(100).select(F.format_string("u%d", "id").alias("user_id"), F.lit("n7").alias("business_id"),
                                    F.lit(4.0).alias("stars"))
    neighbors = spark.range(1, 151).select(F.lit("popular").alias("business_id"), F.format_string("n%d", "id").alias("neighbor_id"),
                                           F.lit(0.5).alias("similarity"), F.col("id").cast("int").alias("rank"))
    contributions = cf.neighbor_contributions(train.select("user_id", F.lit("popular").alias("business_id")), train, neighbors)
    assert {(r.neighbor_id, r["rank"]) for r in contributions.collect()} == {("n7", 7)} and contributions.count() == 100
    assert "_listed" in contributions._jdf.queryExecution().optimizedPlan().toString()


def test_unchanged_ratings_add_nothing_to_refreshed_sums(spark):
    columns = "user_id string, business_id string, stars double, bucket string"
    old = spark.createDataFrame([("u", b, 3.0, "40") for b in "abcd"], columns)
    new = spark.createDataFrame([("u", b, 5.0 if b == "a" else 3.0, "40") for b in "abcd"], columns)
    users = old.select("user_id").distinct()
    assert {(r.business_id, r.neighbor_id) for r in RF.pair_sum_changes(old, new, users).collect()} == {("a", b) for b in "bcd"}
    refreshed = RF.refresh_pair_sums(cf.pair_sums(cf.capped_history(old)), old, new, users)
    full = cf.pair_sums(cf.capped_history(new))
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.select(refreshed.columns).collect()))


def test_rating_rows_meet_one_row_per_user_and_business(spark):
    """The statistics of every fold come with that row, so nothing is repeated per fold."""
    d = data_dir("sf0.001")
    ratings = R.build_ratings(spark.read.parquet(f"{d}/reviews.parquet"))
    users, businesses = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("users", "businesses"))
    plan = FT.pair_features(ratings, R.train_rows(ratings), users, businesses, 3.0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "_part" in plan  # only the rows of hot businesses are spread


def test_models_on_part_of_the_ratings_share_one_join_and_keep_their_own_history_limits(spark):
    train = _train(spark).cache()
    sums = cf.pair_sums_by_model(train, [F.lit(True), R.outside_validation()], max_items_per_user=3)
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1
    got = sorted(map(tuple, sums.select("model", "business_id", "neighbor_id", *RF.SUM_COLUMNS).collect()))
    want = []
    for m, rows in enumerate([train, R.fit_rows(train)]):
        alone = cf.pair_sums(cf.capped_history(rows, 3))
        want += map(tuple, alone.select(F.lit(m), "business_id", "neighbor_id", *RF.SUM_COLUMNS).collect())
    assert got == sorted(want)


def test_scoring_reads_stored_requests(spark):
    """Scoring reads the requested pairs several times; their positions are looked up once."""
    assert "Join" not in M._resolved_requests(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
