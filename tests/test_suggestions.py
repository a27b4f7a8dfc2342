"""Suggestion lists, their accuracy, review terms, restaurant data and feature groups."""

from __future__ import annotations

import json
import pathlib

import pytest
from pyspark.sql import functions as F

from ratingflow.operators import suggestions as G
from ratingflow.plans import insights, models, quality, suggestions
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_lists(spark, folder, tmp_path):
    d = data_dir(folder)
    table = suggestions.publish_recommendations(spark, d, out=str(tmp_path / "lists"))
    assert_same_rows(table, duck(d), suggestions.PUBLISH_RECOMMENDATIONS_SQL)
    lines = [json.loads(line) for f in pathlib.Path(tmp_path / "lists/json").glob("*.json") for line in f.open()]
    assert len(lines) == table.select("user_id").distinct().count()
    assert all([b["slot"] for b in r["businesses"]] == list(range(1, len(r["businesses"]) + 1)) for r in lines)


def test_popular_picks_skip_taken_businesses(spark):
    # Made-up: five businesses in order of popularity; u rated the first and third, v all but the last, w none.
    popular = spark.createDataFrame([(i, f"b{i}") for i in range(5)], "position long, business_id string")
    taken = spark.createDataFrame([("u", "b0"), ("u", "b2"), *[("v", f"b{i}") for i in range(4)]],
                                  "user_id string, business_id string")
    wanted = spark.createDataFrame([("u", 2), ("v", 3), ("w", 3), ("x", 0)], "user_id string, n_open int")
    got = {(r.user_id, r.pick, r.business_id) for r in G.popular_picks(wanted, taken, popular, 3).collect()}
    assert got == {("u", 0, "b1"), ("u", 1, "b3"), ("v", 0, "b4"), ("w", 0, "b0"), ("w", 1, "b1"), ("w", 2, "b2")}


def test_list_accuracy(spark, sf01):
    rows = suggestions.evaluate_recommendations(spark, sf01).cache()
    assert_same_rows(rows.where("model <> 'hybrid'"), duck(sf01), suggestions.FIXED_LIST_ACCURACY_SQL)
    by_model = {r.model: r for r in rows.collect()}
    assert by_model["hybrid"].n_listed == by_model["item_cf"].n_listed
    assert by_model["hybrid"].n_users == by_model["item_cf"].n_users


def test_list_accuracy_without_users(spark):
    lists = spark.createDataFrame([("m", "u", "b", 1)], "model string, user_id string, business_id string, rank int")
    row = G.list_accuracy(lists, lists.select("user_id", "business_id").limit(0), ["m"]).first()
    assert tuple(row) == ("m", 0, 0, 0, None, None, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_terms(spark, folder):
    d = data_dir(folder)
    assert_same_rows(insights.business_review_terms(spark, d), duck(d), insights.BUSINESS_REVIEW_TERMS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_restaurant_data(spark, folder, tmp_path):
    d, out = data_dir(folder), str(tmp_path / "restaurants")
    reviews = quality.prepare_restaurant_data(spark, d, out=out)
    assert_same_rows(reviews, duck(d), quality.PREPARE_RESTAURANT_DATA_SQL)
    users = spark.read.parquet(f"{out}/users.parquet")
    assert users.join(reviews, "user_id", "left_anti").count() == 0
    # The three tables are a data folder of their own, and preparing it again changes nothing.
    again = quality.prepare_restaurant_data(spark, out, out=str(tmp_path / "again"))
    assert again.exceptAll(reviews).count() == 0 and again.count() == reviews.count()


def test_feature_groups(spark, sf01):
    rows = {r.left_out: r for r in models.measure_feature_groups(spark, sf01).collect()}
    assert set(rows) == {"none", "user_ratings", "business_ratings", "user_profile", "business_profile"}
    assert rows["none"].n_features == 20 and rows["none"].rmse_increase == 0
    assert rows["user_ratings"].n_features == 14 and rows["user_profile"].n_features == 16
    boosted = models.compare_models(spark, sf01).where(F.col("model") == "boosted").first()
    assert rows["none"].n == boosted.n and abs(rows["none"].rmse - boosted.rmse) < 1e-9
