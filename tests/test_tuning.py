"""The keyed grid and cross-validation jobs equal one model fit per setting or fold."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratingflow.functions.exprs import bucket_fold
from ratingflow.operators import cf, ratings as R
from ratingflow.plans import tuning
from tests.conftest import data_dir


def _rmse(pred):
    r = pred.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col("n_neighbors") > 0, 1).otherwise(0)).alias("nn"),
                 F.sqrt(F.avg(F.pow(F.col("score") - F.col("stars"), 2))).alias("rmse")).first()
    return r.n, r.nn, r.rmse


def test_grid_equals_separate_fits(spark):
    ratings = R.build_ratings(spark.read.parquet(data_dir("sf0.01") + "/reviews.parquet")).cache()
    fit, val = R.fit_rows(ratings), R.validation_rows(ratings)
    got = {(r.k, r.min_common): r for r in tuning.tune_item_cf_table(fit, val).collect()}
    assert len(got) == 12 and sum(r.best for r in got.values()) == 1
    means = cf.train_means(fit)
    for mc in tuning.MIN_COMMON_GRID:
        nb = cf.similar_businesses(cf.item_similarity(fit, mc))
        for k in tuning.K_GRID:
            pred = cf.predict_item_cf(val.select("user_id", "business_id", "stars"), fit, nb, means, k,
                                      keep=("stars",))
            n, nn, rmse = _rmse(pred)
            r = got[(k, mc)]
            assert (r.n, r.n_with_neighbors) == (n, nn)
            assert math.isclose(r.rmse, rmse, rel_tol=1e-9)
    best = min(got.values(), key=lambda r: (r.rmse, r.k, r.min_common))
    assert best.best


def test_cross_validation_equals_separate_fits(spark):
    ratings = R.build_ratings(spark.read.parquet(data_dir("sf0.01") + "/reviews.parquet")).cache()
    train = R.train_rows(ratings).withColumn("fold", bucket_fold("bucket"))
    got = {r.fold: r for r in tuning.cross_validate_table(R.train_rows(ratings)).collect()}
    assert set(got) == {None, 0, 1, 2, 3, 4}
    total_n, total_se = 0, 0.0
    for f in range(5):
        fit = train.where(F.col("fold") != f)
        held = train.where(F.col("fold") == f).select("user_id", "business_id", "stars")
        nb = cf.similar_businesses(cf.item_similarity(fit))
        n, nn, rmse = _rmse(cf.predict_item_cf(held, fit, nb, cf.train_means(fit), keep=("stars",)))
        assert (got[f].n, got[f].n_with_neighbors) == (n, nn)
        assert math.isclose(got[f].rmse, rmse, rel_tol=1e-9)
        total_n += n
        total_se += rmse * rmse * n
    assert got[None].n == total_n
    assert math.isclose(got[None].rmse, math.sqrt(total_se / total_n), rel_tol=1e-9)
