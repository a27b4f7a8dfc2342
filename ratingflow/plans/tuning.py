"""Model selection for item CF: a parameter grid on a validation slice, and
five-fold cross-validation on the training ratings.

Every setting or fold is computed in the same Spark job: rows carry the
setting (or fold) as an extra grouping key, so similarity sums, neighbor
ranking and scoring each run once over the keyed rows instead of once per
setting.  Test ratings are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.functions.exprs import bucket_fold
from ratingflow.operators import cf, ratings as R
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.tables import Tables

K_GRID = (5, 10, 20, 50)
MIN_COMMON_GRID = (2, 3, 5)
FOLDS = 5


def _lits(values):
    return F.array(*[F.lit(v) for v in values])


def tune_item_cf_table(fit: DataFrame, validation: DataFrame, ks=K_GRID, min_commons=MIN_COMMON_GRID,
                       max_items_per_user: int = cf.DEFAULT_MAX_ITEMS_PER_USER,
                       top_k: int = cf.DEFAULT_TOP_K_NEIGHBORS) -> DataFrame:
    means = cf.train_means(fit)
    # Co-rating sums do not depend on min_common: compute them once, then key by it.
    sums = cf.pair_sums(cf.capped_history(fit, max_items_per_user)).withColumn(
        "min_common", F.explode(_lits(min_commons)))
    sim = cf.pearson_from_sums(sums, F.col("min_common"), key_cols=("min_common",))
    nb = materialize(cf.similar_businesses(sim, top_k, key_cols=("min_common",)),
                     f"{run_dir(fit.sparkSession, 'tune_item_cf')}/neighbors")
    pairs = validation.select("user_id", "business_id", "stars").withColumn(
        "min_common", F.explode(_lits(min_commons)))
    contrib = cf.neighbor_contributions(pairs.select("min_common", "user_id", "business_id"), fit, nb,
                                        k=max(ks), key_cols=("min_common",), keep_position=True,
                                        train_keyed=False)
    contrib = contrib.withColumn("k", F.explode(F.filter(_lits(ks), lambda k: k >= F.col("_pos"))))
    s = cf.cf_sums(contrib, means.businesses, extra_keys=("min_common", "k"))
    grid = pairs.withColumn("k", F.explode(_lits(ks)))
    scored = (grid.join(s, ["min_common", "k", "user_id", "business_id"], "left")
              .join(means.users.select("user_id", "mean_u"), "user_id", "left")
              .join(means.businesses, "business_id", "left")
              .withColumn("n_neighbors", F.coalesce("n_neighbors", F.lit(0)))
              .withColumn("score", cf.cf_score_expr(means.mu)))
    table = (scored.groupBy("k", "min_common")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(F.col("n_neighbors") > 0, 1).otherwise(0)).cast("long").alias("n_with_neighbors"),
                  F.sqrt(F.avg(F.pow(F.col("score") - F.col("stars"), 2))).alias("rmse")))
    # One row per setting: the whole-table window spans the twelve settings.
    best = F.row_number().over(Window.orderBy("rmse", "k", "min_common")) == 1
    return table.select(F.col("k").cast("int").alias("k"), F.col("min_common").cast("int").alias("min_common"),
                        "n", "n_with_neighbors", "rmse", best.alias("best"))


def tune_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of item CF for each neighbor count and minimum common raters."""
    ratings = materialize(R.build_ratings(Tables(spark, data_dir).reviews),
                          f"{run_dir(spark, 'tune_item_cf')}/ratings")
    return tune_item_cf_table(R.fit_rows(ratings), R.validation_rows(ratings))


def cross_validate_table(train: DataFrame, folds: int = FOLDS, k: int = cf.DEFAULT_K,
                         min_common: int = cf.DEFAULT_MIN_COMMON,
                         max_items_per_user: int = cf.DEFAULT_MAX_ITEMS_PER_USER,
                         top_k: int = cf.DEFAULT_TOP_K_NEIGHBORS) -> DataFrame:
    tr = train.select("user_id", "business_id", "stars", "bucket").withColumn("fold", bucket_fold("bucket", folds))
    # Each rating feeds the models of the folds it is not in.
    fit = tr.withColumn("cv", F.explode(F.filter(_lits(range(folds)), lambda f: f != F.col("fold"))))
    sim = cf.pearson_from_sums(cf.left_out_pair_sums(tr, folds, max_items_per_user), min_common, key_cols=("cv",))
    nb = materialize(cf.similar_businesses(sim, top_k, key_cols=("cv",)),
                     f"{run_dir(train.sparkSession, 'cross_validate_item_cf')}/neighbors")
    mu = fit.groupBy("cv").agg(F.avg("stars").alias("mu"))
    um = fit.groupBy("cv", "user_id").agg(F.avg("stars").alias("mean_u"))
    bm = fit.groupBy("cv", "business_id").agg(F.avg("stars").alias("mean_i"))
    held = tr.select(F.col("fold").alias("cv"), "user_id", "business_id", "stars")
    contrib = cf.neighbor_contributions(held.select("cv", "user_id", "business_id"), tr, nb, k,
                                        key_cols=("cv",), train_keyed=False, other_than="fold")
    s = cf.cf_sums(contrib, bm, key_cols=("cv",))
    scored = (held.join(s, ["cv", "user_id", "business_id"], "left")
              .join(um, ["cv", "user_id"], "left").join(bm, ["cv", "business_id"], "left")
              .join(F.broadcast(mu), "cv", "left")  # one row per fold
              .withColumn("n_neighbors", F.coalesce("n_neighbors", F.lit(0)))
              .withColumn("score", cf.cf_score_expr(F.col("mu"))))
    return (scored.rollup("cv")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col("n_neighbors") > 0, 1).otherwise(0)).cast("long").alias("n_with_neighbors"),
                 F.sqrt(F.avg(F.pow(F.col("score") - F.col("stars"), 2))).alias("rmse"))
            .select(F.col("cv").cast("int").alias("fold"), "n", "n_with_neighbors", "rmse"))


def cross_validate_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated item-CF error on the training ratings, per fold and pooled."""
    ratings = materialize(R.build_ratings(Tables(spark, data_dir).reviews),
                          f"{run_dir(spark, 'cross_validate_item_cf')}/ratings")
    return cross_validate_table(R.train_rows(ratings))
