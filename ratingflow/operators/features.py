"""Feature mining for the boosted rating model.

Rating statistics come from training ratings only.  For a training row they
are computed from the other four folds, so no row ever sees its own label;
for any other row from all training ratings.  Each side needs one grouped
aggregate, which holds the statistics of every fold side by side, rather than
a pass per fold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import bucket_fold
from ratingflow.operators.quality import category_entries, member_date
from ratingflow.operators.skew import hot_keys, spread_join

FOLDS = 5
ALL_TRAIN = -1  # statistics target meaning "every training rating"
ALL_TARGETS = (ALL_TRAIN, *range(FOLDS))
DEFAULT_AS_OF = "2025-01-01"
STATS = ("n", "mean", "std", "min", "max")
FEATURE_COLUMNS = ["u_n", "u_mean", "u_std", "u_min", "u_max", "u_review_count", "u_average_stars",
                   "u_useful", "u_days_member", "u_missing", "b_n", "b_mean", "b_std", "b_min", "b_max",
                   "b_review_count", "b_stars", "b_n_categories", "b_has_saturday", "b_missing"]

# Inputs that are mined together, from one source.
FEATURE_GROUPS = {
    "user_ratings": ["u_n", "u_mean", "u_std", "u_min", "u_max", "u_missing"],
    "business_ratings": ["b_n", "b_mean", "b_std", "b_min", "b_max", "b_missing"],
    "user_profile": ["u_review_count", "u_average_stars", "u_useful", "u_days_member"],
    "business_profile": ["b_review_count", "b_stars", "b_n_categories", "b_has_saturday"],
}


def _stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars"),
                               F.stddev_pop("stars").alias("std_stars"), F.min("stars").alias("min_stars"),
                               F.max("stars").alias("max_stars"))


def user_catalog_features(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    date, _fmt = member_date("member_since")
    days = F.datediff(F.lit(_dt.date.fromisoformat(as_of)), date).cast("int")
    return users.select("user_id", "review_count", "average_stars", "useful", days.alias("days_member"))


def business_catalog_features(businesses: DataFrame) -> DataFrame:
    sat = F.col("hours.Saturday")
    return businesses.select(
        "business_id", "review_count", "stars",
        F.coalesce(F.array_size(category_entries("categories")), F.lit(0)).cast("int").alias("n_categories"),
        (F.col("hours").isNotNull() & sat.isNotNull() & (sat != "")).alias("has_saturday_hours"))


def user_features(train: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per user in the catalog or in the training ratings."""
    stats = _stats(train, "user_id")
    return (stats.join(user_catalog_features(users, as_of), "user_id", "full")
            .select("user_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_stars",
                    "std_stars", "min_stars", "max_stars", "review_count", "average_stars", "useful",
                    "days_member"))


def business_features(train: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per business in the catalog or in the training ratings."""
    stats = _stats(train, "business_id")
    return (stats.join(business_catalog_features(businesses), "business_id", "full")
            .select("business_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_stars",
                    "std_stars", "min_stars", "max_stars", "review_count", "stars", "n_categories",
                    "has_saturday_hours"))


def stats_by_target(train: DataFrame, key: str, wanted: tuple[int, ...] = ALL_TARGETS) -> DataFrame:
    """Rating statistics of every ``key`` for the ``wanted`` targets, side by side in the array ``stats``:
    target f uses the folds other than f, target -1 uses all training ratings.

    One grouped aggregate, combined map-side, sums every target at once.
    """
    def of(target: int) -> F.Column:
        stars = F.when(F.col("fold") != target, F.col("stars"))  # no fold is -1
        n, mean = F.count(stars), F.sum(stars) / F.count(stars)
        var = F.greatest(F.sum(stars * stars) / F.count(stars) - mean * mean, F.lit(0.0))
        return F.struct(n.alias("n"), mean.alias("mean"), F.when(n > 0, F.sqrt(var)).alias("std"),
                        F.min(stars).alias("min"), F.max(stars).alias("max"))

    return (train.select(key, "stars", bucket_fold("bucket").alias("fold"))
            .groupBy(key).agg(F.array(*[of(t) for t in wanted]).alias("stats")))


def out_of_fold_stats(train: DataFrame, key: str, prefix: str, wanted: tuple[int, ...] = ALL_TARGETS) -> DataFrame:
    """``stats_by_target`` as one row per (key, target) that has ratings."""
    targets = F.array(*[F.lit(t) for t in wanted])
    return (stats_by_target(train, key, wanted)
            .select(key, F.explode(F.arrays_zip(targets.alias("target"), "stats")).alias("_of"))
            .where(F.col("_of.stats.n") > 0)
            .select(key, "_of.target", *[F.col(f"_of.stats.{c}").alias(f"{prefix}{c}") for c in STATS]))


def pair_features(rows: DataFrame, train: DataFrame, users: DataFrame, businesses: DataFrame,
                  mu: float, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One complete numeric feature row per input row; no column is null.

    ``rows`` needs user_id, business_id and either ``split`` and ``bucket``
    (rating rows) or nothing else (pairs to score).  Training rows take
    out-of-fold statistics; other rows take statistics of all training rows.
    """
    cols = rows.columns
    if "split" in cols:
        fold = bucket_fold("bucket")
        target = F.when(F.col("split") == "train", fold).otherwise(F.lit(ALL_TRAIN))
        wanted = ALL_TARGETS
    else:
        fold = F.lit(None).cast("int")
        target = F.lit(ALL_TRAIN)
        wanted = (ALL_TRAIN,)
    base = rows.withColumn("fold", fold).withColumn("target", target)
    # Statistics and catalog fields are combined per id first -- small tables,
    # one row per id -- so the rating rows take one join per side.
    uc = user_catalog_features(users, as_of).select(
        "user_id", F.col("review_count").alias("u_review_count"), F.col("average_stars").alias("u_average_stars"),
        F.col("useful").alias("u_useful"), F.col("days_member").alias("u_days_member"))
    bc = business_catalog_features(businesses).select(
        "business_id", F.col("review_count").alias("b_review_count"), F.col("stars").alias("b_stars"),
        F.col("n_categories").alias("b_n_categories"), F.col("has_saturday_hours").alias("b_has_saturday"))
    uside = stats_by_target(train, "user_id", wanted).join(uc, "user_id", "full")
    bside = stats_by_target(train, "business_id", wanted).join(bc, "business_id", "full")

    def own(prefix: str) -> dict[str, F.Column]:
        stats = F.get("stats", F.col("target") - F.lit(wanted[0]))
        return {f"{prefix}{c}": stats[c] for c in STATS}

    j = base.join(uside, "user_id", "left").withColumns(own("u_")).drop("stats")
    j = (spread_join(j, bside, ["business_id"], hot_keys(rows, ["business_id"]), "user_id", "left")
         .withColumns(own("b_")).drop("stats"))
    m = F.lit(float(mu) if mu is not None else 0.0)
    zero_l = F.lit(0).cast("long")
    filled = {
        "u_n": F.coalesce("u_n", zero_l), "u_mean": F.coalesce("u_mean", m), "u_std": F.coalesce("u_std", F.lit(0.0)),
        "u_min": F.coalesce("u_min", m), "u_max": F.coalesce("u_max", m),
        "u_review_count": F.coalesce("u_review_count", zero_l), "u_average_stars": F.coalesce("u_average_stars", m),
        "u_useful": F.coalesce("u_useful", zero_l), "u_days_member": F.coalesce("u_days_member", F.lit(0)),
        "u_missing": F.coalesce(F.col("u_n"), zero_l) == 0,
        "b_n": F.coalesce("b_n", zero_l), "b_mean": F.coalesce("b_mean", m), "b_std": F.coalesce("b_std", F.lit(0.0)),
        "b_min": F.coalesce("b_min", m), "b_max": F.coalesce("b_max", m),
        "b_review_count": F.coalesce("b_review_count", zero_l), "b_stars": F.coalesce("b_stars", m),
        "b_n_categories": F.coalesce("b_n_categories", F.lit(0)),
        "b_has_saturday": F.coalesce("b_has_saturday", F.lit(False)),
        "b_missing": F.coalesce(F.col("b_n"), zero_l) == 0,
    }
    lead = [c for c in ("user_id", "business_id", "split") if c in cols]
    extra = [c for c in cols if c not in ("user_id", "business_id", "split", "bucket", "stars")]
    label = [F.col("stars").alias("label")] if "stars" in cols else []
    return j.select(*lead, F.col("fold").cast("int").alias("fold"), *label, *extra,
                    *[filled[c].alias(c) for c in FEATURE_COLUMNS])
