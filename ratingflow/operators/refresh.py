"""Incremental maintenance of ratings, similarity and recommendations.

After the feed is merged, only the (user, business) pairs it touched are
rebuilt, and only co-ratings with a changed training rating contribute to the
co-rating sums.  Pair sums are additive, so the refreshed sums are the stored
sums minus those co-ratings' old contribution plus their new one;
with star values that are exact in floating point this equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators import cf, ratings as R

SUM_COLUMNS = ["n_common", "sx", "sy", "sxx", "syy", "sxy"]


def touched_pairs(dump: DataFrame, latest: DataFrame) -> DataFrame:
    """Pairs whose rating can change: those of feed versions and of the dump rows they replace."""
    new_pairs = latest.select("user_id", "business_id")
    replaced = dump.join(latest.select("review_id"), "review_id", "left_semi").select("user_id", "business_id")
    return (new_pairs.unionByName(replaced)
            .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).distinct())


def refresh_ratings(old_ratings: DataFrame, merged_reviews: DataFrame, touched: DataFrame) -> DataFrame:
    """Old ratings of untouched pairs plus a rebuild of the touched pairs."""
    rebuilt = R.build_ratings(merged_reviews.join(touched, ["user_id", "business_id"], "left_semi"))
    kept = old_ratings.join(touched, ["user_id", "business_id"], "left_anti")
    return kept.unionByName(rebuilt)


def changed_users(old_train: DataFrame, new_train: DataFrame) -> DataFrame:
    """Users with any training rating added, removed or changed."""
    o = old_train.select("user_id", "business_id", F.col("stars").alias("_o"))
    n = new_train.select("user_id", "business_id", F.col("stars").alias("_n"))
    diff = o.join(n, ["user_id", "business_id"], "full").where(~F.col("_o").eqNullSafe(F.col("_n")))
    return diff.select("user_id").distinct()


def pair_sum_changes(old_train: DataFrame, new_train: DataFrame, users: DataFrame,
                     max_items_per_user: int = cf.DEFAULT_MAX_ITEMS_PER_USER) -> DataFrame:
    """What each changed co-rating of ``users`` adds to the sums of its pair.

    Co-ratings of two unchanged ratings leave their sums as they are and give no row.
    """
    def ratings(train: DataFrame, version: str) -> DataFrame:
        theirs = cf.capped_history(train.join(users, "user_id", "left_semi"), max_items_per_user)
        return theirs.withColumnRenamed("stars", version)

    history = (ratings(old_train, "old").join(ratings(new_train, "new"), ["user_id", "business_id"], "full")
               .withColumn("changed", ~F.col("old").eqNullSafe(F.col("new"))))
    a, b = history.alias("a"), history.alias("b")
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.business_id") < F.col("b.business_id"))
                   & (F.col("a.changed") | F.col("b.changed")))

    def terms(version: str) -> list[F.Column]:
        x, y = F.col(f"a.{version}"), F.col(f"b.{version}")
        there = x.isNotNull() & y.isNotNull()
        return [F.when(there, term).otherwise(F.lit(0)) for term in (F.lit(1).cast("long"), x, y, x * x, y * y, x * y)]

    return (pairs.where((F.col("a.old").isNotNull() & F.col("b.old").isNotNull())
                        | (F.col("a.new").isNotNull() & F.col("b.new").isNotNull()))
            .select(F.col("a.business_id").alias("business_id"), F.col("b.business_id").alias("neighbor_id"),
                    *[(new - old).alias(c) for c, new, old in zip(SUM_COLUMNS, terms("new"), terms("old"))]))


def refresh_pair_sums(old_sums: DataFrame, old_train: DataFrame, new_train: DataFrame, users: DataFrame,
                      max_items_per_user: int = cf.DEFAULT_MAX_ITEMS_PER_USER) -> DataFrame:
    allp = (old_sums.select("business_id", "neighbor_id", *SUM_COLUMNS)
            .unionByName(pair_sum_changes(old_train, new_train, users, max_items_per_user)))
    return (allp.groupBy("business_id", "neighbor_id").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
            .where(F.col("n_common") > 0))


def changed_neighbor_lists(old_nb: DataFrame, new_nb: DataFrame, max_rank: int) -> DataFrame:
    """Businesses whose top-``max_rank`` neighbor list differs."""
    o = old_nb.where(F.col("rank") <= max_rank).select("business_id", "neighbor_id", F.struct("similarity", "rank").alias("_o"))
    n = new_nb.where(F.col("rank") <= max_rank).select("business_id", "neighbor_id", F.struct("similarity", "rank").alias("_n"))
    diff = o.join(n, ["business_id", "neighbor_id"], "full").where(~F.col("_o").eqNullSafe(F.col("_n")))
    return diff.select("business_id").distinct()


def changed_means(old: cf.Means, new: cf.Means) -> DataFrame:
    """Businesses whose mean train stars differ, appeared or went."""
    o = old.businesses.select("business_id", F.col("mean_i").alias("_o"))
    n = new.businesses.select("business_id", F.col("mean_i").alias("_n"))
    return o.join(n, "business_id", "full").where(~F.col("_o").eqNullSafe(F.col("_n"))).select("business_id")


def scored_candidates(candidates: DataFrame, train: DataFrame, neighbors: DataFrame, means: cf.Means) -> DataFrame:
    """Every candidate (user_id, business_id) with its score and the rated businesses behind it.

    At most 50 rows per user, each with at most 20 ids in ``used``.  Scoring
    reads ``candidates`` more than once, so they should be stored.
    """
    return (cf.predict_item_cf(candidates, train, neighbors, means, history_first=True, list_used=True)
            .select("user_id", "business_id", "score", "used"))


def score_dependencies(scored: DataFrame) -> DataFrame:
    """Which users' rows depend on what: (business_id, input, user_id).

    ``input`` is ``mean`` where a business's mean enters one of the user's
    scores and ``neighbors`` where its neighbor list does.  Candidates without
    rated neighbors take the baseline, which depends on the mean of all train
    stars: ``all_stars``, without a business.  Rows may repeat.
    """
    own = scored.select("user_id", F.explode(F.array(
        F.struct("business_id", F.lit("mean").alias("input")),
        F.struct("business_id", F.lit("neighbors").alias("input")))).alias("d"))
    used = scored.select("user_id", F.explode("used").alias("business_id"))
    baseline = scored.where(F.size("used") == 0).select("user_id")
    return (own.select("d.business_id", "d.input", "user_id")
            .unionByName(used.withColumn("input", F.lit("mean")))
            .unionByName(baseline.withColumn("business_id", F.lit(None).cast("string"))
                         .withColumn("input", F.lit("all_stars"))))


def affected_users(changed: DataFrame, new_train: DataFrame, dependencies: DataFrame, old_nb: DataFrame, new_nb: DataFrame,
                   old_means: cf.Means, new_means: cf.Means, seed_min_stars: float = 4.0, seed_rank: int = 20) -> DataFrame:
    """Users of whose recommendations any input changed.

    Besides the users with changed ratings these are the users with a seed
    whose list of candidates changed, and those that ``dependencies`` leads to
    from changed neighbor lists and means.
    """
    seeds = new_train.where(F.col("stars") >= seed_min_stars).select("user_id", "business_id")
    via_seeds = seeds.join(changed_neighbor_lists(old_nb, new_nb, seed_rank), "business_id", "left_semi")
    moved = (changed_neighbor_lists(old_nb, new_nb, cf.DEFAULT_TOP_K_NEIGHBORS).withColumn("input", F.lit("neighbors"))
             .unionByName(changed_means(old_means, new_means).withColumn("input", F.lit("mean"))))
    users = (changed.unionByName(via_seeds.select("user_id"))
             .unionByName(dependencies.join(moved, ["business_id", "input"], "left_semi").select("user_id")))
    if old_means.mu != new_means.mu:
        users = users.unionByName(dependencies.where(F.col("input") == "all_stars").select("user_id"))
    return users.distinct()


def replace_users(old: DataFrame, fresh: DataFrame, users: DataFrame) -> DataFrame:
    """``old`` with the rows of ``users`` replaced by ``fresh``."""
    return old.join(users, "user_id", "left_anti").unionByName(fresh)
