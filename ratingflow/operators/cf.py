"""Item-based collaborative filtering with Pearson similarity.

All steps are joins and grouped aggregates over long, sparse
``(user_id, business_id, stars)`` rows; the rating matrix is never pivoted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.exprs import clamp
from ratingflow.operators.skew import hot_keys, spread_join

DEFAULT_MIN_COMMON = 3
DEFAULT_MAX_ITEMS_PER_USER = 500
DEFAULT_TOP_K_NEIGHBORS = 200
DEFAULT_K = 20


def capped_history(train: DataFrame, max_items_per_user: int = DEFAULT_MAX_ITEMS_PER_USER,
                   key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Each user's first ``max_items_per_user`` ratings by (bucket, business_id).

    The cap bounds the quadratic self-join per user.  ``row_number() <= cap``
    over a window lets Spark insert a group limit before the shuffle.
    ``key_cols`` adds grouping keys (for example a fold) in front of the user.
    """
    w = Window.partitionBy(*key_cols, "user_id").orderBy("bucket", "business_id")
    return (train.select(*key_cols, "user_id", "business_id", "stars", "bucket")
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= max_items_per_user)
            .drop("_rn", "bucket"))


def pair_sums(history: DataFrame, key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Co-rating sums for every business pair i < j sharing a rater.

    A self equi-join on the user (plus ``key_cols``) with ``i < j`` emits each
    unordered pair once; the grouped sums are combined map-side before the
    shuffle on (i, j).
    """
    a = history.alias("a")
    b = history.alias("b")
    cond = [F.col("a.user_id") == F.col("b.user_id"),
            F.col("a.business_id") < F.col("b.business_id")]
    cond += [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key_cols]
    joined = a.join(b, cond).select(
        *[F.col(f"a.{k}").alias(k) for k in key_cols],
        F.col("a.business_id").alias("business_id"),
        F.col("b.business_id").alias("neighbor_id"),
        F.col("a.stars").alias("x"), F.col("b.stars").alias("y"))
    return _co_rating_sums(joined, key_cols)


def _co_rating_sums(co_ratings: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    return co_ratings.groupBy(*key_cols, "business_id", "neighbor_id").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"))


def left_out_pair_sums(train: DataFrame, folds: int,
                       max_items_per_user: int = DEFAULT_MAX_ITEMS_PER_USER) -> DataFrame:
    """``pair_sums`` of the ``folds`` models that each leave one fold of ``train`` out, keyed by it (``cv``)."""
    return pair_sums_by_model(train, [F.col("fold") != f for f in range(folds)], "cv", max_items_per_user)


def pair_sums_by_model(train: DataFrame, fits: list[F.Column], key: str = "model",
                       max_items_per_user: int = DEFAULT_MAX_ITEMS_PER_USER) -> DataFrame:
    """``pair_sums`` of several models, each fitted on the rows of ``train`` where its condition in ``fits``
    holds, keyed by the model's place in that list.

    Each rating carries a bit for every model whose capped history holds it.
    So a co-rating is joined and shuffled once, and repeated for its models
    only where its pair is summed.
    """
    so_far = (Window.partitionBy("user_id").orderBy("bucket", "business_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    models = F.lit(0)
    for m, fitted in enumerate(fits):
        place = F.count_if(fitted).over(so_far)
        models = models.bitwiseOR(F.when(fitted & (place <= max_items_per_user), 1 << m).otherwise(0))
    history = train.select("user_id", "business_id", "stars", models.alias("models")).where(F.col("models") != 0)
    a, b = history.alias("a"), history.alias("b")
    shared = F.col("a.models").bitwiseAND(F.col("b.models"))
    co_ratings = a.join(b, (F.col("a.user_id") == F.col("b.user_id"))
                        & (F.col("a.business_id") < F.col("b.business_id")) & (shared != 0)).select(
        F.col("a.business_id").alias("business_id"), F.col("b.business_id").alias("neighbor_id"),
        F.col("a.stars").alias("x"), F.col("b.stars").alias("y"), shared.alias("models"))
    # A set number of partitions: they grow several times over after the shuffle.
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    of_model = F.array(*[F.when(F.col("models").bitwiseAND(1 << m) != 0, m) for m in range(len(fits))])
    return _co_rating_sums(co_ratings.repartition(parts, "business_id", "neighbor_id")
                           .withColumn(key, F.explode(of_model)).where(F.col(key).isNotNull()), (key,))


def pearson_from_sums(sums: DataFrame, min_common=DEFAULT_MIN_COMMON,
                      key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pearson correlation from co-rating sums, rounded to nine places.

    ``min_common`` may be an int or a column.  Pairs with fewer common raters,
    or a constant side (non-positive variance factor), give no row.
    """
    n = F.col("n_common").cast("double")
    dx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    dy = n * F.col("syy") - F.col("sy") * F.col("sy")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    mc = min_common if not isinstance(min_common, int) else F.lit(min_common)
    return (sums.where((F.col("n_common") >= mc) & (dx > 0) & (dy > 0))
            .select(*key_cols, "business_id", "neighbor_id", "n_common",
                    F.round(num / F.sqrt(dx * dy), 9).alias("similarity")))


def item_similarity(train: DataFrame, min_common: int = DEFAULT_MIN_COMMON,
                    max_items_per_user: int = DEFAULT_MAX_ITEMS_PER_USER) -> DataFrame:
    """Pearson similarity of every two businesses over their common raters.

    Columns: business_id (i), neighbor_id (j > i), n_common, similarity.
    """
    return pearson_from_sums(pair_sums(capped_history(train, max_items_per_user)), min_common)


def similar_businesses(similarity: DataFrame, k: int = DEFAULT_TOP_K_NEIGHBORS,
                       key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Top-k positively correlated neighbors of each business, in both directions.

    Each row gives both directions itself: a union of two selections would
    compute ``similarity`` twice.
    """
    there = F.struct("business_id", "neighbor_id")
    back = F.struct(F.col("neighbor_id").alias("business_id"), F.col("business_id").alias("neighbor_id"))
    both = (similarity.where(F.col("similarity") > 0)
            .select(*key_cols, F.explode(F.array(there, back)).alias("_pair"), "similarity")
            .select(*key_cols, "_pair.business_id", "_pair.neighbor_id", "similarity"))
    w = Window.partitionBy(*key_cols, "business_id").orderBy(F.col("similarity").desc(),
                                                            F.col("neighbor_id").asc())
    return (both.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


@dataclass
class Means:
    """Training means used by the baseline and by CF."""

    mu: float | None
    users: DataFrame      # user_id, mean_u, n_u
    businesses: DataFrame  # business_id, mean_i


def train_means(train: DataFrame) -> Means:
    """Global, per-user and per-business means of the training stars.

    The global mean is one number, fetched with a single partial aggregate.
    """
    mu = train.agg(F.avg("stars")).first()[0]
    users = train.groupBy("user_id").agg(F.avg("stars").alias("mean_u"),
                                         F.count(F.lit(1)).alias("n_u"))
    businesses = train.groupBy("business_id").agg(F.avg("stars").alias("mean_i"))
    return Means(mu, users, businesses)


def baseline_expr(mu):
    """Bias baseline from mean_u and mean_i columns; ``mu`` is a number or a column."""
    mu_c = mu if isinstance(mu, F.Column) else F.lit(mu).cast("double")
    return clamp(mu_c + F.coalesce(F.col("mean_u") - mu_c, F.lit(0.0))
                 + F.coalesce(F.col("mean_i") - mu_c, F.lit(0.0)))


def baseline_predictions(pairs: DataFrame, means: Means) -> DataFrame:
    """Global mean and bias baseline for each pair; never null."""
    return (pairs.join(means.users.select("user_id", "mean_u"), "user_id", "left")
            .join(means.businesses, "business_id", "left")
            .select("user_id", "business_id",
                    F.lit(means.mu).cast("double").alias("global_mean"),
                    baseline_expr(means.mu).alias("baseline")))


def neighbor_contributions(pairs: DataFrame, train: DataFrame, neighbors: DataFrame,
                           k: int = DEFAULT_K, key_cols: tuple[str, ...] = (),
                           keep_position: bool = False, train_keyed: bool = True,
                           history_first: bool = False, other_than: str | None = None) -> DataFrame:
    """For each pair (u, i): up to k neighbors j of i that u rated, best rank first.

    A pair meets the shorter of two lists first, i's neighbors (at most 200) or
    u's ratings, and then the other on both ids.  So the rows in between follow
    neither how many ratings a heavy user has nor how many neighbors a popular
    business has.  The pairs of a hot business are spread over several tasks.
    ``train_keyed=False`` joins ratings shared by every key, such as every
    setting of a parameter grid; ``other_than`` names a column of ``train``
    whose value must then differ from the key, such as the fold left out.

    ``history_first`` joins u's ratings first for every pair.  It suits pairs
    that are bounded per user, such as recommendation candidates: the rows in
    between are then a bounded multiple of the ratings.
    """
    tk = key_cols if train_keyed else ()
    history = train.select(*tk, "user_id", F.col("business_id").alias("neighbor_id"), F.col("stars").alias("r"),
                           *([F.col(other_than).alias("_own")] if other_than else []))
    near = neighbors.select(*key_cols, "business_id", "neighbor_id", "similarity", "rank")

    def usable(rated: DataFrame) -> DataFrame:
        return rated.where(F.col("_own") != F.col(key_cols[0])).drop("_own") if other_than else rated

    def by_history(some: DataFrame) -> DataFrame:
        return usable(some.join(history, [*tk, "user_id"])).join(near, [*key_cols, "business_id", "neighbor_id"])

    if history_first:
        rated = by_history(pairs)
    else:
        by_business = [*key_cols, "business_id"]
        hot = hot_keys(pairs, by_business)
        listed = near.groupBy(*by_business).agg(F.count(F.lit(1)).alias("_listed"))
        ratings = history.groupBy(*tk, "user_id").agg(F.count(F.lit(1)).alias("_ratings"))
        sized = spread_join(pairs, listed, by_business, hot, "user_id").join(ratings, [*tk, "user_id"])
        few = F.col("_ratings") <= F.col("_listed")
        by_list = usable(spread_join(sized.where(~few), near, by_business, hot, "user_id")
                         .join(history, [*tk, "user_id", "neighbor_id"]))
        rated = by_history(sized.where(few)).unionByName(by_list).drop("_listed", "_ratings")
    w = Window.partitionBy(*key_cols, "user_id", "business_id").orderBy("rank")
    out = rated.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    return out if keep_position else out.drop("_pos")


def cf_sums(contrib: DataFrame, business_means: DataFrame, key_cols: tuple[str, ...] = (),
            extra_keys: tuple[str, ...] = (), list_used: bool = False) -> DataFrame:
    """Weighted deviation sums per pair: S = sum w (r - mean_j), W = sum w, n.

    ``list_used`` adds the neighbors themselves (``used``, at most k ids).
    """
    mj = business_means.select(*key_cols, F.col("business_id").alias("neighbor_id"),
                               F.col("mean_i").alias("mean_j"))
    return (contrib.join(mj, [*key_cols, "neighbor_id"])
            .groupBy(*key_cols, *extra_keys, "user_id", "business_id")
            .agg(F.sum(F.col("similarity") * (F.col("r") - F.col("mean_j"))).alias("s"),
                 F.sum("similarity").alias("w"),
                 F.count(F.lit(1)).cast("int").alias("n_neighbors"),
                 *([F.collect_list("neighbor_id").alias("used")] if list_used else [])))


def cf_score_expr(mu):
    """CF score when neighbors exist, else the bias baseline; never null."""
    cf = clamp(F.col("mean_i") + F.col("s") / F.col("w"))
    return F.when(F.col("n_neighbors") > 0, cf).otherwise(baseline_expr(mu))


def predict_item_cf(pairs: DataFrame, train: DataFrame, neighbors: DataFrame,
                    means: Means | None = None, k: int = DEFAULT_K,
                    keep: tuple[str, ...] = (), history_first: bool = False, list_used: bool = False) -> DataFrame:
    """Item-CF score for each distinct pair, falling back to the baseline.

    ``pairs`` must hold distinct (user_id, business_id); extra columns listed
    in ``keep`` are carried through.  Output: user_id, business_id, score,
    n_neighbors, baseline, plus ``keep`` and, with ``list_used``, the ids of
    the neighbors behind the score (``used``, empty for the baseline).
    """
    means = means or train_means(train)
    contrib = neighbor_contributions(pairs.select("user_id", "business_id"), train, neighbors, k,
                                     history_first=history_first)
    sums = cf_sums(contrib, means.businesses, list_used=list_used)
    used = [F.coalesce("used", F.array().cast("array<string>")).alias("used")] if list_used else []
    out = (pairs.join(sums, ["user_id", "business_id"], "left")
           .join(means.users.select("user_id", "mean_u"), "user_id", "left")
           .join(means.businesses, "business_id", "left")
           .withColumn("n_neighbors", F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("int")))
    return out.select("user_id", "business_id", *keep,
                      cf_score_expr(means.mu).alias("score"), "n_neighbors",
                      baseline_expr(means.mu).alias("baseline"), *used)


def candidate_strengths(train: DataFrame, neighbors: DataFrame, seed_min_stars: float = 4.0,
                        seed_rank: int = 20, max_candidates: int = 50) -> DataFrame:
    """Unseen businesses reached from a user's liked businesses.

    Seeds are ratings >= ``seed_min_stars``; candidates are their neighbors of
    rank <= ``seed_rank`` minus everything the user rated.  Strength sums the
    similarities (rounded to nine places) and is combined map-side per
    (user, candidate); each user keeps the ``max_candidates`` strongest.
    """
    seeds = train.where(F.col("stars") >= seed_min_stars).select(
        "user_id", F.col("business_id").alias("seed_id"))
    nb = neighbors.where(F.col("rank") <= seed_rank).select(
        F.col("business_id").alias("seed_id"), F.col("neighbor_id").alias("business_id"), "similarity")
    cand = (seeds.join(nb, "seed_id")
            .join(train.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
            .groupBy("user_id", "business_id")
            .agg(F.round(F.sum("similarity"), 9).alias("strength")))
    w = Window.partitionBy("user_id").orderBy(F.col("strength").desc(), F.col("business_id").asc())
    return (cand.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= max_candidates).drop("_rn"))


def rank_recommendations(scored: DataFrame, n: int = 10) -> DataFrame:
    """Rank scored candidates per user by round(score, 6) desc, business_id; keep n."""
    w = Window.partitionBy("user_id").orderBy(F.round("score", 6).desc(), F.col("business_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("user_id", "business_id", "score", "rank"))


def recommend_top_n(train: DataFrame, neighbors: DataFrame, n: int = 10, k: int = DEFAULT_K,
                    means: Means | None = None, candidates: DataFrame | None = None) -> DataFrame:
    """Best unseen businesses per user, ranked by item-CF score.

    Scoring reads the candidates more than once: large jobs store the result of
    ``candidate_strengths`` and give it as ``candidates``.
    """
    means = means or train_means(train)
    cand = candidate_strengths(train, neighbors) if candidates is None else candidates
    scored = predict_item_cf(cand.select("user_id", "business_id"), train, neighbors, means, k,
                             history_first=True)
    return rank_recommendations(scored, n)
