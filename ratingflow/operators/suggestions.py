"""Lists of suggested businesses: filling them up with popular ones, and measuring them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.catalog import positions

LIST_LENGTH = 10
#: The most popular businesses are joined by broadcast; this bounds their number.
FRONT = 1000


def popularity(train: DataFrame, businesses: DataFrame) -> DataFrame:
    """Zero-based ``position`` of each business by training ratings descending, then by id."""
    n = train.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.coalesce(F.col("n"), F.lit(0))).alias("n"), "business_id")
    ranked = positions(businesses.select("business_id").join(n, "business_id", "left").select(order.alias("key")), "key")
    return ranked.select("position", "key.business_id")


def popular_picks(wanted: DataFrame, taken: DataFrame, popular: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """For each row of ``wanted`` (user_id, n_open <= n), the first n_open popular businesses not in ``taken``.

    No user meets the whole catalog.  A taken business at position p with t
    taken ones before it has p - t open positions before it, so ``n`` counters
    per user tell how far each open position moves down the popular list.
    ``taken`` holds distinct (user_id, business_id).  Returns user_id, pick
    (from 0) and business_id.
    """
    w = Window.partitionBy("user_id").orderBy("position")
    open_before = F.col("position") - F.row_number().over(w) + 1
    moved = (taken.join(popular, "business_id").withColumn("open_before", open_before)
             .where(F.col("open_before") < n).groupBy("user_id")
             .agg(F.array(*[F.count_if(F.col("open_before") <= j) for j in range(n)]).alias("moved")))
    places = (wanted.join(moved, "user_id", "left")
              .select("user_id", "moved", "n_open", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("pick"))
              .where(F.col("pick") < F.col("n_open"))
              .select("user_id", "pick", (F.col("pick") + F.coalesce(F.get("moved", F.col("pick")), F.lit(0)))
                      .alias("position")))
    # Nearly every user's picks are in front, where a shuffle would meet a few hot positions.
    front = places.where(F.col("position") < FRONT).join(
        F.broadcast(popular.where(F.col("position") < FRONT)), "position")
    rest = places.where(F.col("position") >= FRONT).join(popular.where(F.col("position") >= FRONT), "position")
    return front.unionByName(rest).select("user_id", "pick", "business_id")


def suggestion_lists(users: DataFrame, recommended: DataFrame, train: DataFrame, businesses: DataFrame,
                     n: int = LIST_LENGTH) -> DataFrame:
    """``n`` businesses for every user: first the recommended ones, then popular ones.

    Recommended businesses missing from the catalog are left out.  Returns
    user_id, slot (from 1 without gaps), business_id and source.
    """
    w = Window.partitionBy("user_id").orderBy("rank")
    personal = (recommended.join(businesses.select("business_id"), "business_id", "left_semi")
                .join(users.select("user_id"), "user_id", "left_semi")
                .withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= n)
                .select("user_id", "slot", "business_id"))
    listed = personal.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_listed"))
    wanted = (users.select("user_id").join(listed, "user_id", "left")
              .select("user_id", (F.lit(n) - F.coalesce("n_listed", F.lit(0))).alias("n_open")))
    taken = train.select("user_id", "business_id").unionByName(personal.select("user_id", "business_id"))
    picks = popular_picks(wanted, taken, popularity(train, businesses), n).join(listed, "user_id", "left")
    popular = picks.select("user_id", (F.coalesce("n_listed", F.lit(0)) + F.col("pick") + 1).alias("slot"),
                           "business_id", F.lit("popular").alias("source"))
    return personal.withColumn("source", F.lit("personal")).unionByName(popular)


def list_accuracy(lists: DataFrame, truth: DataFrame, models: list[str], n: int = LIST_LENGTH) -> DataFrame:
    """Hit rate, recall and NDCG of ranked lists (model, user_id, business_id, rank), one row per model.

    ``truth`` holds distinct (user_id, business_id) that users liked.  Means
    are over all users with truth; a user without a list counts as 0.
    """
    gains = [1 / math.log2(r + 1) for r in range(1, n + 1)]
    best = F.array(*[F.lit(sum(gains[:r])) for r in range(1, n + 1)])
    sizes = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked"))
    n_users = sizes.count()
    lists = lists.join(sizes.select("user_id"), "user_id", "left_semi")
    found = (lists.join(truth, ["user_id", "business_id"]).groupBy("model", "user_id")
             .agg(F.count(F.lit(1)).alias("n_found"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"))
             .join(sizes, "user_id"))
    sums = found.groupBy("model").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(F.col("n_found") / F.col("n_liked")).alias("recalls"),
        F.sum(F.col("gain") / F.element_at(best, F.least("n_liked", F.lit(n)).cast("int"))).alias("gains"))
    reach = lists.groupBy("model").agg(F.countDistinct("user_id").alias("n_listed"),
                                       F.countDistinct("business_id").alias("n_businesses"))

    def mean(total: str) -> F.Column:
        return F.try_divide(F.coalesce(F.col(total), F.lit(0)).cast("double"), F.lit(n_users))

    names = lists.sparkSession.createDataFrame([(m,) for m in models], "model string")
    return names.join(reach, "model", "left").join(sums, "model", "left").select(
        "model", F.lit(n_users).cast("long").alias("n_users"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_listed", "n_businesses")],
        mean("hits").alias("hit_rate"), mean("recalls").alias("recall"), mean("gains").alias("ndcg"))
