"""Refresh jobs run after the review feed lands: ratings, similarity, recommendations.

The recommender's tables lie together in one versioned folder.  A refresh
reads the current version, writes the next one and records it last, so a stop
at any moment leaves the current version whole and the job can simply run
again.  With ``state_dir`` a job continues from the version stored there;
the first run, and a run without it, builds that version from the dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import cf, feed as FD, ratings as R, refresh as RF
from ratingflow.plans.store import TableStore
from ratingflow.plans.workspace import run_dir
from ratingflow.sources.tables import Tables

# Each level of tables is built from the one before.
LEVELS = ("ratings", "similarity", "recommendations")


class RecommenderTables:
    """One version of the stored tables, up to a level of ``LEVELS``."""

    def __init__(self, store: TableStore, level: str):
        self.store = store
        self.name = f"up_to_{level}"
        self.depth = LEVELS.index(level)
        self.version, self.path = store.new_version_path(self.name)

    def read(self, table: str) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.path}/{table}")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{self.path}/{table}")
        return self.read(table)

    def record(self) -> RecommenderTables:
        self.store.record(self.name, self.version)
        return self


def current_tables(store: TableStore, level: str) -> RecommenderTables | None:
    """The version recorded last, or None before the first."""
    tables = RecommenderTables(store, level)
    path = store.path(tables.name)
    if path is None:
        return None
    tables.path = path
    return tables


def build_tables(store: TableStore, reviews: DataFrame, level: str = LEVELS[-1], n: int = 10) -> RecommenderTables:
    """Every table from the whole review log."""
    new = RecommenderTables(store, level)
    train = R.train_rows(new.write("ratings", R.build_ratings(reviews)))
    if new.depth >= 1:
        sums = new.write("pair_sums", cf.pair_sums(cf.capped_history(train)))
        similarity = new.write("similarity", cf.pearson_from_sums(sums))
        neighbors = new.write("neighbors", cf.similar_businesses(similarity))
    if new.depth >= 2:
        picked = new.write("picked", cf.candidate_strengths(train, neighbors).select("user_id", "business_id"))
        scored = new.write("candidates", RF.scored_candidates(picked, train, neighbors, cf.train_means(train)))
        new.write("recommendations", cf.rank_recommendations(scored, n))
    return new.record()


def refresh_tables(store: TableStore, reviews: DataFrame, versions: DataFrame, level: str = LEVELS[-1],
                   n: int = 10) -> RecommenderTables:
    """The next version after feed ``versions`` of reviews were merged into ``reviews``.

    Every table equals a full build from the merged log.  ``touched_users``
    lists the users whose recommendations were computed anew.
    """
    old, new = current_tables(store, level), RecommenderTables(store, level)
    latest = new.write("feed_latest", FD.latest_versions(versions))
    old_ratings = old.read("ratings")
    ratings = new.write("ratings", RF.refresh_ratings(old_ratings, FD.merge_reviews(reviews, latest),
                                                      RF.touched_pairs(reviews, versions)))
    if new.depth >= 1:
        old_train, train = R.train_rows(old_ratings), R.train_rows(ratings)
        changed = new.write("changed_users", RF.changed_users(old_train, train))
        sums = new.write("pair_sums", RF.refresh_pair_sums(old.read("pair_sums"), old_train, train, changed))
        similarity = new.write("similarity", cf.pearson_from_sums(sums))
        neighbors = new.write("neighbors", cf.similar_businesses(similarity))
    if new.depth >= 2:
        means = cf.train_means(train)
        touched = new.write("touched_users", RF.affected_users(
            changed, train, RF.score_dependencies(old.read("candidates")), old.read("neighbors"), neighbors, cf.train_means(old_train), means))
        their_train = train.join(touched, "user_id", "left_semi")
        picked = new.write("picked", cf.candidate_strengths(their_train, neighbors).select("user_id", "business_id"))
        fresh = new.write("touched_candidates", RF.scored_candidates(picked, their_train, neighbors, means))
        new.write("candidates", RF.replace_users(old.read("candidates"), fresh, touched))
        new.write("recommendations", RF.replace_users(old.read("recommendations"), cf.rank_recommendations(fresh, n), touched))
    return new.record()


def _after_feed(spark: SparkSession, data_dir: str, state_dir: str | None, level: str) -> RecommenderTables:
    t = Tables(spark, data_dir)
    store = TableStore(spark, state_dir or run_dir(spark, f"refresh_{level}"))
    if current_tables(store, level) is None:
        build_tables(store, t.reviews, level)
    return refresh_tables(store, t.reviews, FD.feed_versions(FD.parse_feed(t.review_feed)), level)


def refresh_ratings(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ratings after the feed, rebuilding only the pairs the feed touched."""
    return _after_feed(spark, data_dir, state_dir, "ratings").read("ratings")


def refresh_item_similarity(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Similarity after the feed, from stored pair sums updated for the changed users only."""
    return _after_feed(spark, data_dir, state_dir, "similarity").read("similarity")


def refresh_recommendations(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Top-n recommendations after the feed, recomputed for users of whose recommendations an input changed."""
    return _after_feed(spark, data_dir, state_dir, "recommendations").read("recommendations")
