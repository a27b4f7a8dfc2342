"""The operator catalogue: one function per operation, taking and returning DataFrames.

These are the entry points for code that composes its own jobs.  Each one
delegates to the operator modules; the jobs in ``ratingflow.plans`` are
built from the same functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.operators import boosted as _boosted, catalog as _catalog, cf as _cf, cohorts as _cohorts
from ratingflow.operators import evaluate as _evaluate, features as _features, hybrid as _hybrid
from ratingflow.operators import ratings as _ratings, scores as _scores
from ratingflow.plans.workspace import materialize
from ratingflow.sources import json_files as _json

# ---------------------------------------------------------------- sources and sinks


def read_reviews(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON-lines review files, one row per line, with a ``corrupt`` flag.

    Without ``schema`` the declared review schema applies, with JSON types
    checked field by field and lines numbered per file.  With a ``schema``,
    Spark's JSON-lines reader runs in PERMISSIVE mode and keeps the text of
    unparseable lines in ``_corrupt_record``.
    """
    if schema is None:
        return _json.read_review_lines(spark, path)
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    s = StructType(list(s.fields) + [StructType.fromDDL("_corrupt_record STRING").fields[0]])
    raw = (spark.read.schema(s).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
    return raw.withColumn("corrupt", F.col("_corrupt_record").isNotNull())


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """Rows of JSON array files and the files that are not one valid array."""
    return _json.read_json_arrays(spark, path, schema)


def write_json_array(df: DataFrame, path: str, shards: int | None = 8, order_by: str | None = None,
                     file_bytes: int = _json.FILE_BYTES) -> None:
    """Write whole records as at most ``shards`` JSON array files (``None``: files of at most ``file_bytes``)."""
    _json.write_json_arrays(df, path, shards, order_by, file_bytes)


def convert_jsonl_to_array(spark: SparkSession, src: str, dst: str, shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rewrite JSON-lines review files as JSON array files; returns (records read back, rejected lines)."""
    from ratingflow.plans.feed import convert_jsonl_to_arrays
    return convert_jsonl_to_arrays(spark, src, dst, shards)


# ---------------------------------------------------------------- filters and cohorts


def _ids(spark: SparkSession, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias("id")).where(F.col("id").isNotNull()).distinct()
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids) if i is not None], "id string")


def reviews_for_users(reviews: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Whole reviews whose user_id is one of ``ids`` (a list or a one-column DataFrame)."""
    return _cohorts.reviews_for_users(reviews, _ids(reviews.sparkSession, ids))


def reviews_for_businesses(reviews: DataFrame, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Whole reviews whose business_id is one of ``ids``."""
    return _cohorts.reviews_for_businesses(reviews, _ids(reviews.sparkSession, ids))


def export_cohorts(reviews: DataFrame, user_ids, business_ids, dst: str, shards: int | None = None) -> DataFrame:
    """Reviews of a user cohort and of a business cohort from one snapshot, as two JSON array outputs.

    Returns the snapshot rows with an ``output`` column ('user_reviews' or
    'business_reviews'); a review in both cohorts appears once per output.
    """
    spark = reviews.sparkSession
    flagged = _cohorts.cohort_flags(reviews, _ids(spark, user_ids), _ids(spark, business_ids))
    snap = materialize(flagged, f"{dst}/snapshot")
    for output in ("user_reviews", "business_reviews"):
        part = snap.where(F.array_contains("outputs", output)).select(*reviews.columns)
        _json.write_json_arrays(part, f"{dst}/{output}", shards)
    return snap.select(F.explode("outputs").alias("output"), *reviews.columns)


# ---------------------------------------------------------------- catalog


user_profiles = _catalog.user_profiles
business_profiles = _catalog.business_profiles
search_users = _catalog.search_users
search_businesses = _catalog.search_businesses


def resolve_pairs(requests: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Map (user_index, business_index) catalog positions to ids; impossible picks drop."""
    return _catalog.resolve_pairs(requests, _catalog.positions(users, "user_id"),
                                  _catalog.positions(businesses, "business_id"))


def paginate(df: DataFrame, order_by: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of ``order_by`` values with slot numbers and ``has_more``."""
    return _catalog.browse_page(df, order_by, page, size)


# ---------------------------------------------------------------- scores


def score_report(predictions: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Scores (user_id, business_id, score, ...) beside the raw profiles of both sides."""
    return _scores.with_profiles(predictions, users, businesses)


def parse_scores(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``score``, the numeric score field of the JSON payloads in ``column``."""
    return df.withColumn("score", _scores.score_from_payload(column))


def score_bands(predictions: DataFrame) -> DataFrame:
    """Add gauge ``pct``, ``band`` and shown ``rating`` from a ``score`` column."""
    return _scores.add_gauge(predictions)


# ---------------------------------------------------------------- recommender


build_ratings = _ratings.build_ratings


def _train(ratings: DataFrame) -> DataFrame:
    return _ratings.train_rows(ratings) if "split" in ratings.columns else ratings


def item_similarity(ratings: DataFrame, min_common: int = _cf.DEFAULT_MIN_COMMON,
                    max_items_per_user: int = _cf.DEFAULT_MAX_ITEMS_PER_USER) -> DataFrame:
    """Pearson similarity of business pairs over common raters of the training ratings."""
    return _cf.item_similarity(_train(ratings), min_common, max_items_per_user)


similar_businesses = _cf.similar_businesses


def predict_item_cf(pairs: DataFrame, ratings: DataFrame, neighbors: DataFrame, k: int = _cf.DEFAULT_K) -> DataFrame:
    """Item-CF score and neighbor count per distinct pair, with the baseline fallback."""
    return _cf.predict_item_cf(_ratings.distinct_pairs(pairs), _train(ratings), neighbors, k=k).select(
        "user_id", "business_id", "score", "n_neighbors")


def user_features(ratings: DataFrame, users: DataFrame, as_of: str = _features.DEFAULT_AS_OF) -> DataFrame:
    return _features.user_features(_train(ratings), users, as_of)


def business_features(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    return _features.business_features(_train(ratings), businesses)


def pair_features(rows: DataFrame, ratings: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Complete numeric feature rows for ratings (out-of-fold statistics) or pairs."""
    train = _train(ratings)
    mu = train.agg(F.avg("stars")).first()[0]
    return _features.pair_features(rows, train, users, businesses, mu)


def train_boosted(features: DataFrame, **params) -> PipelineModel:
    """Gradient-boosted regression trees (Spark ML) fitted on training feature rows."""
    if "split" in features.columns:
        features = features.where(F.col("split") == "train")
    return _boosted.train_boosted(features, **params)


predict_boosted = _boosted.predict_boosted


def predict_hybrid(cf: DataFrame, boosted: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Blend CF (score, n_neighbors) with boosted (score) per pair."""
    c = cf.select("user_id", "business_id", F.col("score").alias("cf"), "n_neighbors")
    b = boosted.select("user_id", "business_id", F.col("score").alias("boosted"))
    return _hybrid.blend(c.join(b, ["user_id", "business_id"]), alpha)


def recommend_top_n(ratings: DataFrame, neighbors: DataFrame, n: int = 10) -> DataFrame:
    """Top-n unseen businesses per user from neighbors of liked businesses, by item-CF score."""
    return _cf.recommend_top_n(_train(ratings), neighbors, n)


def evaluate_rmse(predictions: DataFrame, truth: DataFrame, model: str = "model") -> DataFrame:
    """n, n_scored and rmse of (user_id, business_id, score) against truth stars."""
    return _evaluate.evaluate_predictions(truth, {model: predictions})


def compare_models(predictions_by_name: dict[str, DataFrame], truth: DataFrame, baseline: str) -> DataFrame:
    """RMSE of each model and its reduction from the ``baseline`` model."""
    return _evaluate.compare_to_reference(_evaluate.evaluate_predictions(truth, predictions_by_name), baseline)
