"""Item-CF jobs over a data folder: ratings, similarity, predictions, accuracy.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables (DuckDB
dialect); the tests run them as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import cf, ratings as R
from ratingflow.operators.evaluate import long_scores, rmse_table
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.tables import Tables

# ---------------------------------------------------------------- SQL checks

RATINGS_CTE = """
ratings AS (
  SELECT user_id, business_id, stars, review_date, review_id, bucket,
         CASE WHEN bucket < '33' THEN 'test' ELSE 'train' END AS split
  FROM (
    SELECT *, substr(md5(user_id || '|' || business_id), 1, 2) AS bucket,
           row_number() OVER (PARTITION BY user_id, business_id
                              ORDER BY review_date DESC NULLS LAST, review_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM reviews) d
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
  ) x WHERE rn = 1
),
train AS (SELECT * FROM ratings WHERE split = 'train')"""


def similarity_cte(train: str = "train", min_common: int = 3, cap: int = 500,
                   top_k: int = 200, prefix: str = "") -> str:
    """SQL for capped histories, Pearson similarity and ranked neighbors."""
    p = prefix
    return f"""
{p}hist AS (
  SELECT user_id, business_id, stars FROM (
    SELECT user_id, business_id, stars,
           row_number() OVER (PARTITION BY user_id ORDER BY bucket, business_id) AS rn
    FROM {train}) h WHERE rn <= {cap}
),
{p}sums AS (
  SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n,
         sum(a.stars) AS sx, sum(b.stars) AS sy, sum(a.stars * a.stars) AS sxx,
         sum(b.stars * b.stars) AS syy, sum(a.stars * b.stars) AS sxy
  FROM {p}hist a JOIN {p}hist b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY a.business_id, b.business_id
),
{p}sim AS (
  SELECT business_id, neighbor_id, n AS n_common,
         round((n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)), 9) AS similarity
  FROM {p}sums
  WHERE n >= {min_common} AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
),
{p}nb AS (
  SELECT * FROM (
    SELECT business_id, neighbor_id, similarity,
           CAST(row_number() OVER (PARTITION BY business_id
                                   ORDER BY similarity DESC, neighbor_id) AS INT) AS rank
    FROM (SELECT business_id, neighbor_id, similarity FROM {p}sim WHERE similarity > 0
          UNION ALL
          SELECT neighbor_id, business_id, similarity FROM {p}sim WHERE similarity > 0) e
  ) r WHERE rank <= {top_k}
),
{p}mu AS (SELECT avg(stars) AS mu FROM {train}),
{p}um AS (SELECT user_id, avg(stars) AS mean_u, count(*) AS n_u FROM {train} GROUP BY user_id),
{p}bm AS (SELECT business_id, avg(stars) AS mean_i FROM {train} GROUP BY business_id)"""


def cf_cte(pairs: str, name: str = "pred", train: str = "train", k: int = 20, prefix: str = "") -> str:
    """SQL scoring the pairs of CTE ``pairs`` by item CF with the baseline fallback."""
    p = prefix
    return f"""
{name}_contrib AS (
  SELECT q.user_id, q.business_id, nb.neighbor_id, nb.similarity, t.stars AS r,
         row_number() OVER (PARTITION BY q.user_id, q.business_id ORDER BY nb.rank) AS pos
  FROM {pairs} q JOIN {p}nb nb ON nb.business_id = q.business_id
  JOIN {train} t ON t.user_id = q.user_id AND t.business_id = nb.neighbor_id
),
{name}_sums AS (
  SELECT c.user_id, c.business_id, sum(c.similarity * (c.r - bm.mean_i)) AS s,
         sum(c.similarity) AS w, count(*) AS nn
  FROM {name}_contrib c JOIN {p}bm bm ON bm.business_id = c.neighbor_id
  WHERE pos <= {k} GROUP BY c.user_id, c.business_id
),
{name} AS (
  SELECT q.*,
         greatest(1, least(5, {p}mu.mu + coalesce(um.mean_u - {p}mu.mu, 0)
                               + coalesce(bi.mean_i - {p}mu.mu, 0))) AS baseline,
         CASE WHEN s.nn > 0 THEN greatest(1, least(5, bi.mean_i + s.s / s.w))
              ELSE greatest(1, least(5, {p}mu.mu + coalesce(um.mean_u - {p}mu.mu, 0)
                                        + coalesce(bi.mean_i - {p}mu.mu, 0))) END AS score,
         CAST(coalesce(s.nn, 0) AS INT) AS n_neighbors,
         um.n_u
  FROM {pairs} q CROSS JOIN {p}mu
  LEFT JOIN {name}_sums s ON s.user_id = q.user_id AND s.business_id = q.business_id
  LEFT JOIN {p}um um ON um.user_id = q.user_id
  LEFT JOIN {p}bm bi ON bi.business_id = q.business_id
)"""


PAIRS_CTE = """
req AS (SELECT DISTINCT user_id, business_id FROM pairs
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"""

BUILD_RATINGS_SQL = f"WITH {RATINGS_CTE}\nSELECT * FROM ratings"

ITEM_SIMILARITY_SQL = f"WITH {RATINGS_CTE},{similarity_cte()}\nSELECT * FROM sim"

SIMILAR_BUSINESSES_SQL = f"WITH {RATINGS_CTE},{similarity_cte()}\nSELECT * FROM nb"

BASELINE_PREDICTIONS_SQL = f"""WITH {RATINGS_CTE},{similarity_cte()},{PAIRS_CTE},{cf_cte('req')}
SELECT user_id, business_id, (SELECT mu FROM mu) AS global_mean, baseline FROM pred"""

PREDICT_ITEM_CF_SQL = f"""WITH {RATINGS_CTE},{similarity_cte()},{PAIRS_CTE},{cf_cte('req')}
SELECT user_id, business_id, score, n_neighbors FROM pred"""

TEST_PAIRS_CTE = """
tp AS (SELECT user_id, business_id, stars FROM ratings WHERE split = 'test')"""

EVALUATE_RMSE_SQL = f"""WITH {RATINGS_CTE},{similarity_cte()},{TEST_PAIRS_CTE},{cf_cte('tp')}
SELECT 'global_mean' AS model, count(*) AS n, count(*) AS n_scored,
       sqrt(avg(power((SELECT mu FROM mu) - stars, 2))) AS rmse FROM pred
UNION ALL
SELECT 'baseline', count(*), count(baseline), sqrt(avg(power(baseline - stars, 2))) FROM pred
UNION ALL
SELECT 'item_cf', count(*), count(score), sqrt(avg(power(score - stars, 2))) FROM pred"""

RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {RATINGS_CTE},{similarity_cte()},{TEST_PAIRS_CTE},{cf_cte('tp')},
banded AS (
  SELECT *, CASE WHEN coalesce(n_u, 0) = 0 THEN '0' WHEN n_u < 5 THEN '1-4'
                 WHEN n_u < 20 THEN '5-19' WHEN n_u < 100 THEN '20-99' ELSE '100+' END AS activity
  FROM pred
)
SELECT 'baseline' AS model, activity, count(*) AS n, sqrt(avg(power(baseline - stars, 2))) AS rmse
FROM banded GROUP BY activity
UNION ALL
SELECT 'item_cf', activity, count(*), sqrt(avg(power(score - stars, 2))) FROM banded GROUP BY activity"""

CANDIDATES_CTE = """
seeds AS (SELECT user_id, business_id AS seed_id FROM train WHERE stars >= 4),
cand_all AS (
  SELECT s.user_id, nb.neighbor_id AS business_id, round(sum(nb.similarity), 9) AS strength
  FROM seeds s JOIN nb ON nb.business_id = s.seed_id AND nb.rank <= 20
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.business_id = nb.neighbor_id)
  GROUP BY s.user_id, nb.neighbor_id
),
cand AS (
  SELECT user_id, business_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY strength DESC, business_id) AS rn
    FROM cand_all) c WHERE rn <= 50
)"""

RECOMMEND_TOP_N_SQL = f"""WITH {RATINGS_CTE},{similarity_cte()},{CANDIDATES_CTE},{cf_cte('cand')}
SELECT user_id, business_id, score, rank FROM (
  SELECT user_id, business_id, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, business_id) AS INT) AS rank
  FROM pred) r WHERE rank <= 10"""


# ---------------------------------------------------------------- jobs

def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_ratings(Tables(spark, data_dir).reviews)


def build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, business) from the review log, with its split."""
    return ratings_table(spark, data_dir)


class CFModel:
    """Training ratings with their means, similarity and neighbor lists.

    The ratings are written once and read back, so the similarity job, the
    neighbor ranking and every scoring join start from the same files rather
    than re-running the review aggregation.
    """

    def __init__(self, spark: SparkSession, train: DataFrame, min_common: int = cf.DEFAULT_MIN_COMMON,
                 max_items_per_user: int = cf.DEFAULT_MAX_ITEMS_PER_USER,
                 top_k: int = cf.DEFAULT_TOP_K_NEIGHBORS, persist_dir: str | None = None,
                 similarity: DataFrame | None = None, neighbors: DataFrame | None = None):
        """Fit on ``train``, or wrap stored ``similarity`` and ``neighbors`` tables."""
        self.spark = spark
        self.train = train
        self.means = cf.train_means(train)
        if similarity is None:
            similarity = cf.item_similarity(train, min_common, max_items_per_user)
            if persist_dir:
                similarity = materialize(similarity, f"{persist_dir}/similarity")
        self.similarity = similarity
        if neighbors is None:
            neighbors = cf.similar_businesses(similarity, top_k)
            if persist_dir:
                neighbors = materialize(neighbors, f"{persist_dir}/neighbors")
        self.neighbors = neighbors

    def predict(self, pairs: DataFrame, k: int = cf.DEFAULT_K, keep: tuple[str, ...] = (),
                history_first: bool = False) -> DataFrame:
        return cf.predict_item_cf(pairs, self.train, self.neighbors, self.means, k, keep, history_first)


def _train_from_dir(spark: SparkSession, data_dir: str, scratch: str) -> tuple[DataFrame, DataFrame]:
    """(training rows, all ratings) of a data folder, the ratings written once under ``scratch``."""
    ratings = materialize(ratings_table(spark, data_dir), f"{scratch}/ratings")
    return R.train_rows(ratings), ratings


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson similarity of business pairs over common raters in training."""
    return cf.item_similarity(R.train_rows(ratings_table(spark, data_dir)))


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-200 positively correlated neighbors of each business."""
    return cf.similar_businesses(item_similarity(spark, data_dir))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and bias baseline for the requested pairs."""
    train = R.train_rows(ratings_table(spark, data_dir))
    pairs = R.distinct_pairs(Tables(spark, data_dir).pairs)
    return cf.baseline_predictions(pairs, cf.train_means(train))


def cf_model(spark: SparkSession, data_dir: str, name: str) -> tuple[CFModel, DataFrame]:
    scratch = run_dir(spark, name)
    train, ratings = _train_from_dir(spark, data_dir, scratch)
    return CFModel(spark, train, persist_dir=scratch), ratings


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-CF score and neighbor count for each distinct requested pair."""
    model, _ = cf_model(spark, data_dir, "predict_item_cf")
    pairs = R.distinct_pairs(Tables(spark, data_dir).pairs)
    return model.predict(pairs).select("user_id", "business_id", "score", "n_neighbors")


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-n unseen businesses per user by item-CF score, written as a table."""
    scratch = run_dir(spark, "recommend_top_n")
    train, _ = _train_from_dir(spark, data_dir, scratch)
    model = CFModel(spark, train, persist_dir=scratch)
    recs = cf.recommend_top_n(model.train, model.neighbors, n=n, means=model.means)
    return materialize(recs, f"{scratch}/recommendations")


def _cf_test_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model, ratings = cf_model(spark, data_dir, name)
    truth = R.test_rows(ratings).select("user_id", "business_id", "stars")
    scored = model.predict(truth, keep=("stars",))
    return (scored.join(model.means.users.select("user_id", "n_u"), "user_id", "left")
            .withColumn("global_mean", F.lit(model.means.mu).cast("double")))


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the global mean, the bias baseline and item CF."""
    scored = _cf_test_scores(spark, data_dir, "evaluate_rmse")
    longf = long_scores(scored, {"global_mean": "global_mean", "baseline": "baseline", "item_cf": "score"})
    return rmse_table(longf)


def activity_band(n_col) -> F.Column:
    n = F.coalesce(F.col(n_col), F.lit(0))
    return (F.when(n == 0, "0").when(n < 5, "1-4").when(n < 20, "5-19")
            .when(n < 100, "20-99").otherwise("100+"))


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of baseline and item CF by the user's number of train ratings."""
    scored = _cf_test_scores(spark, data_dir, "rmse_by_user_activity").withColumn(
        "activity", activity_band("n_u"))
    longf = long_scores(scored, {"baseline": "baseline", "item_cf": "score"},
                        keys=("user_id", "business_id", "stars", "activity"))
    return rmse_table(longf, ("model", "activity")).select("model", "activity", "n", "rmse")


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs with similar sets of training raters, with their Jaccard similarity estimated by MinHash."""
    from ratingflow.operators.minhash import approx_item_similarity as minhash_similarity
    return minhash_similarity(R.train_rows(ratings_table(spark, data_dir)))
