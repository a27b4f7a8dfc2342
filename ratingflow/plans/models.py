"""Training and scoring jobs of the feature model and the hybrid.

``RecommenderArtifacts`` is the offline training job: from the review log
and catalogs it writes the ratings table with its split, the similarity and
neighbor tables, the feature table, the boosted model and the blend weight
into one shared folder.  Scoring jobs load those artifacts; within one
process the artifacts built for a data folder are reused.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.operators import boosted as B, catalog as C, cf, features as FT, hybrid as H
from ratingflow.operators import ratings as R, scores as S
from ratingflow.operators.evaluate import compare_to_reference, long_scores, rmse_table
from ratingflow.plans.catalog import POSITIONS_CTE as _POSITIONS_CTE
from ratingflow.plans.parallel import side_by_side
from ratingflow.plans.quality import MEMBER_DATE_CTE as _MEMBER_DATE_CTE
from ratingflow.plans.recommender import RATINGS_CTE as _RATINGS_CTE
from ratingflow.plans.recommender import CFModel
from ratingflow.plans.recommender import cf_cte as _cf_cte
from ratingflow.plans.recommender import similarity_cte as _similarity_cte
from ratingflow.plans.store import TableStore
from ratingflow.plans.workspace import materialize, run_dir, shared_root
from ratingflow.sources.tables import Tables, load

MODELS = ("global_mean", "baseline", "item_cf", "boosted", "hybrid")
_BUILT: dict[tuple, str] = {}


def _rating_rows(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "business_id", "stars", "bucket", "split")


class RecommenderArtifacts:
    """Fitted CF tables, features, boosted model and blend weight for one review log."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, build: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.root = root or run_dir(spark, "recommender")
        self.store = TableStore(spark, self.root)
        if build:
            self._build()
        else:
            self._load()

    # ------------------------------------------------------------ training
    def _build(self) -> None:
        t = self.tables
        self.ratings = self.store.publish("ratings", R.build_ratings(t.reviews))
        self.train = R.train_rows(self.ratings)
        # The blend weight has models of its own, fitted on fewer rows; most co-ratings count for both.
        sums = cf.pair_sums_by_model(self.train, [F.lit(True), R.outside_validation()])
        both = materialize(cf.pearson_from_sums(sums, key_cols=("model",)),
                           f"{run_dir(self.spark, 'similarities')}/similarities")
        main, alpha = [both.where(F.col("model") == m).drop("model") for m in range(2)]
        _, self.alpha_table = side_by_side(self.spark, [
            partial(self._fit_models, main),
            lambda: self.store.publish("alpha", fit_hybrid_alpha_table(self.spark, self.ratings, t, alpha))])
        self.alpha = float(self.alpha_table.first()["alpha"])

    def _fit_models(self, similarity: DataFrame) -> None:
        t = self.tables
        sim = self.store.publish("similarity", similarity)
        self.cf = CFModel(self.spark, self.train, similarity=sim,
                          neighbors=self.store.publish("neighbors", cf.similar_businesses(sim)))
        self.mu = self.cf.means.mu
        feats = FT.pair_features(_rating_rows(self.ratings), self.train, t.users, t.businesses, self.mu)
        self.features = self.store.publish("features", feats)
        self.model = B.train_boosted(self.features.where(F.col("split") == "train"))
        self.model_path = f"{self.root}/boosted_model"
        B.save(self.model, self.model_path)

    def _load(self) -> None:
        self.ratings = self.store.read("ratings")
        self.train = R.train_rows(self.ratings)
        self.cf = CFModel(self.spark, self.train, similarity=self.store.read("similarity"),
                          neighbors=self.store.read("neighbors"))
        self.mu = self.cf.means.mu
        self.features = self.store.read("features")
        self.model_path = f"{self.root}/boosted_model"
        self.model = B.load(self.model_path)
        self.alpha_table = self.store.read("alpha")
        self.alpha = float(self.alpha_table.first()["alpha"])

    # ------------------------------------------------------------ scoring
    def pair_features(self, pairs: DataFrame) -> DataFrame:
        t = self.tables
        return FT.pair_features(pairs.select("user_id", "business_id"), self.train, t.users, t.businesses, self.mu)

    def predict_boosted(self, pairs: DataFrame) -> DataFrame:
        return B.predict_boosted(self.model, self.pair_features(pairs))

    def candidates(self) -> DataFrame:
        """Every user's unseen businesses to score, stored because scoring reads them more than once."""
        found = cf.candidate_strengths(self.train, self.cf.neighbors).select("user_id", "business_id")
        return materialize(found, f"{run_dir(self.spark, 'candidates')}/candidates")

    def predict_hybrid(self, pairs: DataFrame, history_first: bool = False) -> DataFrame:
        """cf, n_neighbors, boosted and the blended score for distinct pairs."""
        cfp = self.cf.predict(pairs.select("user_id", "business_id"), history_first=history_first).select(
            "user_id", "business_id", F.col("score").alias("cf"), "n_neighbors")
        bst = self.predict_boosted(pairs).select("user_id", "business_id", F.col("score").alias("boosted"))
        return H.blend(cfp.join(bst, ["user_id", "business_id"]), self.alpha).select(
            "user_id", "business_id", "cf", "n_neighbors", "boosted", "score")

    def compare_models(self, reference: str = "item_cf") -> DataFrame:
        truth = R.test_rows(self.ratings).select("user_id", "business_id", "stars")
        cfp = self.cf.predict(truth, keep=("stars",))
        test_feats = self.features.where(F.col("split") == "test")
        bst = B.predict_boosted(self.model, test_feats).select("user_id", "business_id",
                                                               F.col("score").alias("boosted"))
        wide = (cfp.join(bst, ["user_id", "business_id"], "left")
                .withColumn("cf", F.col("score"))
                .withColumn("global_mean", F.lit(self.mu).cast("double")))
        wide = H.blend(wide.withColumnRenamed("score", "cf_score"), self.alpha).withColumnRenamed("score", "hybrid")
        longf = long_scores(wide, {"global_mean": "global_mean", "baseline": "baseline", "item_cf": "cf",
                                   "boosted": "boosted", "hybrid": "hybrid"})
        return compare_to_reference(rmse_table(longf), reference).select(
            "model", "n", "n_scored", "rmse", "reduction", "relative_reduction")


def fit_hybrid_alpha_table(spark: SparkSession, ratings: DataFrame, t: Tables, similarity: DataFrame) -> DataFrame:
    """Blend weight fitted on the validation slice with models fitted on the rest of training.

    ``similarity`` is that of businesses over the rest of training.
    """
    fit = R.fit_rows(ratings)
    val = R.validation_rows(ratings)
    cf_fit = CFModel(spark, fit, persist_dir=run_dir(spark, "alpha_neighbors"), similarity=similarity)
    relabeled = R.train_rows(ratings).select(
        "user_id", "business_id", "stars", "bucket",
        F.when(R.outside_validation(), "train").otherwise("test").alias("split"))
    feats = FT.pair_features(relabeled, fit, t.users, t.businesses, cf_fit.means.mu)
    feats = materialize(feats, f"{run_dir(spark, 'alpha_features')}/features")
    model = B.train_boosted(feats.where(F.col("split") == "train"))
    bst = B.predict_boosted(model, feats.where(F.col("split") == "test"), keep=("label",)).select(
        "user_id", "business_id", F.col("label").alias("stars"), F.col("score").alias("boosted"))
    cfp = cf_fit.predict(val.select("user_id", "business_id")).select(
        "user_id", "business_id", F.col("score").alias("cf"), "n_neighbors")
    return H.fit_alpha(bst.join(cfp, ["user_id", "business_id"]))


def _file_state(spark: SparkSession, data_dir: str, table: str) -> int:
    """A number that changes when a file of the table is added, removed or rewritten."""
    files = load(spark, data_dir, table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0] or 0


def _build_key(spark: SparkSession, data_dir: str) -> tuple:
    return (shared_root(spark), data_dir, *(_file_state(spark, data_dir, t) for t in ("reviews", "users", "businesses")))


def artifacts(spark: SparkSession, data_dir: str) -> RecommenderArtifacts:
    """Artifacts for ``data_dir``, trained once per process, shared folder and state of the input files."""
    key = _build_key(spark, data_dir)
    if key in _BUILT:
        return RecommenderArtifacts(spark, data_dir, _BUILT[key], build=False)
    a = RecommenderArtifacts(spark, data_dir)
    _BUILT[key] = a.root
    return a


# ------------------------------------------------------------ jobs

def user_features(spark: SparkSession, data_dir: str, as_of: str = FT.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.user_features(R.train_rows(R.build_ratings(t.reviews)), t.users, as_of)


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.business_features(R.train_rows(R.build_ratings(t.reviews)), t.businesses)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature row of every rating; training rows use out-of-fold statistics."""
    t = Tables(spark, data_dir)
    ratings = materialize(R.build_ratings(t.reviews), f"{run_dir(spark, 'pair_features')}/ratings")
    train = R.train_rows(ratings)
    mu = train.agg(F.avg("stars")).first()[0]
    return FT.pair_features(_rating_rows(ratings), train, t.users, t.businesses, mu)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the boosted model; the model is saved and reloaded."""
    a = artifacts(spark, data_dir)
    reloaded = B.load(a.model_path)
    return B.feature_importances(reloaded, spark)


def predict_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    a = artifacts(spark, data_dir)
    return a.predict_boosted(R.distinct_pairs(a.tables.pairs))


def fit_hybrid_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    return artifacts(spark, data_dir).alpha_table


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    a = artifacts(spark, data_dir)
    return a.predict_hybrid(R.distinct_pairs(a.tables.pairs))


def compare_models(spark: SparkSession, data_dir: str, reference: str = "item_cf") -> DataFrame:
    return artifacts(spark, data_dir).compare_models(reference)


def measure_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the boosted model with every input, and its rise when one group of inputs is left out."""
    a = artifacts(spark, data_dir)
    train = a.features.where(F.col("split") == "train")
    test = a.features.where(F.col("split") == "test")
    inputs_without = {left_out: [c for c in FT.FEATURE_COLUMNS if c not in group]
                      for left_out, group in FT.FEATURE_GROUPS.items()}
    fits = side_by_side(spark, [partial(B.train_boosted, train, inputs) for inputs in inputs_without.values()])
    squares = None
    for left_out, inputs, model in [("none", FT.FEATURE_COLUMNS, a.model),
                                    *zip(inputs_without, inputs_without.values(), fits)]:
        rows = B.predict_boosted(model, test, keep=("label",)).select(
            F.lit(left_out).alias("left_out"), F.lit(len(inputs)).alias("n_features"),
            F.pow(F.col("score") - F.col("label"), 2).alias("square"))
        squares = rows if squares is None else squares.unionByName(rows)
    errors = squares.groupBy("left_out", "n_features").agg(F.count(F.lit(1)).alias("n"),
                                                           F.sqrt(F.avg("square")).alias("rmse"))
    # One row per fit: the window over all of them is tiny.
    whole = F.max(F.when(F.col("left_out") == "none", F.col("rmse"))).over(Window.partitionBy())
    return errors.withColumn("rmse_increase", F.col("rmse") - whole)


def build_recommender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every artifact afresh, store it, and report test accuracy per model."""
    key = _build_key(spark, data_dir)
    a = RecommenderArtifacts(spark, data_dir)
    _BUILT[key] = a.root
    return a.compare_models()


def recommend_top_n_hybrid(spark: SparkSession, data_dir: str, n: int = 10,
                           candidates: DataFrame | None = None) -> DataFrame:
    """Top-n unseen businesses per user by hybrid score, written as a table.

    ``candidates`` are those of ``RecommenderArtifacts.candidates``, if they are at hand.
    """
    a = artifacts(spark, data_dir)
    scored = a.predict_hybrid(a.candidates() if candidates is None else candidates, history_first=True)
    return a.store.publish("recommendations_hybrid", cf.rank_recommendations(scored, n))


def _resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the requested pairs, stored because scoring reads them more than once."""
    t = Tables(spark, data_dir)
    up = C.positions(t.users, "user_id")
    bp = C.positions(t.businesses, "business_id")
    resolved = C.resolve_pairs(t.score_requests, up, bp).select("request_id", "user_id", "business_id")
    return materialize(resolved, f"{run_dir(spark, 'resolved_requests')}/requests")


def score_requests_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer score requests: resolve positions, score by item CF, add gauge values and payload."""
    scratch = run_dir(spark, "score_requests")
    t = Tables(spark, data_dir)
    ratings = materialize(R.build_ratings(t.reviews), f"{scratch}/ratings")
    model = CFModel(spark, R.train_rows(ratings), persist_dir=scratch)
    return answer_requests(_resolved_requests(spark, data_dir), model)


def answer_requests(resolved: DataFrame, model: CFModel) -> DataFrame:
    pairs = resolved.select("user_id", "business_id").distinct()
    scored = model.predict(pairs).select("user_id", "business_id", "score", "n_neighbors")
    out = S.add_gauge(resolved.join(scored, ["user_id", "business_id"]))
    return out.select("request_id", "user_id", "business_id", "score", "n_neighbors", "pct", "band", "rating",
                      F.to_json(F.struct("score")).alias("payload"))


def score_selected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score page job: resolve picks, score with the stored hybrid, add gauge and profiles."""
    a = artifacts(spark, data_dir)
    resolved = _resolved_requests(spark, data_dir)
    scored = a.predict_hybrid(resolved.select("user_id", "business_id").distinct()).select(
        "user_id", "business_id", "score")
    out = S.add_gauge(resolved.join(scored, ["user_id", "business_id"]))
    t = a.tables
    return S.with_profiles(out, t.users, t.businesses).select(
        "request_id", "user_id", "business_id", "score", "pct", "band", "rating", *S.report_columns())


# ------------------------------------------------------------ SQL statements (DuckDB)

_CATALOG_FEATURES_CTE = rf"""{_MEMBER_DATE_CTE},
ucat AS (
  SELECT u.user_id, u.review_count, u.average_stars, u.useful,
         CAST(datediff('day', coalesce(md.d1, md.d2, md.d3), DATE '2025-01-01') AS INT) AS days_member
  FROM users u JOIN md USING (user_id)
),
bcat AS (
  SELECT business_id, review_count, stars,
         CAST(coalesce(len(list_distinct(list_filter(list_transform(string_split(categories, ','),
              lambda e: lower(regexp_replace(e, '^\s+|\s+$', '', 'g'))), lambda e: e <> ''))), 0) AS INT) AS n_categories,
         hours IS NOT NULL AND struct_extract(hours, 'Saturday') IS NOT NULL
           AND struct_extract(hours, 'Saturday') <> '' AS has_saturday_hours
  FROM businesses
)"""

USER_FEATURES_SQL = f"""WITH {_RATINGS_CTE},{_CATALOG_FEATURES_CTE},
st AS (SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars, stddev_pop(stars) AS std_stars,
              min(stars) AS min_stars, max(stars) AS max_stars FROM train GROUP BY user_id)
SELECT coalesce(st.user_id, ucat.user_id) AS user_id, coalesce(n_ratings, 0) AS n_ratings, mean_stars,
       std_stars, min_stars, max_stars, review_count, average_stars, useful, days_member
FROM st FULL OUTER JOIN ucat ON st.user_id = ucat.user_id"""

BUSINESS_FEATURES_SQL = f"""WITH {_RATINGS_CTE},{_CATALOG_FEATURES_CTE},
st AS (SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars, stddev_pop(stars) AS std_stars,
              min(stars) AS min_stars, max(stars) AS max_stars FROM train GROUP BY business_id)
SELECT coalesce(st.business_id, bcat.business_id) AS business_id, coalesce(n_ratings, 0) AS n_ratings,
       mean_stars, std_stars, min_stars, max_stars, review_count, stars, n_categories, has_saturday_hours
FROM st FULL OUTER JOIN bcat ON st.business_id = bcat.business_id"""


def _side_stats(key: str, p: str) -> str:
    return f"""
{p}st AS (
  SELECT t.target, t.{key}, count(*) AS n, avg(x.stars) AS mean, stddev_pop(x.stars) AS std,
         min(x.stars) AS mn, max(x.stars) AS mx
  FROM (SELECT DISTINCT {key}, target FROM rws) t
  JOIN tr x ON x.{key} = t.{key} AND (t.target = -1 OR x.fold <> t.target)
  GROUP BY t.target, t.{key}
)"""


PAIR_FEATURES_SQL = f"""WITH {_RATINGS_CTE},{_CATALOG_FEATURES_CTE},
mu AS (SELECT avg(stars) AS mu FROM train),
tr AS (SELECT *, CAST(('0x' || bucket) AS INT) % 5 AS fold FROM train),
rws AS (SELECT user_id, business_id, split, CAST(('0x' || bucket) AS INT) % 5 AS fold, stars AS label,
               CASE WHEN split = 'train' THEN CAST(('0x' || bucket) AS INT) % 5 ELSE -1 END AS target
        FROM ratings),
{_side_stats('user_id', 'u')},
{_side_stats('business_id', 'b')}
SELECT r.user_id, r.business_id, r.split, CAST(r.fold AS INT) AS fold, r.label,
       coalesce(us.n, 0) AS u_n, coalesce(us.mean, mu.mu) AS u_mean, coalesce(us.std, 0) AS u_std,
       coalesce(us.mn, mu.mu) AS u_min, coalesce(us.mx, mu.mu) AS u_max,
       coalesce(uc.review_count, 0) AS u_review_count, coalesce(uc.average_stars, mu.mu) AS u_average_stars,
       coalesce(uc.useful, 0) AS u_useful, coalesce(uc.days_member, 0) AS u_days_member,
       coalesce(us.n, 0) = 0 AS u_missing,
       coalesce(bs.n, 0) AS b_n, coalesce(bs.mean, mu.mu) AS b_mean, coalesce(bs.std, 0) AS b_std,
       coalesce(bs.mn, mu.mu) AS b_min, coalesce(bs.mx, mu.mu) AS b_max,
       coalesce(bc.review_count, 0) AS b_review_count, coalesce(bc.stars, mu.mu) AS b_stars,
       coalesce(bc.n_categories, 0) AS b_n_categories, coalesce(bc.has_saturday_hours, false) AS b_has_saturday,
       coalesce(bs.n, 0) = 0 AS b_missing
FROM rws r CROSS JOIN mu
LEFT JOIN ust us ON us.user_id = r.user_id AND us.target = r.target
LEFT JOIN bst bs ON bs.business_id = r.business_id AND bs.target = r.target
LEFT JOIN ucat uc ON uc.user_id = r.user_id
LEFT JOIN bcat bc ON bc.business_id = r.business_id"""

SCORE_REQUESTS_ITEM_CF_SQL = f"""WITH {_RATINGS_CTE},{_similarity_cte()},{_POSITIONS_CTE},
res AS (
  SELECT q.request_id, u.user_id, b.business_id FROM score_requests q
  JOIN upos u ON u.position = q.user_index JOIN bpos b ON b.position = q.business_index
),
rq AS (SELECT DISTINCT user_id, business_id FROM res),
{_cf_cte('rq')},
g AS (SELECT res.request_id, res.user_id, res.business_id, p.score, p.n_neighbors,
             CAST(floor(p.score * 100 / 5 + 0.5) AS INT) AS pct
      FROM res JOIN pred p USING (user_id, business_id))
SELECT request_id, user_id, business_id, score, n_neighbors, pct,
       CASE WHEN pct < 33 THEN 'low' WHEN pct <= 65 THEN 'medium' ELSE 'high' END AS band,
       floor((pct + 1) / 2) / 10 AS rating
FROM g"""
