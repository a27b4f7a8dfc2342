"""Jobs that publish and measure the suggestion lists users see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import catalog as C, cf, ratings as R, suggestions as G
from ratingflow.plans.catalog import BUSINESS_PROFILES_SQL
from ratingflow.plans.models import artifacts, recommend_top_n_hybrid
from ratingflow.plans.recommender import CANDIDATES_CTE, RATINGS_CTE, cf_cte, cf_model, similarity_cte
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.json_files import JSON_OPTIONS
from ratingflow.sources.tables import Tables


def publish_recommendations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ten suggested businesses for every catalog user, ready to display.

    Users with few or no personal recommendations get popular businesses they
    have not rated.  Each user's list is also written as one JSON record under
    ``out/json``.
    """
    t = Tables(spark, data_dir)
    base = out or run_dir(spark, "published_recommendations")
    model, _ = cf_model(spark, data_dir, "publish_recommendations")
    recs = materialize(cf.recommend_top_n(model.train, model.neighbors, means=model.means), f"{base}/recommended")
    cards = C.business_profiles(t.businesses).select("business_id", "image", "name", "location")
    lists = G.suggestion_lists(t.users, recs, model.train, t.businesses).join(cards, "business_id")
    table = materialize(lists.select("user_id", "slot", "business_id", "source", "image", "name", "location"),
                        f"{base}/table")
    card = F.struct("slot", "business_id", "source", "image", "name", "location")
    (table.groupBy("user_id").agg(F.sort_array(F.collect_list(card)).alias("businesses"))
     .write.options(**JSON_OPTIONS).json(f"{base}/json"))
    return table


def evaluate_recommendations(spark: SparkSession, data_dir: str, n: int = G.LIST_LENGTH) -> DataFrame:
    """How well item-CF, hybrid and popularity lists find the businesses users rated 4 or more in the test split."""
    a = artifacts(spark, data_dir)
    base = run_dir(spark, "evaluate_recommendations")
    truth = materialize(R.test_rows(a.ratings).where(F.col("stars") >= 4).select("user_id", "business_id"),
                        f"{base}/truth")
    wanted = truth.select("user_id").distinct().withColumn("n_open", F.lit(n))
    rated = a.train.select("user_id", "business_id")
    popular = G.popular_picks(wanted, rated.join(wanted, "user_id", "left_semi"),
                              G.popularity(a.train, rated.select("business_id").distinct()), n)
    candidates = a.candidates()
    by_model = {
        "item_cf": cf.recommend_top_n(a.train, a.cf.neighbors, n=n, means=a.cf.means, candidates=candidates),
        "hybrid": recommend_top_n_hybrid(spark, data_dir, n, candidates),
        "popular": popular.withColumn("rank", F.col("pick") + 1),
    }
    lists = None
    for model, rows in by_model.items():
        rows = rows.select(F.lit(model).alias("model"), "user_id", "business_id", "rank")
        lists = rows if lists is None else lists.unionByName(rows)
    return G.list_accuracy(materialize(lists, f"{base}/lists"), truth, list(by_model), n)


# ------------------------------------------------------------ SQL statements (DuckDB)

_RECOMMENDED_CTE = f"""{RATINGS_CTE},{similarity_cte()},{CANDIDATES_CTE},{cf_cte('cand')},
recs AS (
  SELECT * FROM (
    SELECT user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, business_id) AS rank
    FROM pred) r WHERE rank <= 10)"""

PUBLISH_RECOMMENDATIONS_SQL = f"""WITH {_RECOMMENDED_CTE},
profiles AS ({BUSINESS_PROFILES_SQL}),
popular AS (
  SELECT b.business_id, row_number() OVER (ORDER BY count(t.user_id) DESC, b.business_id) AS place
  FROM businesses b LEFT JOIN train t ON t.business_id = b.business_id GROUP BY b.business_id),
offered AS (
  SELECT user_id, business_id, 'personal' AS source, rank AS place FROM recs
  WHERE user_id IN (SELECT user_id FROM users) AND business_id IN (SELECT business_id FROM businesses)
  UNION ALL
  SELECT u.user_id, p.business_id, 'popular', p.place FROM users u CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.business_id = p.business_id)
    AND NOT EXISTS (SELECT 1 FROM recs r WHERE r.user_id = u.user_id AND r.business_id = p.business_id)),
slots AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY source, place) AS INT) AS slot FROM offered)
SELECT s.user_id, s.slot, s.business_id, s.source, p.image, p.name, p.location
FROM slots s JOIN profiles p ON p.business_id = s.business_id WHERE slot <= 10"""

#: The rows 'item_cf' and 'popular' of evaluate_recommendations; the hybrid's lists are learned.
FIXED_LIST_ACCURACY_SQL = f"""WITH {_RECOMMENDED_CTE},
truth AS (SELECT user_id, business_id FROM ratings WHERE split = 'test' AND stars >= 4),
sizes AS (SELECT user_id, count(*) AS n_liked FROM truth GROUP BY user_id),
popular AS (SELECT business_id, count(*) AS n FROM train GROUP BY business_id),
lists AS (
  SELECT 'item_cf' AS model, user_id, business_id, rank FROM recs WHERE user_id IN (SELECT user_id FROM sizes)
  UNION ALL
  SELECT * FROM (
    SELECT 'popular', s.user_id, p.business_id,
           row_number() OVER (PARTITION BY s.user_id ORDER BY p.n DESC, p.business_id) AS rank
    FROM sizes s CROSS JOIN popular p
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = s.user_id AND t.business_id = p.business_id)) x
  WHERE rank <= 10),
found AS (
  SELECT l.model, l.user_id, count(*) AS n_found, sum(1 / log2(l.rank + 1)) AS gain
  FROM lists l JOIN truth t ON t.user_id = l.user_id AND t.business_id = l.business_id GROUP BY 1, 2),
scored AS (
  SELECT f.model, 1 AS hit, n_found / n_liked AS recall,
         gain / (SELECT sum(1 / log2(r + 1)) FROM range(1, 11) q(r) WHERE r <= n_liked) AS ndcg
  FROM found f JOIN sizes s ON s.user_id = f.user_id),
reach AS (SELECT model, count(DISTINCT user_id) AS n_listed, count(DISTINCT business_id) AS n_businesses
          FROM lists GROUP BY model)
SELECT m.model, (SELECT count(*) FROM sizes) AS n_users, coalesce(any_value(n_listed), 0) AS n_listed,
       coalesce(any_value(n_businesses), 0) AS n_businesses,
       coalesce(sum(hit), 0) / nullif((SELECT count(*) FROM sizes), 0) AS hit_rate,
       coalesce(sum(recall), 0) / nullif((SELECT count(*) FROM sizes), 0) AS recall,
       coalesce(sum(ndcg), 0) / nullif((SELECT count(*) FROM sizes), 0) AS ndcg
FROM (VALUES ('item_cf'), ('popular')) m(model)
LEFT JOIN reach ON reach.model = m.model LEFT JOIN scored ON scored.model = m.model GROUP BY m.model"""
