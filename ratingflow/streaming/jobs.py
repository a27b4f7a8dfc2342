"""Structured Streaming jobs over arriving reviews, feed lines, payloads and requests.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder, and writes through an exactly-once ``foreachBatch`` sink
(``BatchLog``, a ``BucketTable`` or a versioned ``TableStore`` keyed by batch id), so a stop and
restart neither loses nor repeats work.  Results never depend on how the
input is cut into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.functions.exprs import valid_stars
from ratingflow.operators import catalog as C, feed as FD, ratings as R, scores as S
from ratingflow.operators.refresh import touched_pairs
from ratingflow.plans.models import answer_requests
from ratingflow.plans.recommender import CFModel
from ratingflow.plans.scores import PARSED_CTE
from ratingflow.plans.store import TableStore
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.tables import table_path
from ratingflow.streaming.buckets import BucketTable
from ratingflow.streaming.sinks import BatchLog, run_available


def source(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A parquet file stream over a landing folder, or over one table file.

    The file source treats a plain path as a folder; a single ``*.parquet``
    table file is therefore named by a glob that matches just that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        p = p[: -len(".parquet")] + "[.]parquet"
    return reader.parquet(p)


# ---------------------------------------------------------------- rating stats

STATS_SCHEMA = "business_id STRING, n_reviews BIGINT, sum_stars DOUBLE, last_loaded_at TIMESTAMP_NTZ"


def business_rating_stats_stream(spark: SparkSession, reviews_path: str, schema: StructType, root: str,
                                 max_files: int | None = None) -> DataFrame:
    """Per-business review count, mean stars and latest load time, each review counted once.

    The stream remembers every review_id, so reviews count once in whatever
    order and however late they arrive, and is then aggregated per business in
    update mode.  ``build_session`` keeps this state in RocksDB, on disk.  Each
    batch's updated running totals replace those keys in a bucketed table, of
    which only the touched buckets are rewritten.
    """
    stats = BucketTable(spark, f"{root}/stats", ["business_id"], STATS_SCHEMA)
    stream = (source(spark, reviews_path, schema, max_files)
              .where(F.col("business_id").isNotNull() & valid_stars("stars"))
              .dropDuplicates(["review_id"])
              .groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("sum_stars"),
                   F.max("loaded_at").alias("last_loaded_at")))

    q = (stream.writeStream.outputMode("update").foreachBatch(stats.upsert)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return stats.read().select("business_id", "n_reviews", (F.col("sum_stars") / F.col("n_reviews")).alias("mean_stars"),
                        "last_loaded_at")


# ---------------------------------------------------------------- feed ingest

def _feed_latest_schema(spark: SparkSession) -> StructType:
    return StructType.fromDDL(
        "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, useful BIGINT, funny BIGINT, "
        "cool BIGINT, text STRING, review_date DATE, arrived_at TIMESTAMP_NTZ, line_id BIGINT")


def _versions_with_order(versions: DataFrame) -> DataFrame:
    return versions.select(*FD.REVIEW_COLUMNS, "arrived_at", "line_id")


def _latest_with_order(versions: DataFrame) -> DataFrame:
    order = F.struct("arrived_at", "line_id", *[F.col(c) for c in FD.REVIEW_COLUMNS[1:]])
    return (versions.groupBy("review_id").agg(F.max(order).alias("v"))
            .select("review_id", *[F.col(f"v.{c}").alias(c) for c in FD.REVIEW_COLUMNS[1:]],
                    F.col("v.arrived_at").alias("arrived_at"), F.col("v.line_id").alias("line_id")))


def ingest_feed_stream(spark: SparkSession, dump: DataFrame, feed_path: str, feed_schema: StructType,
                       root: str, max_files: int | None = None) -> DataFrame:
    """Upsert valid feed lines into the review table as they arrive; quarantine the rest.

    The store keeps the latest feed version of every fed review_id; each
    batch publishes a new version of it, tagged with the batch id.  The
    review table, the dump with those versions upserted, is published as
    ``reviews`` in the same store.
    """
    store = TableStore(spark, f"{root}/store")
    log = BatchLog(spark, f"{root}/sink")

    def process(batch: DataFrame, batch_id: int) -> None:
        if store.last_batch("feed_latest") >= batch_id:
            return
        parsed = FD.parse_feed(batch)
        log.write("quarantine", FD.quarantine(parsed), batch_id)
        current = (store.read("feed_latest") if store.has("feed_latest")
                   else spark.createDataFrame([], _feed_latest_schema(spark)))
        upd = _latest_with_order(current.unionByName(_versions_with_order(FD.feed_versions(parsed))))
        store.publish("feed_latest", upd, batch_id)

    run_available(source(spark, feed_path, feed_schema, max_files), process, f"{root}/checkpoint", "ingest_feed")
    latest = (store.read("feed_latest") if store.has("feed_latest")
              else spark.createDataFrame([], _feed_latest_schema(spark)))
    return store.publish("reviews", FD.merge_reviews(dump, latest.select(*FD.REVIEW_COLUMNS)))


# ---------------------------------------------------------------- ratings upsert

VERSION_SCHEMA = ("review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, review_date DATE, "
                  "kind INT, arrived_at TIMESTAMP_NTZ, line_id BIGINT")


def _upsert_versions(current: DataFrame, arriving: DataFrame) -> DataFrame:
    order = F.struct("kind", "arrived_at", "line_id", "user_id", "business_id", "stars", "review_date")
    return (current.unionByName(arriving).groupBy("review_id").agg(F.max(order).alias("v"))
            .select("review_id", "v.user_id", "v.business_id", "v.stars", "v.review_date", "v.kind",
                    "v.arrived_at", "v.line_id"))


# The dump stream runs before the feed stream; tags order their batches in one store.
DUMP_STREAM, FEED_STREAM = 0, 1


def _batch_tag(stream: int, batch_id: int) -> int:
    return (stream << 40) + batch_id


def ratings_upsert_stream(spark: SparkSession, reviews_path: str, reviews_schema: StructType,
                          feed_path: str, feed_schema: StructType, root: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep one rating per pair up to date as dump rows and then feed lines arrive.

    Each batch upserts the latest version per review_id (any feed version
    beats a dump row; feed versions by arrival, then line_id), rebuilds the
    ratings of the pairs it touches, and publishes both tables.  A batch counts
    as done once its ratings are published: a stop between the two leaves
    versions that nobody reads, and the replay starts from those that belong
    to the last published ratings.
    """
    store = TableStore(spark, f"{root}/store")

    def apply(arriving: DataFrame, batch_tag: int) -> None:
        if store.last_batch("ratings") >= batch_tag:
            return
        done = store.last_batch("ratings")
        versions = store.read("versions", done) if done >= 0 else spark.createDataFrame([], VERSION_SCHEMA)
        ratings = (store.read("ratings") if store.has("ratings")
                   else spark.createDataFrame([], "user_id string, business_id string, stars double, "
                                              "review_date date, review_id string, bucket string, split string"))
        # A replayed batch writes a fresh folder; an unfinished one is never read.
        arriving = materialize(arriving, f"{root}/arriving/{batch_tag}-{uuid.uuid4().hex[:8]}")
        touched = touched_pairs(versions, arriving)
        new_versions = _upsert_versions(versions, arriving)
        v_path = store.publish("versions", new_versions, batch_tag)
        rebuilt = R.build_ratings(v_path.join(touched, ["user_id", "business_id"], "left_semi"))
        store.publish("ratings", ratings.join(touched, ["user_id", "business_id"], "left_anti").unionByName(rebuilt),
                      batch_tag)

    def dump_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("review_id", "user_id", "business_id", "stars", "review_date",
                            F.lit(0).alias("kind"), F.col("loaded_at").alias("arrived_at"),
                            F.lit(None).cast("long").alias("line_id"))
        apply(rows, _batch_tag(DUMP_STREAM, batch_id))

    def feed_batch(batch: DataFrame, batch_id: int) -> None:
        v = FD.feed_versions(FD.parse_feed(batch))
        rows = v.select("review_id", "user_id", "business_id", "stars", "review_date",
                        F.lit(1).alias("kind"), "arrived_at", "line_id")
        apply(rows, _batch_tag(FEED_STREAM, batch_id))

    run_available(source(spark, reviews_path, reviews_schema, max_files), dump_batch,
                  f"{root}/checkpoint_reviews", "ratings_from_reviews")
    run_available(source(spark, feed_path, feed_schema, max_files), feed_batch,
                  f"{root}/checkpoint_feed", "ratings_from_feed")
    return store.read("ratings").select(*R.RATING_COLUMNS)


# ---------------------------------------------------------------- payload bands

BAND_COUNT_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, band STRING, n_payloads BIGINT"
BAND_COUNT_COLUMNS = ["window_start", "window_end", "band", "n_payloads"]


def score_band_counts_stream(spark: SparkSession, payloads_path: str, schema: StructType, root: str,
                             max_files: int | None = None) -> DataFrame:
    """Served scores per hour of served_at and band, however late the payloads arrive.

    The state is one count per hour and band.  Each batch's updated counts
    replace those keys in a bucketed table.  Hours are cut from served_at as
    it is written, so no time zone moves them.
    """
    table = BucketTable(spark, f"{root}/band_counts", ["window_start", "band"], BAND_COUNT_SCHEMA)
    stream = source(spark, payloads_path, schema, max_files)
    hour = F.col("served_at") - F.make_dt_interval(mins=F.minute("served_at"), secs=F.expr("extract(SECOND FROM served_at)"))
    counts = (stream.select(hour.alias("window_start"), S.band_or_unscored_from_payload("payload").alias("band"))
              .groupBy("window_start", "band").agg(F.count(F.lit(1)).alias("n_payloads"))
              .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")).select(*BAND_COUNT_COLUMNS))

    q = (counts.writeStream.outputMode("update").foreachBatch(table.upsert)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read().select(*BAND_COUNT_COLUMNS)


# ---------------------------------------------------------------- score requests

ANSWER_SCHEMA = ("request_id BIGINT, user_id STRING, business_id STRING, score DOUBLE, n_neighbors INT, "
                 "pct INT, band STRING, rating DOUBLE, payload STRING")


def score_requests_stream(spark: SparkSession, requests_path: str, schema: StructType, users: DataFrame,
                          businesses: DataFrame, model: CFModel, root: str,
                          max_files: int | None = None) -> DataFrame:
    """Answer score requests as they arrive against catalogs and a CF model fixed beforehand."""
    log = BatchLog(spark, f"{root}/sink")
    run = uuid.uuid4().hex[:8]  # a restart with the same root takes new folders
    up = materialize(C.positions(users, "user_id"), f"{root}/user_positions-{run}")
    bp = materialize(C.positions(businesses, "business_id"), f"{root}/business_positions-{run}")

    def process(batch: DataFrame, batch_id: int) -> None:
        resolved = C.resolve_pairs(batch, up, bp).select("request_id", "user_id", "business_id")
        log.write("answers", answer_requests(resolved, model), batch_id)

    run_available(source(spark, requests_path, schema, max_files), process, f"{root}/checkpoint", "score_requests")
    return log.read("answers", ANSWER_SCHEMA)


# ---------------------------------------------------------------- jobs over a data folder

def _schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return spark.read.parquet(table_path(data_dir, name)).schema


def stream_business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_rating_stats_stream(spark, table_path(data_dir, "reviews"), _schema(spark, data_dir, "reviews"),
                                        run_dir(spark, "stream_business_rating_stats"))


def stream_ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    dump = spark.read.parquet(table_path(data_dir, "reviews"))
    return ingest_feed_stream(spark, dump, table_path(data_dir, "review_feed"),
                              _schema(spark, data_dir, "review_feed"), run_dir(spark, "stream_ingest_review_feed"))


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_upsert_stream(spark, table_path(data_dir, "reviews"), _schema(spark, data_dir, "reviews"),
                                 table_path(data_dir, "review_feed"), _schema(spark, data_dir, "review_feed"),
                                 run_dir(spark, "stream_ratings_upsert"))


def stream_score_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_band_counts_stream(spark, table_path(data_dir, "score_payloads"),
                                    _schema(spark, data_dir, "score_payloads"),
                                    run_dir(spark, "stream_score_band_counts"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_score_requests")
    reviews = spark.read.parquet(table_path(data_dir, "reviews"))
    ratings = materialize(R.build_ratings(reviews), f"{root}/ratings")
    model = CFModel(spark, R.train_rows(ratings), persist_dir=root)
    return score_requests_stream(spark, table_path(data_dir, "score_requests"),
                                 _schema(spark, data_dir, "score_requests"),
                                 spark.read.parquet(table_path(data_dir, "users")),
                                 spark.read.parquet(table_path(data_dir, "businesses")), model, root)


# ---------------------------------------------------------------- SQL statements (DuckDB)

STREAM_BUSINESS_RATING_STATS_SQL = """
SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM reviews) d
WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY business_id"""

STREAM_SCORE_BAND_COUNTS_SQL = f"""WITH {PARSED_CTE}
SELECT date_trunc('hour', served_at) AS window_start,
       date_trunc('hour', served_at) + INTERVAL 1 HOUR AS window_end,
       coalesce(band, 'unscored') AS band, count(*) AS n_payloads
FROM banded GROUP BY 1, 2, 3"""
