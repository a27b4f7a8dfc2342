"""Streaming jobs end with the same tables as their batch counterparts."""

from __future__ import annotations

from ratingflow.operators import ratings as R
from ratingflow.plans import feed, models
from ratingflow.streaming import jobs as J
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_business_rating_stats(spark):
    d = data_dir("odd")
    assert_same_rows(J.stream_business_rating_stats(spark, d), duck(d), J.STREAM_BUSINESS_RATING_STATS_SQL)


def test_score_band_counts(spark):
    d = data_dir("sf0.01")
    assert_same_rows(J.stream_score_band_counts(spark, d), duck(d), J.STREAM_SCORE_BAND_COUNTS_SQL)


def test_ingest_stream_equals_batch_merge(spark):
    d = data_dir("odd")
    assert _rows(J.stream_ingest_review_feed(spark, d)) == _rows(feed.merged_reviews_from_table(spark, d))


def test_ratings_upsert_equals_rebuild(spark):
    d = data_dir("odd")
    want = R.build_ratings(feed.merged_reviews_from_table(spark, d))
    assert _rows(J.stream_ratings_upsert(spark, d), R.RATING_COLUMNS) == _rows(want, R.RATING_COLUMNS)


def test_score_requests_stream_equals_batch(spark):
    d = data_dir("sf0.01")
    assert _rows(J.stream_score_requests(spark, d)) == _rows(models.score_requests_item_cf(spark, d))


def test_stopped_batch_leaves_no_stale_rating(spark, tmp_path, monkeypatch):
    """A stop between the two published tables of a batch: the replay still replaces the old pair's rating."""
    import datetime as dt

    from ratingflow.plans.store import TableStore
    from ratingflow.streaming.jobs import ratings_upsert_stream

    when = dt.datetime(2024, 1, 1)
    schema = "review_id string, user_id string, business_id string, stars double, review_date date, loaded_at timestamp_ntz"
    feed = "line_id long, arrived_at timestamp_ntz, line string"
    spark.createDataFrame([("r", "u", "b1", 4.0, when.date(), when)], schema).write.parquet(str(tmp_path / "reviews"))
    spark.createDataFrame([], feed).write.parquet(str(tmp_path / "feed"))

    def run():
        return ratings_upsert_stream(spark, str(tmp_path / "reviews"), spark.read.parquet(str(tmp_path / "reviews")).schema,
                                     str(tmp_path / "feed"), spark.read.schema(feed).parquet(str(tmp_path / "feed")).schema,
                                     str(tmp_path / "state"))

    assert [r["business_id"] for r in run().collect()] == ["b1"]
    # A made-up edit moves the review to another business.
    line = ('{"review_id":"r","user_id":"u","business_id":"b2","stars":2.0,"useful":0,"funny":0,"cool":0,'
            '"text":"t","date":"2024-02-01 00:00:00"}')
    spark.createDataFrame([(1, when, line)], feed).write.mode("append").parquet(str(tmp_path / "feed"))
    publish = TableStore.publish

    def stop_before_ratings(self, name, df, batch_id=None):
        if name == "ratings":
            raise RuntimeError("stopped")
        return publish(self, name, df, batch_id)

    monkeypatch.setattr(TableStore, "publish", stop_before_ratings)
    try:
        run()
    except Exception:
        pass
    monkeypatch.setattr(TableStore, "publish", publish)
    assert [r["business_id"] for r in run().collect()] == ["b2"]


def test_late_reviews_and_half_hour_zones_change_nothing(spark, tmp_path):
    import datetime as dt

    from ratingflow.streaming.jobs import business_rating_stats_stream, score_band_counts_stream

    schema = "review_id string, business_id string, stars double, loaded_at timestamp_ntz"
    for i, day in enumerate((20, 1, 10, 1)):  # one file per batch, far out of order, the last a repeat
        spark.createDataFrame([(f"r{day}", "b", 4.0, dt.datetime(2024, 1, day))], schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "reviews"))
    stats = business_rating_stats_stream(spark, str(tmp_path / "reviews"), spark.read.parquet(str(tmp_path / "reviews")).schema,
                                         str(tmp_path / "stats"), max_files=1)
    assert [r["n_reviews"] for r in stats.collect()] == [3]

    payloads = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 45), '{"score": 4}')], "served_at timestamp_ntz, payload string")
    payloads.write.parquet(str(tmp_path / "payloads"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = score_band_counts_stream(spark, str(tmp_path / "payloads"), payloads.schema, str(tmp_path / "bands")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["window_start"], r["window_end"]) for r in rows] == [(dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 11))]
