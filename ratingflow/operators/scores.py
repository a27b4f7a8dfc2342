"""Served scores: parsing payloads, gauge values and the score page content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import gauge_band, gauge_pct, gauge_rating
from ratingflow.functions.json_fields import field, number_or_numeric_text, parse_object

USER_REPORT_COLUMNS = ["name", "member_since", "review_count", "average_stars", "useful", "image"]
BUSINESS_REPORT_COLUMNS = ["name", "address", "city", "state", "categories", "review_count",
                           "stars", "image"]


def score_from_payload(payload) -> F.Column:
    """The numeric ``score`` field of a JSON payload, or null.

    A JSON number or a string holding a decimal number counts; anything else
    (not one object, no field, null, 'NaN', other types) gives null.
    """
    return number_or_numeric_text(field(parse_object(payload), "score"))


def parse_scores(payloads: DataFrame, column: str = "payload") -> DataFrame:
    return payloads.select("payload_id", score_from_payload(column).alias("score"))


def add_gauge(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Add pct, band and rating from a score column (nulls stay null)."""
    return (df.withColumn("pct", gauge_pct(score_col))
            .withColumn("band", gauge_band("pct"))
            .withColumn("rating", gauge_rating("pct")))


def score_bands(payloads: DataFrame) -> DataFrame:
    return add_gauge(parse_scores(payloads)).select("payload_id", "score", "pct", "band", "rating")


def profile_columns(users: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw profile values renamed with ``user_`` and ``business_`` prefixes."""
    u = users.select("user_id", *[F.col(c).alias(f"user_{c}") for c in USER_REPORT_COLUMNS])
    b = businesses.select("business_id", *[F.col(c).alias(f"business_{c}") for c in BUSINESS_REPORT_COLUMNS],
                          F.col("hours.Saturday").alias("business_saturday_hours"))
    return u, b


def report_columns() -> list[str]:
    return ([f"user_{c}" for c in USER_REPORT_COLUMNS]
            + [f"business_{c}" for c in BUSINESS_REPORT_COLUMNS] + ["business_saturday_hours"])


def with_profiles(scored: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Left-join raw user and business profiles by exact id; unknown ids give nulls."""
    u, b = profile_columns(users, businesses)
    return scored.join(u, "user_id", "left").join(b, "business_id", "left")


def score_report(payloads: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    scored = payloads.select("payload_id", "user_id", "business_id",
                             score_from_payload("payload").alias("score"))
    return with_profiles(scored, users, businesses).select(
        "payload_id", "user_id", "business_id", "score", *report_columns())


def score_pages(payloads: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Everything a score page shows: raw profiles, score, percent, band, rating."""
    rep = add_gauge(score_report(payloads, users, businesses))
    return rep.select("payload_id", "user_id", "business_id", "score", "pct", "band", "rating",
                      *report_columns())


def band_or_unscored(score_col: str = "score") -> F.Column:
    return F.coalesce(gauge_band(gauge_pct(score_col)), F.lit("unscored"))


def score_band_daily(payloads: DataFrame) -> DataFrame:
    """Served scores per calendar day of served_at and band, with the mean score."""
    scored = payloads.select(F.to_date("served_at").alias("served_date"),
                             score_from_payload("payload").alias("score"))
    return (scored.withColumn("band", band_or_unscored("score"))
            .groupBy("served_date", "band")
            .agg(F.count(F.lit(1)).alias("n_payloads"), F.avg("score").alias("mean_score")))


def band_or_unscored_from_payload(payload_col: str = "payload") -> F.Column:
    s = score_from_payload(payload_col)
    return F.coalesce(gauge_band(gauge_pct(s)), F.lit("unscored"))
