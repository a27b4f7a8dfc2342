"""Checks and clean-ups of the review dump and the catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import is_blank, trim_ws, valid_stars
from ratingflow.plans.workspace import shared_root

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# 'H:M-H:M' with one or two digits per field.
HOURS_PATTERN = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})\z"
ISSUES = ("repeated_row", "null_user_id", "null_business_id", "null_stars", "stars_out_of_range",
          "stars_not_whole", "null_review_date", "blank_text", "unknown_user", "unknown_business",
          "late_load", "repeated_pair")
LATE_LOAD_DAYS = 30


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; exact repeated rows collapse to one copy.

    Rows sharing a review_id are copies, so the review_id alone is the
    grouping key.  The de-duplication is a grouped aggregate that Spark runs
    partially before the shuffle, so even a review repeated many times sends
    at most one copy per input partition across the network.
    """
    return reviews.dropDuplicates(["review_id"])


def _unknown_count(distinct_reviews: DataFrame, catalog: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` is not in the catalog.

    Review rows are first counted per id (combined map-side, so a hot id costs
    one row per partition), then the per-id counts are matched to the catalog.
    """
    per_id = distinct_reviews.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return (per_id.join(catalog.select(col).distinct(), col, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")))


def validate_reviews(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Row counts of the twelve kinds of data problem; every issue always present.

    The review log is read once.  Per-row flags (blank text, late load) are
    computed before the shuffle, so the long text never crosses the network;
    one grouped pass by review_id yields the distinct rows with their copy
    counts, and that narrow table is checkpointed for the remaining counts.
    """
    spark = reviews.sparkSession
    shared_root(spark)
    stars = F.col("stars")
    late = F.col("loaded_at") > (F.col("review_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_LOAD_DAYS} DAYS"))
    narrow = reviews.select("review_id", "user_id", "business_id", "stars", "review_date",
                            is_blank("text").alias("_blank"), F.coalesce(late, F.lit(False)).alias("_late"))
    d = (narrow.groupBy("review_id")
         .agg(F.count(F.lit(1)).alias("_copies"),
              *[F.first(c).alias(c) for c in ("user_id", "business_id", "stars", "review_date", "_blank", "_late")])
         .checkpoint(eager=True))
    checks = {
        "null_user_id": F.col("user_id").isNull(),
        "null_business_id": F.col("business_id").isNull(),
        "null_stars": stars.isNull(),
        "stars_out_of_range": stars.isNotNull() & ~valid_stars(stars),
        "stars_not_whole": valid_stars(stars) & (stars != F.floor(stars)),
        "null_review_date": F.col("review_date").isNull(),
        "blank_text": F.col("_blank"),
        "late_load": F.col("_late"),
    }
    counts = d.agg(F.sum(F.col("_copies") - 1).alias("repeated_row"),
                   *[F.sum(F.when(c, 1).otherwise(0)).alias(k) for k, c in checks.items()])
    names = ["repeated_row", *checks]
    simple = counts.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(k) for k in names]), F.array(*[F.col(k).cast("long") for k in names]))).alias("issue", "n_rows"))
    pairs = (d.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
             .groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_rows"))
             .select(F.lit("repeated_pair").alias("issue"), "n_rows"))
    uu = _unknown_count(d, users, "user_id").select(F.lit("unknown_user").alias("issue"), "n_rows")
    ub = _unknown_count(d, businesses, "business_id").select(F.lit("unknown_business").alias("issue"), "n_rows")
    out = simple.unionByName(pairs).unionByName(uu).unionByName(ub)
    order = spark.createDataFrame([(i, k) for k, i in enumerate(ISSUES)], "issue string, ord int")
    return (order.join(out, "issue", "left")
            .select("issue", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def _unknown_ids(distinct_reviews: DataFrame, catalog: DataFrame, col: str, flag: str) -> DataFrame:
    """Ids used by reviews but missing from the catalog, flagged ``flag``.

    The distinct ids are taken with a map-side-combined aggregate, so a hot id
    costs one row per partition, and only the (small) set of unknown ids is
    joined back to the reviews.
    """
    return (distinct_reviews.where(F.col(col).isNotNull()).select(col).distinct()
            .join(catalog.select(col), col, "left_anti").withColumn(flag, F.lit(True)))


def orphan_reviews(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose non-null user or business id is missing from its catalog."""
    d = dedupe_reviews(reviews).select("review_id", "user_id", "business_id")
    flagged = (d.join(_unknown_ids(d, users, "user_id", "_mu"), "user_id", "left")
               .join(_unknown_ids(d, businesses, "business_id", "_mb"), "business_id", "left"))
    miss_u = F.coalesce(F.col("_mu"), F.lit(False))
    miss_b = F.coalesce(F.col("_mb"), F.lit(False))
    return (flagged.where(miss_u | miss_b)
            .select("review_id", "user_id", "business_id",
                    F.when(miss_u & miss_b, "both").when(miss_u, "user").otherwise("business").alias("missing")))


def _observed(reviews: DataFrame, key: str) -> DataFrame:
    return (dedupe_reviews(reviews).where(F.col(key).isNotNull() & valid_stars("stars"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("observed_reviews"),
                              F.avg("stars").alias("observed_stars")))


def reconcile_business_stats(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored review count and stars of each business beside what the log holds."""
    obs = _observed(reviews, "business_id")
    j = businesses.select("business_id", F.col("review_count").alias("catalog_review_count"),
                          F.col("stars").alias("catalog_stars")).join(obs, "business_id", "left")
    return j.select("business_id", "catalog_review_count",
                    F.coalesce("observed_reviews", F.lit(0)).alias("observed_reviews"),
                    (F.col("catalog_review_count") - F.coalesce("observed_reviews", F.lit(0))).alias("count_gap"),
                    "catalog_stars", "observed_stars",
                    (F.col("catalog_stars") - F.col("observed_stars")).alias("stars_gap"))


def reconcile_user_stats(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored review count and average stars of each user beside what the log holds."""
    obs = _observed(reviews, "user_id")
    j = users.select("user_id", F.col("review_count").alias("catalog_review_count"),
                     F.col("average_stars").alias("catalog_average_stars")).join(obs, "user_id", "left")
    return j.select("user_id", "catalog_review_count",
                    F.coalesce("observed_reviews", F.lit(0)).alias("observed_reviews"),
                    (F.col("catalog_review_count") - F.coalesce("observed_reviews", F.lit(0))).alias("count_gap"),
                    "catalog_average_stars", "observed_stars",
                    (F.col("catalog_average_stars") - F.col("observed_stars")).alias("stars_gap"))


def member_date(col: str = "member_since") -> tuple[F.Column, F.Column]:
    """(date, format) of a free-form join date.

    Recognised after trimming white space: 'YYYY-MM-DD HH:MM:SS' (datetime),
    'YYYY-MM-DD' (date) and 'DD/MM/YYYY' (day_first).  Impossible dates such
    as 31/02/2015 fail to parse and count as invalid.
    """
    t = trim_ws(col)
    dt_ = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
                 F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
    d_ = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
    df_ = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(t, "dd/MM/yyyy"))
    fmt = (F.when(F.col(col).isNull() | (t == ""), "missing")
           .when(dt_.isNotNull(), "datetime").when(d_.isNotNull(), "date")
           .when(df_.isNotNull(), "day_first").otherwise("invalid"))
    return F.coalesce(dt_, d_, df_), fmt


def normalize_member_since(users: DataFrame) -> DataFrame:
    date, fmt = member_date("member_since")
    return users.select("user_id", "member_since", date.alias("member_date"), fmt.alias("format"))


def category_entries(col: str = "categories") -> F.Column:
    """Distinct lower-cased, trimmed, non-empty entries of a comma list."""
    entries = F.transform(F.split(F.col(col), ","), lambda e: F.lower(trim_ws(e)))
    return F.array_distinct(F.filter(entries, lambda e: e != ""))


def business_categories(businesses: DataFrame) -> DataFrame:
    return (businesses.where(F.col("categories").isNotNull())
            .select("business_id", F.explode(category_entries("categories")).alias("category")))


def businesses_in_category(businesses: DataFrame, category: str) -> DataFrame:
    """Whole rows of the businesses that carry ``category`` as an entry of their list."""
    return businesses.where(F.array_contains(category_entries("categories"), category.strip().lower()))


def category_rating_summary(businesses: DataFrame, ratings: DataFrame) -> DataFrame:
    """Businesses, ratings and mean stars per category.

    Ratings are summed per business before they meet the category rows, so a
    business with many ratings contributes one row per category.
    """
    per_b = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    cats = business_categories(businesses).join(per_b, "business_id", "left")
    return (cats.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
                 F.try_divide(F.sum("s"), F.sum("n")).alias("mean_stars")))


def business_opening_hours(businesses: DataFrame) -> DataFrame:
    """One row per open day: opening and closing minute, and whether it closes after midnight."""
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"hours.{d}").alias("entry")) for d in WEEKDAYS])
    rows = (businesses.where(F.col("hours").isNotNull())
            .select("business_id", F.explode(days).alias("d"))
            .select("business_id", "d.day", "d.entry")
            .where(F.col("entry").rlike(HOURS_PATTERN)))
    part = [F.regexp_extract("entry", HOURS_PATTERN, i).cast("int") for i in range(1, 5)]
    h1, m1, h2, m2 = part
    valid = (h1 <= 23) & (h2 <= 23) & (m1 <= 59) & (m2 <= 59)
    o = h1 * 60 + m1
    c = h2 * 60 + m2
    all_day = (o == 0) & (c == 0)
    return (rows.where(valid)
            .select("business_id", "day", o.cast("int").alias("open_minute"),
                    F.when(all_day, 1440).otherwise(c).cast("int").alias("close_minute"),
                    F.when(all_day, False).otherwise(c <= o).alias("overnight")))


def review_volume_monthly(reviews: DataFrame) -> DataFrame:
    d = dedupe_reviews(reviews).where(F.col("review_date").isNotNull())
    return (d.groupBy(F.trunc("review_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.countDistinct("business_id").alias("n_businesses"),
                 F.avg(F.when(valid_stars("stars"), F.col("stars"))).alias("mean_stars")))
