"""User and business catalogs: profile cards, id search, positions and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.exprs import missing_text, number_text
from ratingflow.plans.workspace import shared_root

DEFAULT_PLACEHOLDER = "https://via.placeholder.com/360x500"
NA = "N/A"


def _or_na(c: str):
    return F.when(missing_text(c), F.lit(NA)).otherwise(F.col(c))


def _count_text(c: str):
    """'N/A' for null or zero, else decimal digits."""
    return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(NA)).otherwise(F.col(c).cast("string"))


def _stars_text(c: str):
    return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(NA)).otherwise(number_text(c))


def _image(placeholder: str):
    return F.when(missing_text("image"), F.lit(placeholder)).otherwise(F.col("image"))


def user_profiles(users: DataFrame, placeholder: str = DEFAULT_PLACEHOLDER) -> DataFrame:
    """Profile card text of each user with the display defaults.

    A real zero shows as 'N/A' for review_count and average_stars, while a
    missing useful count shows as '0'.
    """
    return users.select(
        "user_id",
        _image(placeholder).alias("image"),
        _or_na("name").alias("name"),
        _or_na("member_since").alias("member_since"),
        _count_text("review_count").alias("review_count"),
        _stars_text("average_stars").alias("average_stars"),
        F.coalesce(F.col("useful").cast("string"), F.lit("0")).alias("useful"))


def business_profiles(businesses: DataFrame, placeholder: str = DEFAULT_PLACEHOLDER) -> DataFrame:
    """Profile card text of each business; a null hours struct keeps the row."""
    sat = F.col("hours.Saturday")
    return businesses.select(
        "business_id",
        _image(placeholder).alias("image"),
        _or_na("name").alias("name"),
        F.concat_ws(",", _or_na("address"), _or_na("city"), _or_na("state")).alias("location"),
        F.coalesce(F.col("categories"), F.lit("")).alias("categories"),
        _count_text("review_count").alias("review_count"),
        _stars_text("stars").alias("stars"),
        F.when(sat.isNull() | (sat == ""), F.lit(NA)).otherwise(sat).alias("saturday_hours"))


def search_prefix(df: DataFrame, prefix: str, column: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, compared literally.

    ``startswith`` is a plain prefix test ('_' and '%' are not patterns) and
    is pushed down to the parquet scan.
    """
    return df.where(F.col(column).startswith(F.lit(prefix)))


def search_users(users: DataFrame, prefix: str = "a", column: str = "user_id") -> DataFrame:
    return search_prefix(users, prefix, column).select(column)


def search_businesses(businesses: DataFrame, prefix: str = "a", column: str = "business_id") -> DataFrame:
    return search_prefix(businesses, prefix, column).select(column)


def _shuffle_partitions(spark) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else spark.sparkContext.defaultParallelism


def positions(ids: DataFrame, id_col: str, partitions: int | None = None) -> DataFrame:
    """Zero-based position of every id in ascending byte order, computed in parallel.

    An unpartitioned ``row_number`` would put the whole catalog in one task.
    Instead the ids are range-partitioned and sorted, each row gets its index
    inside its partition from ``monotonically_increasing_id``, and a small
    table of per-partition counts (one row per partition) supplies the running
    offsets.  The ranged rows are checkpointed so both passes see the same
    partitioning.  Ids must be unique.
    """
    spark = ids.sparkSession
    shared_root(spark)
    n = partitions or _shuffle_partitions(spark)
    ranged = (ids.select(F.col(id_col).alias("id"))
              .repartitionByRange(n, "id").sortWithinPartitions("id")
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a whole-table window over it is tiny.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .select((F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx")).cast("long").alias("position"),
                    F.col("id").alias(id_col)))


def catalog_positions(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Positions of users and businesses in their catalogs, listed in id order."""
    u = positions(users, "user_id").select(F.lit("user").alias("kind"), "position",
                                            F.col("user_id").alias("id"))
    b = positions(businesses, "business_id").select(F.lit("business").alias("kind"), "position",
                                                    F.col("business_id").alias("id"))
    return u.unionByName(b)


def resolve_pairs(requests: DataFrame, user_positions: DataFrame,
                  business_positions: DataFrame) -> DataFrame:
    """Map (user_index, business_index) picks to ids; incomplete or impossible picks drop.

    Inner equi-joins on the position do the range check: a null, negative or
    too-large index matches no position.
    """
    up = user_positions.select(F.col("position").alias("user_index"), "user_id")
    bp = business_positions.select(F.col("position").alias("business_index"), "business_id")
    return (requests.where(F.col("user_index").isNotNull() & F.col("business_index").isNotNull())
            .join(up, "user_index").join(bp, "business_index"))


def browse_page(ids: DataFrame, id_col: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of ids in ascending order with slot numbers and a more-follow flag.

    ``orderBy().offset().limit(size + 1)`` becomes a top-k with offset, so only
    page*size + 1 rows per partition reach the final merge; the extra row sets
    ``has_more``.  The windows below run over at most size + 1 rows.
    """
    if page < 1:
        raise ValueError("page is counted from 1")
    top = ids.select(id_col).orderBy(F.col(id_col).asc()).offset((page - 1) * size).limit(size + 1)
    w = Window.orderBy(F.col(id_col).asc())
    return (top.withColumn("slot", F.row_number().over(w).cast("int"))
            .withColumn("has_more", F.max("slot").over(Window.partitionBy()) > size)
            .where(F.col("slot") <= size)
            .select(id_col, "slot", "has_more"))


def paginate(ids: DataFrame, id_col: str, size: int = 10) -> DataFrame:
    """Number every id into pages of ``size``: page, slot and has_more per id."""
    pos = positions(ids.select(id_col), id_col)
    total = ids.count()
    last_page = (total + size - 1) // size
    page = (F.floor(F.col("position") / size) + 1).cast("long")
    return pos.select(F.col(id_col).alias("id"), page.alias("page"),
                      ((F.col("position") % size) + 1).cast("int").alias("slot"),
                      (page < F.lit(last_page)).alias("has_more"))
