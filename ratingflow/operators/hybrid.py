"""Blending item CF with the boosted model.

CF is trusted more as its neighbor support n grows:
``z = n / (n + 5) * (cf - boosted)`` and ``score = clamp(boosted + alpha * z)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.exprs import clamp

SUPPORT_SHRINK = 5.0


def support_weighted_gap() -> F.Column:
    n = F.col("n_neighbors").cast("double")
    return n / (n + SUPPORT_SHRINK) * (F.col("cf") - F.col("boosted"))


def fit_alpha(validation: DataFrame) -> DataFrame:
    """Least-squares blend weight from rows (cf, n_neighbors, boosted, stars), limited to [0, 1]."""
    z = support_weighted_gap()
    agg = validation.agg(F.sum(z * (F.col("stars") - F.col("boosted"))).alias("num"),
                         F.sum(z * z).alias("den"), F.count(F.lit(1)).alias("n_validation"))
    alpha = F.when(F.coalesce(F.col("den"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("num") / F.col("den"))))
    return agg.select(alpha.alias("alpha"), "n_validation")


def blend(cf_and_boosted: DataFrame, alpha: float) -> DataFrame:
    """Hybrid score from rows holding cf, n_neighbors and boosted."""
    return cf_and_boosted.withColumn("score", clamp(F.col("boosted") + F.lit(alpha) * support_weighted_gap()))
