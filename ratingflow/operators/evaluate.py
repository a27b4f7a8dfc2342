"""Error measures over held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rmse_table(scored_truth: DataFrame, group_cols: tuple[str, ...] = ("model",)) -> DataFrame:
    """n, n_scored and rmse per group from rows (group..., score, stars).

    Every truth row is kept, so a model that scores fewer pairs shows it in
    ``n_scored`` instead of looking better.
    """
    err = F.pow(F.col("score") - F.col("stars"), 2)
    return (scored_truth.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("score").alias("n_scored"),
                 F.sqrt(F.avg(F.when(F.col("score").isNotNull(), err))).alias("rmse")))


def long_scores(wide: DataFrame, models: dict[str, str], keys=("user_id", "business_id", "stars")) -> DataFrame:
    """Unpivot one score column per model into rows (keys..., model, score)."""
    return wide.unpivot(list(keys), list(models.values()), "model_col", "score").select(
        *keys,
        F.coalesce(*[F.when(F.col("model_col") == c, F.lit(m)) for m, c in models.items()]).alias("model"),
        F.col("score").cast("double").alias("score"))


def evaluate_predictions(truth: DataFrame, predictions: dict[str, DataFrame]) -> DataFrame:
    """RMSE of each model's (user_id, business_id, score) rows against truth.

    Predictions are left-joined from the truth, so missing scores count as
    unscored rather than disappearing.
    """
    parts = []
    for name, pred in predictions.items():
        parts.append(truth.select("user_id", "business_id", "stars")
                     .join(pred.select("user_id", "business_id", "score"), ["user_id", "business_id"], "left")
                     .select(F.lit(name).alias("model"), "score", "stars"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return rmse_table(allp)


def compare_to_reference(table: DataFrame, reference: str) -> DataFrame:
    """Add reduction and relative reduction of rmse against one model's row.

    ``table`` has one row per model, so the whole-table window below spans
    a handful of rows.
    """
    ref = F.max(F.when(F.col("model") == reference, F.col("rmse"))).over(Window.partitionBy())
    return (table.withColumn("_ref", ref)
            .withColumn("reduction", F.col("_ref") - F.col("rmse"))
            .withColumn("relative_reduction", F.try_divide(F.col("reduction"), F.col("_ref")))
            .drop("_ref"))
