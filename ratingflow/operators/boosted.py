"""Gradient-boosted regression trees over the pair features (Spark ML).

Spark ML's ``GBTRegressor`` is the distributed tree booster used here; it
trains by aggregating split statistics across partitions, so the feature
table never has to fit on one machine.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.exprs import clamp
from ratingflow.operators.features import FEATURE_COLUMNS

GBT_PARAMS = dict(maxIter=20, maxDepth=4, seed=42, lossType="squared")


def _numeric(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_x_{c}") for c in FEATURE_COLUMNS])


def train_boosted(features: DataFrame, inputs: list[str] = FEATURE_COLUMNS, **params) -> PipelineModel:
    """Fit ``label`` from the ``inputs`` columns of ``features`` (pass training rows only)."""
    p = {**GBT_PARAMS, **params}
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in inputs], outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol="label", predictionCol="_prediction", **p)
    # A fit passes over its rows many times: their vectors are put together once.
    train = (assembler.transform(_numeric(features.where(F.col("label").isNotNull())))
             .select("label", "_features").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return PipelineModel([assembler, gbt.fit(train)])
    finally:
        train.unpersist()


def feature_importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    imp = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(FEATURE_COLUMNS, [float(v) for v in imp])),
                                 "feature string, importance double")


def predict_boosted(model: PipelineModel, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model score limited to [1, 5] for each feature row."""
    scored = model.transform(_numeric(features))
    return scored.select("user_id", "business_id", *keep, clamp("_prediction").alias("score"))


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
