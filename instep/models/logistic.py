"""Train, save and apply logistic regression models on hashed token features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from instep.sources.scratch import materialize


@dataclass(frozen=True)
class ScoringResult:
    """A saved model's scores and a single row of evaluation metrics on unseen data."""

    scores: DataFrame
    quality: DataFrame


def _hash_features(df: DataFrame, size: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=size, binary=True
    )
    return hasher.transform(df)


def train(
    train_df: DataFrame, model_path: str, size: int, penalty: float, iterations: int
) -> None:
    """Fit and save a model of the boolean ``label`` on ``tokens`` hashed into ``size`` features.

    Duplicate examples are aggregated first by summing ``weight``, so each iteration scans far
    fewer rows. A pseudo-count of 0.5 per class keeps the model well defined on any input.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>").alias("tokens"),
        (col("id") == 1).alias("label"),
        lit(0.5).alias("weight"),
    )
    weighted_df = (
        train_df.select("tokens", "label", "weight")
        .where(col("weight") > 0)
        .union(prior_df)
        .groupBy("tokens", col("label").cast("double").alias("label"))
        .agg(F.sum("weight").alias("weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        maxIter=iterations,
        standardization=False,
        tol=1e-4,
    )
    estimator.fit(_hash_features(materialize(weighted_df), size)).save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model, replacing ``tokens`` with the positive-class probability ``score``."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(_hash_features(df, model.numFeatures))
    output_cols = [column for column in df.columns if column != "tokens"]
    return scored_df.select(
        *output_cols, vector_to_array(col("probability"))[1].alias("score")
    )
