"""Predict an entity's score from its term usage, so new entities can be scored without ranking."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO

FEATURES = ("log_s", "log_p", "log_o", "log_degree", "log_degree_squared", "unused")
# Minimal L2 regularisation to keep the normal equations solvable when a feature is constant.
_RIDGE_PENALTY = 1e-6


def add_usage_features(entities: DataFrame, triples: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns: each ``term``'s log triple counts, by position and in total."""
    occurrences = triples.select(F.posexplode(F.array(*SPO)).alias("position", "term"))
    counts = occurrences.groupBy("term").agg(
        *(
            F.count_if(F.col("position") == index).alias(name)
            for index, name in enumerate(SPO)
        )
    )
    degree = sum(F.zeroifnull(name) for name in SPO)
    return entities.join(counts, "term", "left").select(
        *entities.columns,
        *(F.log1p(F.zeroifnull(name)).alias(f"log_{name}") for name in SPO),
        F.log1p(degree).alias("log_degree"),
        (F.log1p(degree) ** 2).alias("log_degree_squared"),
        (degree == 0).cast("double").alias("unused"),
    )


def fit(training_df: DataFrame) -> PipelineModel:
    """Fit a linear regression of ``log_score`` on the features in one pass.

    The model adds a ``predicted`` column. If the training data is empty, it always predicts 0.
    """
    columns = [*FEATURES, "log_score"]
    if training_df.isEmpty():
        training_df = training_df.sparkSession.range(1).withColumns(
            dict.fromkeys(columns, F.lit(0.0))
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LinearRegression(
        labelCol="log_score",
        predictionCol="predicted",
        solver="normal",
        regParam=_RIDGE_PENALTY,
    )
    return Pipeline(stages=[assembler, regression]).fit(training_df.select(columns))


def predict_scores(
    model_path: str, entities: DataFrame, triples: DataFrame
) -> DataFrame:
    """Load a saved model and add the ``predicted`` log score to ``entities``."""
    model = PipelineModel.load(model_path)
    return model.transform(add_usage_features(entities, triples)).select(
        *entities.columns, "predicted"
    )
