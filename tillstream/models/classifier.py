"""Fit and save a logistic regression on named numeric columns, and score rows with the saved model."""

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store


def _feature_vector(feature_cols: Sequence[str | Column]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>"))


def fit_and_save(
    store: Store,
    model_name: str,
    examples: DataFrame,
    feature_cols: Sequence[str],
    penalty: float,
) -> str:
    """Fit a model on examples with a boolean `label`, save it under the store directory, and return its path."""
    weighted = examples.select(
        _feature_vector(feature_cols).alias("features"),
        F.col("label").cast("double"),
        F.lit(1.0).alias("weight"),
    )
    # One low-weight, all-zero example per class acts as a prior that keeps the fit defined for any set of labels.
    prior = store.spark.range(2, numPartitions=1).select(
        _feature_vector([F.lit(0)] * len(feature_cols)),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=penalty, tol=1e-5
    )
    model_path = f"{store.path}/models/{model_name}-{uuid.uuid4().hex}"
    estimator.fit(materialize(weighted.union(prior))).save(model_path)
    return model_path


def with_probability(
    df: DataFrame, model_path: str, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the saved model's positive-class probability as `output_col`."""
    scored = LogisticRegressionModel.load(model_path).transform(
        df.withColumn("features", _feature_vector(feature_cols))
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )
