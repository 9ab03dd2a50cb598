"""Shared training utilities: a time-based split and a classifier that tolerates dirty data."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cauriflow.functions.times import start_of

# Exclusive training cutoff for models fitted on the archived history.
TRAINING_END = date(2024, 5, 1)

_NUM_HASHED_FEATURES = 2**12
_MAX_ITERATIONS = 40


def received_before(cutoff: date) -> Column:
    return col("recu_le") < start_of(cutoff)


def fit_classifier(
    df: DataFrame,
    features: Sequence[str],
    total_weight: float,
    l2_penalty: float,
    path: str,
) -> PipelineModel:
    """Fit and save a logistic regression on the boolean `label` column, weighted by `weight`.

    String features are hashed, so null or unseen values contribute nothing. `l2_penalty` is fixed,
    so it suppresses rare spellings and has less effect as the data grows. One row of weight 0.5
    per class is added as a prior, so that the fit is defined even when a class is missing.

    The model is reloaded from `path` because a freshly fitted one references its training data
    and session, which cannot always be serialized to the executors.
    """
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    train_df = df.select(*features, col("label").cast("double"), "weight")
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty / (total_weight + 1),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-5,
        ),
    ]
    Pipeline(stages=stages).fit(
        train_df.unionByName(prior_df, allowMissingColumns=True)
    ).save(path)
    return PipelineModel.load(path)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted positive-class probability as `output_col`."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
