"""Predict payment failure probability from operator, type, zone, hour and amount."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cauriflow.functions.measures import is_failure, is_success, total
from cauriflow.functions.numeric import log_band
from cauriflow.models.training import (
    TRAINING_END,
    fit_classifier,
    received_before,
    with_probability,
)
from cauriflow.plans.cleaning import clean
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

_FEATURES = ("operateur", "type_transaction", "zone_expediteur", "hour", "magnitude")
_L2_REG_PARAM = 10.0


def _with_features(transactions: DataFrame) -> DataFrame:
    return clean(transactions).withColumns(
        {"hour": col("heure").cast("string"), "magnitude": log_band("montant_fcfa", 2)}
    )


def train_failure_model(transactions: DataFrame, path: str) -> PipelineModel:
    """Train on successful and failed payments, and save the model to a new `path`.

    All features are discrete, so payments are aggregated to counts per feature combination in a
    single pass, and the optimizer only iterates over those weighted rows.
    """
    completed = _with_features(transactions.where(is_success() | is_failure()))
    labelled = completed.withColumn("label", is_failure())
    counts = labelled.groupBy(*_FEATURES, "label").agg(count("*").alias("weight"))
    with Scratch(transactions.sparkSession, "train-failures") as scratch:
        train = scratch.keep(counts, weight=total("weight"))
        return fit_classifier(
            train.rows, _FEATURES, train.metrics["weight"], _L2_REG_PARAM, path
        )


def predict_failures(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """Return cleaned rows with the predicted failure probability in `probabilite`."""
    scored = with_probability(model, _with_features(transactions), "probabilite")
    return scored.drop("hour", "magnitude")


def failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then return holdout outcomes and failure probabilities.

    Only successful and failed payments are used. The holdout set contains those received on or
    after `TRAINING_END`, so it measures performance on unseen data.
    """
    completed = read_raw(spark, data_dir).where(is_success() | is_failure())
    is_train = received_before(TRAINING_END)
    model = train_failure_model(
        completed.where(is_train), Scratch(spark, "failures").path("model")
    )
    return predict_failures(model, completed.where(~is_train)).select(
        "id_transaction",
        "recu_le",
        "montant_fcfa",
        is_failure().alias("echec"),
        "probabilite",
    )
