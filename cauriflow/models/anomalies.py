"""Unsupervised anomaly scoring for payments.

Five features are each counted conditional on a context, such as the fee given the operator, type
and amount. A feature's surprisal is the negative log of its value's frequency among the other
payments in that context. The score is their sum, so it can be attributed to individual features.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    greatest,
    inline,
    lit,
    log,
    signum,
    struct,
    xxhash64,
)

from cauriflow.functions.numeric import log_band
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.plans.cleaning import clean
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

# Additive smoothing: each value starts with a pseudocount of 0.5 out of 10 payments.
_PRIOR_MATCHES, _PRIOR_PAYMENTS = 0.5, 10


def _anomaly_features() -> dict[str, Column]:
    """Return a struct column per feature with its name, context hash and value hash."""
    amount_band = log_band("montant_fcfa", 2)
    rate = F.col("taux_frais_pct")
    fee_band = signum(rate).cast("int") * (log_band(F.abs(rate) * 100 + 1, 1.25) + 1)
    definitions = {
        "montant": (amount_band, ["type_transaction"]),
        "frais": (fee_band, ["operateur", "type_transaction", amount_band]),
        "heure": ("heure", ["type_transaction"]),
        "zones": ("zone_beneficiaire", ["type_transaction", "zone_expediteur"]),
        "agent": ("zone_expediteur", ["id_agent"]),
    }
    return {
        name: struct(
            lit(name).alias("aspect"),
            xxhash64(*context).alias("context"),
            xxhash64(value).alias("value"),
        )
        for name, (value, context) in definitions.items()
    }


def _compute_surprisal(clean_df: DataFrame) -> DataFrame:
    """Compute the surprisal of each (feature, context, value) combination in a single pass."""
    context_count = F.sum("n").over(Window.partitionBy("aspect", "context"))
    frequency = (F.col("n") - 1 + _PRIOR_MATCHES) / (
        context_count - 1 + _PRIOR_PAYMENTS
    )
    return (
        clean_df.select(inline(array(*_anomaly_features().values())))
        .groupBy("aspect", "context", "value")
        .agg(count("*").alias("n"))
        .select("aspect", "context", "value", (-log(frequency)).alias("surprise"))
    )


def score_anomalies(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return cleaned rows with feature surprisals, their sum `score` and top feature `cause`."""
    df = clean(transactions)
    surprisals = scratch.keep(_compute_surprisal(df))
    features = _anomaly_features()
    for name, feature in features.items():
        lookup = surprisals.where(F.col("aspect") == name).select(
            "context", "value", "surprise"
        )
        if not lookup.fits_broadcast:
            lookup = measure(lookup.rows)
        keyed = df.withColumns(
            {"context": feature["context"], "value": feature["value"]}
        )
        joined = lookup_join(keyed, lookup, ["context", "value"]).drop(
            "context", "value"
        )
        df = joined.withColumnRenamed("surprise", f"surprise_{name}")
    scores = {name: F.col(f"surprise_{name}") for name in features}
    top_feature = greatest(
        *(
            struct(col.alias("size"), lit(name).alias("name"))
            for name, col in scores.items()
        )
    )
    return df.withColumns({"score": sum(scores.values()), "cause": top_feature["name"]})


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned transaction for anomalies in its amount, fee, hour, zones and agent.

    A higher `score` is more anomalous, and `cause` names the feature that contributes most.
    """
    scored = score_anomalies(read_raw(spark, data_dir), Scratch(spark, "anomalies"))
    surprisals = [f"surprise_{name}" for name in _anomaly_features()]
    return scored.select(
        "id_transaction", "recu_le", "montant_fcfa", "score", "cause", *surprisals
    )
