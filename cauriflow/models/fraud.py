"""Transaction fraud scoring, trained on labels from closed investigations."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, concat_ws, count, lit, log, when

from cauriflow.concurrency import run_concurrently
from cauriflow.functions.columns import alias_columns
from cauriflow.functions.measures import has_id
from cauriflow.functions.times import start_of
from cauriflow.models.training import TRAINING_END, fit_classifier, with_probability
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.ranking import min_row_per_key
from cauriflow.operators.skew import HotKeys
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import INVESTIGATIONS
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch

TRAINING_SET = "apprentissage"
TEST_SET = "test"
NOT_EXAMINED = "non_examine"

_FEATURES = (
    "type_transaction",
    "hour",
    "route",
    "log_amount",
    "above_habit",
    "sender_activity",
    "recipient_activity",
    "familiarity",
)
_L2_REG_PARAM = 1.0


def build_fraud_labels(
    investigations: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Return a fraud label and train/test split for each transaction id with closed cases.

    An id is fraudulent if any closed case found fraud. It belongs to the training set if all its
    closed cases were opened before `training_end`.
    """
    is_train = F.max("ouvert_le") < start_of(training_end)
    return (
        investigations.where(col("fraude").isNotNull())
        .groupBy("id_transaction")
        .agg(
            bool_or("fraude").alias("fraude"),
            when(is_train, TRAINING_SET).otherwise(TEST_SET).alias("jeu"),
        )
    )


def fraud_features(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Build one feature row per id from its first received record and wallet-level aggregates."""
    clean_df = clean(transactions.where(has_id())).select(
        "id_transaction",
        "recu_le",
        "type_transaction",
        "id_expediteur",
        "id_beneficiaire",
        "heure",
        "inter_ville",
        log("montant_fcfa").alias("log_amount"),
    )
    payments = scratch.keep(
        min_row_per_key(clean_df, ["id_transaction"], ["recu_le"]).drop("recu_le")
    )
    log_count = log(count("*"))
    aggs_by_keys = {
        ("id_expediteur",): {
            "sender_activity": log_count,
            "usual_amount": avg("log_amount"),
        },
        ("id_beneficiaire",): {"recipient_activity": log_count},
        ("id_expediteur", "id_beneficiaire"): {"familiarity": log_count},
    }

    def compute_stats(keys: tuple[str, ...]) -> Measured:
        return scratch.keep(
            payments.rows.groupBy(*keys).agg(*alias_columns(aggs_by_keys[keys]))
        )

    df = payments.rows
    for keys, stats in run_concurrently(
        df.sparkSession, compute_stats, aggs_by_keys
    ).items():
        df = lookup_join(df, stats, keys, hot=HotKeys(payments.rows, *keys))
    return (
        df.withColumns(
            {
                "hour": col("heure").cast("string"),
                "route": concat_ws("/", "type_transaction", "inter_ville"),
                "above_habit": col("log_amount") - col("usual_amount"),
            }
        )
        .select("id_transaction", *_FEATURES)
        .fillna(0.0)
    )


def train_fraud_model(labelled: DataFrame, path: str) -> PipelineModel:
    """Train on `fraud_features` rows labelled by `fraude`, and save the model to a new `path`."""
    train_df = labelled.withColumns({"label": col("fraude"), "weight": lit(1)})
    return fit_classifier(train_df, _FEATURES, train_df.count(), _L2_REG_PARAM, path)


def train_on_investigations(
    transactions: DataFrame, investigations: DataFrame, path: str
) -> PipelineModel:
    """Train on all closed investigations, and save the model to a new `path`."""
    with Scratch(transactions.sparkSession, "train-fraud") as scratch:
        features = fraud_features(transactions, scratch)
        labelled = scratch.store(
            features.join(build_fraud_labels(investigations), "id_transaction")
        )
        return train_fraud_model(labelled, path)


def score_fraud(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """Return each transaction id with its fraud probability in `score`."""
    features = fraud_features(
        transactions, Scratch(transactions.sparkSession, "score-fraud")
    )
    return with_probability(model, features, "score").select("id_transaction", "score")


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model on the earlier investigations, then score every transaction id.

    `jeu` identifies the split: training, test (later investigations held out for evaluation) or
    unlabelled.
    """
    scratch = Scratch(spark, "fraud-scoring")
    labels = build_fraud_labels(read_table(spark, data_dir, INVESTIGATIONS))
    features = fraud_features(read_raw(spark, data_dir), scratch)
    df = scratch.store(features.join(labels, "id_transaction", "left"))
    model = train_fraud_model(
        df.where(col("jeu") == TRAINING_SET), scratch.path("model")
    )
    scored = with_probability(model, df.fillna({"jeu": NOT_EXAMINED}), "score")
    return scored.select("id_transaction", "fraude", "jeu", "score")
