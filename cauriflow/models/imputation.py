"""Impute the missing fees and recipient zones that cleaning can only fill with defaults.

Both models are hierarchies of aggregated lookup tables, ordered from specific to general. Each row
uses the most specific match, so null and unseen keys automatically fall back to a coarser level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    least,
    lit,
    nullif,
    rint,
    struct,
    when,
)

from cauriflow.concurrency import run_concurrently
from cauriflow.functions.measures import has_fee
from cauriflow.functions.numeric import log_band
from cauriflow.models.training import TRAINING_END, received_before
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.quantiles import exact_percentiles
from cauriflow.operators.skew import HotKeys
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import UNKNOWN_ZONE
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

_TARIFF_LEVELS = (
    ("operateur", "type_transaction", "inter_ville", "band"),
    ("type_transaction", "band"),
    ("band",),
)
_ZONE_LEVELS = (
    ("id_beneficiaire",),
    ("type_transaction", "zone_expediteur"),
    ("zone_expediteur",),
)
_RATE_UNIT = 1e-5


@dataclass(frozen=True)
class FallbackModel:
    """Lookup tables from keys to `answer`, most specific first, with a default if none matches."""

    tables: Sequence[Measured]
    default: Column

    def with_answer(self, df: DataFrame) -> DataFrame:
        result = df.withColumn("found", lit(None))
        for table in self.tables:
            join_keys = [name for name in table.rows.columns if name != "answer"]
            joined = lookup_join(result, table, join_keys, hot=HotKeys(df, *join_keys))
            result = joined.withColumn("found", coalesce("found", "answer")).drop(
                "answer"
            )
        return result.withColumn("answer", coalesce("found", self.default)).drop(
            "found"
        )


def _with_fee_features(raw_df: DataFrame) -> DataFrame:
    """Return cleaned rows with their amount band and the original fee in `frais_connus`."""
    df = raw_df.withColumn("frais_connus", when(has_fee(), col("frais_fcfa")))
    return clean(df).withColumn("band", log_band("montant_fcfa", 2))


def fit_tariff_model(raw_df: DataFrame, scratch: Scratch) -> FallbackModel:
    """Fit the median fee rate and typical fee range per operator, type, route and amount band.

    The rate captures proportional fees. For a flat fee, such as a minimum or a cap, the range
    collapses to that value. Percentiles are used because some recorded fees are extreme outliers.
    """
    group_cols = _TARIFF_LEVELS[0]
    fee = greatest("frais_connus", lit(0.0))
    rate = fee / col("montant_fcfa") / _RATE_UNIT
    grouping_sets = [[*keys, "measure", "value"] for keys in (*_TARIFF_LEVELS, ())]
    histogram = (
        _with_fee_features(raw_df.where(has_fee()))
        .withColumns(
            {"fee": rint(fee).try_cast("long"), "rate": rint(rate).try_cast("long")}
        )
        .dropna(subset=["fee", "rate"])
        .unpivot(list(group_cols), ["fee", "rate"], "measure", "value")
        .groupBy(*group_cols, "measure", "value")
        .agg(count("*").alias("n"))
        .groupingSets(grouping_sets, *group_cols, "measure", "value")
        .agg(
            F.sum("n").alias("n"),
            (len(group_cols) - bit_count(grouping_id())).alias("fixed"),
        )
    )
    percentiles = exact_percentiles(
        histogram,
        [*group_cols, "fixed", "measure"],
        "value",
        weight="n",
        low=3,
        median=50,
        high=97,
    )

    def get_stat(measure: str, percentile: str) -> Column:
        return F.max(when(col("measure") == measure, col(percentile)))

    def make_tariff(rate: Column, low: Column, high: Column) -> Column:
        return struct(rate.alias("rate"), low.alias("low"), high.alias("high"))

    tariff = make_tariff(
        get_stat("rate", "median"), get_stat("fee", "low"), get_stat("fee", "high")
    )
    tariffs = scratch.keep(
        percentiles.groupBy(*group_cols, "fixed").agg(tariff.alias("answer")),
        rate=F.max(when(col("fixed") == 0, col("answer.rate"))),
    )

    def select_level(keys: Sequence[str]) -> Measured:
        return tariffs.where(col("fixed") == len(keys)).select(*keys, "answer")

    return FallbackModel(
        [select_level(keys) for keys in _TARIFF_LEVELS],
        default=make_tariff(lit(tariffs.metrics["rate"] or 0), lit(0), lit(None)),
    )


def estimate_fees(model: FallbackModel, raw_df: DataFrame) -> DataFrame:
    """Return cleaned rows with the original (`frais_connus`) and imputed (`frais_estimes`) fee."""
    proportional_fee = col("answer.rate") * _RATE_UNIT * col("montant_fcfa")
    estimate = least(greatest(proportional_fee, "answer.low"), "answer.high")
    with_tariffs = model.with_answer(_with_fee_features(raw_df))
    return with_tariffs.withColumn("frais_estimes", estimate).drop("band", "answer")


def _known_zone() -> Column:
    return nullif("zone_beneficiaire", lit(UNKNOWN_ZONE))


def fit_recipient_zone_model(
    transactions: DataFrame, scratch: Scratch
) -> FallbackModel:
    """Fit each recipient's most frequent zone, falling back to similar payments for new ones."""
    labelled = (
        clean(transactions).withColumn("zone", _known_zone()).dropna(subset=["zone"])
    )

    def compute_mode(keys: Sequence[str]) -> Measured:
        counts = labelled.groupBy(*keys, "zone").agg(count("*").alias("n"))
        most_frequent = F.min(struct(-col("n"), "zone"))["zone"]
        return scratch.keep(counts.groupBy(*keys).agg(most_frequent.alias("answer")))

    *tables, global_mode = run_concurrently(
        labelled.sparkSession, compute_mode, (*_ZONE_LEVELS, ())
    ).values()
    return FallbackModel(tables, default=lit(global_mode.rows.first().answer))


def estimate_recipient_zones(
    model: FallbackModel, transactions: DataFrame
) -> DataFrame:
    """Return cleaned rows with the known (`zone_connue`) and imputed (`zone_estimee`) zone."""
    df = clean(transactions).withColumn("zone_connue", _known_zone())
    return model.with_answer(df).withColumnRenamed("answer", "zone_estimee")


def missing_fee_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing fees, and predict known fees in the holdout period for evaluation.

    Cleaning sets missing fees to zero, which understates revenue. The model is fitted on fees
    received before `TRAINING_END`.
    """
    raw_df = read_raw(spark, data_dir)
    is_train = has_fee() & received_before(TRAINING_END)
    model = fit_tariff_model(raw_df.where(is_train), Scratch(spark, "fee-estimate"))
    return estimate_fees(model, raw_df.where(~is_train)).select(
        "id_transaction", "recu_le", "montant_fcfa", "frais_connus", "frais_estimes"
    )


def recipient_zone_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown recipient zones, and predict known ones in the holdout period for evaluation.

    Cleaning marks a missing zone as unknown, which makes the payment look inter-city. The model is
    fitted on rows received before `TRAINING_END`.
    """
    clean_df = clean(read_raw(spark, data_dir))
    is_train = _known_zone().isNotNull() & received_before(TRAINING_END)
    model = fit_recipient_zone_model(
        clean_df.where(is_train), Scratch(spark, "zone-estimate")
    )
    return estimate_recipient_zones(model, clean_df.where(~is_train)).select(
        "id_transaction", "id_beneficiaire", "recu_le", "zone_connue", "zone_estimee"
    )
