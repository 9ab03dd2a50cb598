"""Clean raw transactions using only narrow transformations (no shuffle).

Cleaning is idempotent, so analyses accept either the raw or the clean stage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hour,
    isnan,
    lit,
    month,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from cauriflow.errors import DataError
from cauriflow.functions.columns import null_if_empty
from cauriflow.functions.measures import has_fee, has_positive_amount, is_success
from cauriflow.functions.numeric import fee_rate_percent
from cauriflow.functions.times import is_weekend, parse_local_time, parse_time_as
from cauriflow.plans.metrics import record_metrics
from cauriflow.schemas import NO_AGENT, RAW, UNKNOWN_ZONE
from cauriflow.sources.parquet import table_path, write_table
from cauriflow.sources.scratch import Scratch

DERIVED_COLUMNS = (
    "heure",
    "mois",
    "est_weekend",
    "montant_net_fcfa",
    "taux_frais_pct",
    "inter_ville",
)


def keep_positive_amounts(rows: DataFrame) -> DataFrame:
    """Drop rows whose amount is missing, zero or negative. No other step removes rows."""
    if isinstance(rows.schema["montant_fcfa"].dataType, DoubleType | FloatType):
        rows = rows.where(~isnan("montant_fcfa"))
    return rows.where(has_positive_amount())


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in all columns, including unknown ones."""
    return rows.replace("", None)


def _fee_as_long() -> Column:
    return when(has_fee(), col("frais_fcfa").try_cast("long")).otherwise(0)


def fill_gaps(rows: DataFrame) -> DataFrame:
    """Truncate fees to whole francs and fill defaults for a missing fee, recipient zone or agent.

    A fee that is infinite or overflows 64 bits is not missing, so it becomes null instead of 0.
    """
    return rows.withColumns(
        {
            "frais_fcfa": _fee_as_long(),
            "zone_beneficiaire": coalesce("zone_beneficiaire", lit(UNKNOWN_ZONE)),
            "id_agent": coalesce("id_agent", lit(NO_AGENT)),
        }
    )


def payment_time(rows: DataFrame) -> Column:
    """Return the payment timestamp for raw or clean rows, or null if it cannot be parsed."""
    is_string = isinstance(rows.schema["date_heure"].dataType, StringType)
    return parse_local_time("date_heure") if is_string else col("date_heure")


def parse_times(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_heure", payment_time(rows))


def enrich(rows: DataFrame) -> DataFrame:
    """Add hour, month, weekend flag, net amount, fee rate and inter-city flag."""
    amount = col("montant_fcfa")
    fee = col("frais_fcfa")
    same_zone = col("zone_expediteur") == col("zone_beneficiaire")
    return rows.withColumns(
        {
            "heure": hour("date_heure"),
            "mois": month("date_heure"),
            "est_weekend": is_weekend("date_heure"),
            "montant_net_fcfa": amount - fee,
            "taux_frais_pct": fee_rate_percent(fee, amount),
            "inter_ville": when(same_zone, 0).otherwise(1),
        }
    )


def clean(transactions: DataFrame) -> DataFrame:
    """Clean and enrich transactions, preserving duplicate rows and unknown columns."""
    return (
        transactions.transform(keep_positive_amounts)
        .transform(blank_to_null)
        .transform(fill_gaps)
        .transform(parse_times)
        .transform(enrich)
    )


def filter_valid_times(transactions: DataFrame) -> DataFrame:
    """Return cleaned transactions that have a valid payment timestamp.

    Spark inlines a column's expression into every filter on it. Wrapping the timestamp in a
    single-element `explode` prevents this, so the string is parsed only once.
    """
    parsed = transactions.withColumn(
        "date_heure", explode(array(payment_time(transactions)))
    )
    return clean(parsed.where(col("date_heure").isNotNull()))


def successes(transactions: DataFrame) -> DataFrame:
    """Return cleaned successful payments. Filtering first enables predicate pushdown."""
    return clean(transactions.where(is_success()))


def filter_dated_successes(transactions: DataFrame) -> DataFrame:
    """Return cleaned successful payments that have a valid payment timestamp."""
    return filter_valid_times(transactions.where(is_success()))


def standardize_times(raw_df: DataFrame, pattern: str) -> DataFrame:
    """Convert payment timestamps that match `pattern` to the standard format."""
    standardized_time = parse_time_as("date_heure", pattern).cast("string")
    return raw_df.withColumn("date_heure", coalesce(standardized_time, "date_heure"))


def require_valid_times(raw_df: DataFrame) -> None:
    """Raise `DataError` if a row kept by cleaning has a non-empty, unparseable timestamp."""
    is_invalid = (
        null_if_empty("date_heure").isNotNull()
        & parse_local_time("date_heure").isNull()
    )
    bad_row = (
        keep_positive_amounts(raw_df).where(is_invalid).select("date_heure").first()
    )
    if bad_row is not None:
        raise DataError(
            f"date_heure {bad_row.date_heure!r} is not a valid yyyy-MM-dd HH:mm:ss"
        )


def require_valid_fees(raw_df: DataFrame) -> None:
    """Raise `DataError` if a row kept by cleaning has a fee that cannot be cast to long."""
    bad_row = (
        keep_positive_amounts(raw_df)
        .where(_fee_as_long().isNull())
        .select("frais_fcfa")
        .first()
    )
    if bad_row is not None:
        raise DataError(f"frais_fcfa {bad_row.frais_fcfa} is out of range")


@dataclass(frozen=True)
class CleanStage:
    rows: DataFrame
    metrics: dict[str, int]


def write_clean_stage(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    strict: bool = False,
    time_format: str | None = None,
) -> CleanStage:
    """Overwrite the clean stage from the raw stage and record its row and column counts.

    In strict mode, an invalid timestamp or fee fails the job before existing output is modified.
    Timestamps may also match `time_format`, a Spark datetime pattern such as `dd/MM/yyyy HH:mm`.
    """
    raw_df = spark.read.parquet(raw_path)
    if time_format:
        raw_df = standardize_times(raw_df, time_format)
    if strict:
        require_valid_times(raw_df)
        require_valid_fees(raw_df)
    clean_table = write_table(clean(raw_df), clean_path)
    metrics = {
        "nb_lignes_propres": clean_table.count,
        "nb_colonnes": len(clean_table.rows.columns),
    }
    record_metrics(spark, clean_path, metrics)
    return CleanStage(clean_table.rows, metrics)


def clean_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean stage from the raw stage and return it.

    Keep every row with a positive amount, fill missing values, parse timestamps and add the six
    `DERIVED_COLUMNS`.
    """
    clean_path = Scratch(spark, "clean-enrich").path("clean")
    return write_clean_stage(spark, table_path(data_dir, RAW), clean_path).rows
