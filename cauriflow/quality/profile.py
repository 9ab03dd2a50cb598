"""Column profiling for any table, and data quality checks for the clean stage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    left,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, TimestampNTZType

from cauriflow.functions.columns import alias_columns, quoted
from cauriflow.functions.measures import has_positive_amount, total
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import FAILURE, PENDING, SUCCESS
from cauriflow.sources.parquet import read_raw, read_raw_stage

_WHOLE_SECONDS = len("yyyy-MM-dd HH:mm:ss")


def _typed_cell(position: int, field: StructField) -> Column:
    """Wrap a value in a struct, using whichever of four typed fields stores it losslessly."""
    value = col(quoted(field.name))
    typed_values = dict.fromkeys(("whole", "real", "time", "text"), lit(None))
    if isinstance(field.dataType, IntegralType):
        typed_values["whole"] = value
    elif isinstance(field.dataType, NumericType):
        typed_values["real"] = when(~isnan(value), value)
    elif isinstance(field.dataType, TimestampNTZType):
        typed_values["time"] = value
    else:
        typed_values["text"] = value
    return struct(
        lit(position).alias("position"),
        typed_values["whole"].cast("long").alias("whole"),
        typed_values["real"].cast("double").alias("real"),
        typed_values["time"].cast("timestamp_ntz").alias("time"),
        typed_values["text"].cast("string").alias("text"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty-string and exact distinct counts, and its min and max.

    The table is scanned once. Grouping by column and value lets partial aggregation combine
    duplicates before the shuffle and distributes the distinct values across all tasks.
    """
    cells = df.select(
        inline(array(*(_typed_cell(*item) for item in enumerate(df.schema))))
    )
    value_counts = cells.groupBy(*cells.columns).agg(count("*").alias("n"))
    number = coalesce(col("whole").cast("double"), "real")
    text = nullif("text", lit(""))
    has_number_or_time = number.isNotNull() | col("time").isNotNull()
    counts = {
        "nb_lignes": total("n"),
        "nb_nuls": total("n", ~has_number_or_time & col("text").isNull()),
        "nb_vides": total("n", col("text") == ""),
        "nb_distincts": count_if(has_number_or_time | text.isNotNull()),
    }

    def format_bound(agg_func: Callable[[Column], Column]) -> Column:
        formatted_time = left(agg_func(col("time")).cast("string"), lit(_WHOLE_SECONDS))
        return coalesce(agg_func(text), formatted_time)

    bounds = {
        "min_nombre": F.min(number),
        "max_nombre": F.max(number),
        "min_texte": format_bound(F.min),
        "max_texte": format_bound(F.max),
    }
    stats = value_counts.groupBy("position").agg(*alias_columns(counts | bounds))
    column_names = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "position", "colonne"
    )
    return (
        column_names.join(stats, "position", "left")
        .fillna(0, list(counts))
        .select("colonne", *counts, *bounds)
    )


def check_rules(clean_df: DataFrame) -> DataFrame:
    """Count the violations of each rule in one pass. A row may violate several rules."""

    def count_violations(rule: Column) -> Column:
        return count("*") - count_if(rule)

    not_null = [
        col(name).isNotNull()
        for name in ("frais_fcfa", "zone_beneficiaire", "id_agent")
    ]
    rules = {
        "id_unique": count("*") - count_distinct("id_transaction"),
        "montant_positif": count_violations(has_positive_amount()),
        "champs_remplis": count_violations(not_null[0] & not_null[1] & not_null[2]),
        "statut_connu": count_violations(col("statut").isin(SUCCESS, FAILURE, PENDING)),
        "date_presente": count_violations(col("date_heure").isNotNull()),
    }
    return (
        clean_df.agg(*alias_columns(rules))
        .unpivot([], list(rules), "controle", "nb_violations")
        .withColumn("reussi", col("nb_violations") == 0)
    )


def audit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column before cleaning: nulls, empty strings, distinct values and range.

    NaN counts as null. Numeric ranges are reported in `min_nombre` and `max_nombre`, string and
    timestamp ranges in `min_texte` and `max_texte`.
    """
    return profile_columns(read_raw_stage(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks on the clean stage and count the violations of each.

    Ids must be non-null and unique, amounts positive, imputed columns non-null, statuses known and
    timestamps valid. All checks run even if one fails.
    """
    return check_rules(clean(read_raw(spark, data_dir)))
