"""Repair payment timestamps, which cleaning can only set to null or accept as is."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from cauriflow.functions.columns import ColumnOrName, as_column, null_if_empty
from cauriflow.functions.times import DAY, HOUR, duration, parse_time_as
from cauriflow.plans.cleaning import clean, enrich
from cauriflow.sources.parquet import read_raw

# Alternative timestamp formats used by export tools, as Spark datetime patterns.
OTHER_TIME_FORMATS = (
    "dd/MM/yyyy HH'h'mm",
    "dd/MM/yyyy HH:mm",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)
MAX_PLAUSIBLE_DELAY = 90 * DAY


def is_plausible(time: ColumnOrName = "date_heure") -> Column:
    """Check that `time` falls within the `MAX_PLAUSIBLE_DELAY` leading up to the row's arrival."""
    arrival_time = col("recu_le")
    return as_column(time).between(
        arrival_time - duration(MAX_PLAUSIBLE_DELAY), arrival_time
    )


def _null_if_implausible(time: Column) -> Column:
    return when(is_plausible(time), time)


def _time_repair_candidates() -> dict[str, Column]:
    """Map each defect to a timestamp repaired from `date_heure` or `texte`, or null if implausible.

    Year repairs shift by a calendar year, 365 days or 366 days and pick the closest to arrival.
    """
    time = col("date_heure")
    parsed_times = (parse_time_as("texte", pattern) for pattern in OTHER_TIME_FORMATS)
    year_offsets = (expr("INTERVAL 1 YEAR"), duration(365 * DAY), duration(366 * DAY))
    shifted_times = [
        ts for offset in year_offsets for ts in (time + offset, time - offset)
    ]
    return {
        "autre_format": _null_if_implausible(
            when(time.isNull(), coalesce(*parsed_times))
        ),
        "heure_en_avance": _null_if_implausible(time - duration(HOUR)),
        "annee_fausse": greatest(*map(_null_if_implausible, shifted_times)),
    }


def _with_time_text(transactions: DataFrame) -> DataFrame:
    return clean(
        transactions.withColumn(
            "texte", null_if_empty(col("date_heure").cast("string"))
        )
    )


def with_repaired_times(transactions: DataFrame) -> DataFrame:
    """Return all clean rows, with invalid timestamps replaced as in `propose_time_repairs`."""
    repaired = coalesce(
        _null_if_implausible(col("date_heure")),
        *_time_repair_candidates().values(),
        "recu_le",
    )
    repaired_df = _with_time_text(transactions).withColumn("date_heure", repaired)
    return enrich(repaired_df.drop("texte"))


def propose_time_repairs(raw: DataFrame) -> DataFrame:
    """Return clean rows that lack a plausible timestamp, with their `defaut` and `date_proposee`.

    A repair is accepted only if it is consistent with the arrival time. If none is, the arrival
    time is used as an estimate, since most rows arrive within minutes.
    """
    time = col("date_heure")
    repairs = _time_repair_candidates()
    defect = coalesce(
        *(when(col(name).isNotNull(), name) for name in repairs),
        when(col("texte").isNull(), "absente").when(time.isNull(), "illisible"),
        lit("invraisemblable"),
    )
    return (
        _with_time_text(raw)
        .where(_null_if_implausible(time).isNull())
        .withColumns(repairs)
        .select(
            "id_transaction",
            "recu_le",
            "texte",
            defect.alias("defaut"),
            coalesce(*repairs, "recu_le").alias("date_proposee"),
            coalesce(*repairs).isNull().alias("estimee"),
        )
    )


def payment_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a correction for every missing, unparseable or implausible payment timestamp.

    Repairs cover alternative formats, a clock running one hour fast and a year that is off by
    one. `estimee` flags rows for which no repair is plausible.
    """
    return propose_time_repairs(read_raw(spark, data_dir))
