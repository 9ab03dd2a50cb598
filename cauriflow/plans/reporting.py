"""The run report: raw and clean row counts, and summary metrics for successful transactions."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, to_json

from cauriflow.functions.measures import has_positive_amount, is_success, volume
from cauriflow.functions.numeric import report_percent, truncated_quotient
from cauriflow.functions.times import day_of
from cauriflow.plans.cleaning import payment_time
from cauriflow.session import parallelism
from cauriflow.sources.files import write_text
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

# Fixed run time for reports on the archived history, so that they are reproducible.
HISTORY_RUN_TIME = datetime(2024, 8, 1, 6, 0)

REPORT_SCHEMA = (
    "date_generation string, nb_lignes_brutes bigint, nb_lignes_propres bigint, "
    "nb_anomalies bigint, volume_total_fcfa bigint, taux_succes_pct double, "
    "montant_moyen_fcfa bigint"
)


def compute_report_metrics(raw_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the report metrics per group, batch or streaming, in one pass over two columns.

    The mean is truncated, unlike in the warehouse reports. Undefined metrics are null.
    """
    is_clean_success = has_positive_amount() & is_success()
    totals_df = raw_df.groupBy(*group_cols).agg(
        count("*").alias("nb_lignes_brutes"),
        count_if(has_positive_amount()).alias("nb_lignes_propres"),
        count_if(is_clean_success).alias("nb_succes"),
        volume(is_clean_success).alias("volume_total_fcfa"),
    )
    return totals_df.select(
        *group_cols,
        "nb_lignes_brutes",
        "nb_lignes_propres",
        (col("nb_lignes_brutes") - col("nb_lignes_propres")).alias("nb_anomalies"),
        "volume_total_fcfa",
        report_percent("nb_succes", "nb_lignes_propres").alias("taux_succes_pct"),
        truncated_quotient("volume_total_fcfa", "nb_succes").alias(
            "montant_moyen_fcfa"
        ),
    )


def publish_report(
    raw_df: DataFrame, path: str, run_time: datetime | None = None
) -> dict:
    """Overwrite the file at `path` with the report on all rows, as one JSON object."""
    generated_at = f"{run_time or datetime.now():%Y-%m-%d %H:%M}"
    report = {"date_generation": generated_at} | compute_report_metrics(
        raw_df
    ).first().asDict()
    write_text(
        raw_df.sparkSession, path, json.dumps(report, indent=2, ensure_ascii=False)
    )
    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, REPORT_SCHEMA, multiLine=True)


def publish_daily_reports(metrics_df: DataFrame, output_dir: str) -> None:
    """Write each day's metrics as a JSON report, overwriting that day's partition."""
    json_options = {"pretty": "true", "ignoreNullFields": "false"}
    (
        metrics_df.select("jour", to_json(struct("*"), json_options))
        .repartition(parallelism(metrics_df.sparkSession), "jour")
        .write.partitionBy("jour")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .text(output_dir)
    )


def compute_daily_metrics(raw_df: DataFrame) -> DataFrame:
    """Compute the report metrics per payment day; rows with no valid timestamp get a null day."""
    return compute_report_metrics(
        raw_df.withColumn("jour", day_of(payment_time(raw_df))), "jour"
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run report on the raw transactions and return it as written.

    The report covers all rows, not a single day. Anomalies are the rows that cleaning drops; volume
    and mean cover successful payments only.
    """
    path = Scratch(spark, "daily-report").path("report.json")
    publish_report(read_raw(spark, data_dir), path, HISTORY_RUN_TIME)
    return read_report(spark, path)


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report for every payment day in one pass.

    Each day gets its own JSON file and one row in the result. The daily totals, including the null
    day for rows with no valid timestamp, add up to the run report.
    """
    scratch = Scratch(spark, "report-backfill")
    metrics_df = scratch.store(compute_daily_metrics(read_raw(spark, data_dir)))
    publish_daily_reports(metrics_df, scratch.path("reports"))
    return metrics_df
