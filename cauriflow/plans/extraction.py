"""Extract source CSV files into the raw Parquet stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cauriflow.concurrency import run_concurrently
from cauriflow.errors import DataError
from cauriflow.plans.metrics import record_metrics
from cauriflow.schemas import CSV_LINES
from cauriflow.session import steady_splits
from cauriflow.sources.csv_lines import (
    list_hidden_deliveries,
    restore_files,
    scan_text,
    number_scanned_lines,
)
from cauriflow.sources.csv_records import (
    KNOWN_COLUMNS,
    hidden_file_faults,
    parse_lines,
    parse_multiline_files,
)
from cauriflow.sources.parquet import WriteResult, read_table, write_table
from cauriflow.sources.scratch import Scratch


@dataclass(frozen=True)
class RawStage:
    rows: DataFrame
    metrics: dict[str, int]


def write_raw_stage(
    spark: SparkSession,
    source_dir: str,
    raw_path: str,
    quarantine_path: str,
    strict: bool = False,
    multiline: bool = False,
) -> RawStage:
    """Overwrite the raw stage from the CSV files under `source_dir` and record its row count.

    Malformed lines go to `quarantine_path` with their file name, line number and reason, as do the
    names of files that Spark cannot read. In strict mode, any such error fails the job before the
    existing stage is modified. Each record is one line, unless `multiline` allows line breaks in
    quoted fields. Each line is written once, directly to its destination.
    """
    with Scratch(spark, "extraction") as scratch, steady_splits(spark):
        if multiline:
            parsed = parse_multiline_files(spark, source_dir)
        else:
            parsed = parse_lines(
                number_scanned_lines(scan_text(spark.read, source_dir)), scratch
            )
        outputs = {quarantine_path: parsed.faults, raw_path: parsed.records}
        if hidden_files := list_hidden_deliveries(spark, source_dir):
            outputs[quarantine_path] = parsed.faults.unionByName(
                hidden_file_faults(spark, hidden_files)
            )

        def write_output(path: str) -> WriteResult:
            return write_table(outputs[path], path)

        if strict:
            faults = write_output(quarantine_path)
            _require_no_faults(faults, quarantine_path)
            records = write_output(raw_path)
        else:
            faults, records = run_concurrently(spark, write_output, outputs).values()
    metrics = {"nb_lignes_rejetees": faults.count, "nb_lignes_brutes": records.count}
    record_metrics(spark, raw_path, metrics)
    return RawStage(records.rows, metrics)


def _require_no_faults(faults: WriteResult, quarantine_path: str) -> None:
    if faults.count:
        fault = faults.rows.orderBy("nom_fichier", "num_ligne").first()
        line_prefix = "" if fault.num_ligne is None else f"line {fault.num_ligne} of "
        raise DataError(
            f"{fault.raison} in {line_prefix}{fault.nom_fichier}; "
            f"all {faults.count} faults are in {quarantine_path}"
        )


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files, extract them and return the raw stage.

    Each parseable data line becomes one row, including duplicates and lines without a positive
    amount. The memo (`motif`) is the only pass-through column returned.
    """
    scratch = Scratch(spark, "extract")
    source_dir = scratch.path("deliveries")
    restore_files(read_table(spark, data_dir, CSV_LINES), source_dir)
    raw_df = write_raw_stage(
        spark, source_dir, scratch.path("raw"), scratch.path("quarantine")
    ).rows
    memo = col("motif") if "motif" in raw_df.columns else lit(None).cast("string")
    return raw_df.select(*KNOWN_COLUMNS, memo.alias("motif"))
