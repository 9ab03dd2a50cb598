"""The daily ETL job: extraction, cleaning, load and report, resumable after a failure."""

import logging
import re
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    when,
    xxhash64,
)

from cauriflow.errors import DataError, DrillInterruption, SettingError
from cauriflow.functions.measures import total
from cauriflow.plans.cleaning import write_clean_stage
from cauriflow.plans.extraction import write_raw_stage
from cauriflow.plans.journal import DEFAULT_LEASE, RunJournal
from cauriflow.plans.loading import (
    FLAT_TABLE,
    PreparedLoad,
    commit_load,
    load_clean_stage,
    prepare_load,
)
from cauriflow.plans.reporting import HISTORY_RUN_TIME, publish_report, read_report
from cauriflow.schemas import CSV_LINES, RAW
from cauriflow.sources.csv_lines import restore_files
from cauriflow.sources.files import (
    VersionedDocument,
    exists,
    make_folder,
    move_if_absent,
)
from cauriflow.sources.parquet import read_table, table_path, write_table
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.warehouse import (
    CatalogWarehouse,
    Warehouse,
    connect,
    create_catalog_database,
)

logger = logging.getLogger(__name__)

SourceFormat = Literal["csv", "multiline-csv", "parquet"]
SOURCE_FORMATS = get_args(SourceFormat)


@dataclass(frozen=True)
class DailyRun:
    """One ETL run. `stages` is the root path for the raw and clean stages, quarantine and journal.

    A run is identified by `name`, which defaults to the date of `run_time`. Restarting an
    unfinished run resumes it. Restarting a completed run logs a warning and skips all steps, or
    raises `DataError` if the source has changed.
    """

    source: str
    stages: str
    report: str
    warehouse: Warehouse | str | None = field(default=None, repr=False)
    table: str = FLAT_TABLE
    source_format: SourceFormat = "csv"
    time_format: str | None = None
    run_time: datetime = field(default_factory=datetime.now)
    name: str | None = None
    strict: bool = False
    lease: timedelta = DEFAULT_LEASE

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_][\w.-]*", self.run_id):
            raise SettingError(
                "a run's name has letters, digits, and after those . - or _"
            )

    @property
    def run_id(self) -> str:
        return self.name or f"{self.run_time:%Y%m%d}"

    @property
    def quarantine(self) -> str:
        return f"{self.stages}/quarantine/{self.run_id}"

    @property
    def _set_aside(self) -> str:
        return f"{self.stages}/unfinished/{self.run_id}"

    def stage(self, spark: SparkSession, name: str) -> str:
        """Return the shared stage path, or a per-run path if superseded while unfinished."""
        return f"{self._set_aside if exists(spark, self._set_aside) else self.stages}/{name}"

    def journal(self, spark: SparkSession) -> RunJournal:
        return RunJournal(spark, f"{self.stages}/journal", self.run_id, self.lease)

    def _is_complete(self, spark: SparkSession) -> bool:
        return self.journal(spark).step("rapport")["finished"]

    def _claim_stages(self, spark: SparkSession) -> None:
        """Take ownership of the shared stages, first moving any that an unfinished run needs."""
        ownership_doc = VersionedDocument(spark, f"{self.stages}/journal/stages")
        revision, ownership = ownership_doc.read()
        owner = replace(self, name=ownership.get("run_id", self.run_id))
        is_superseded = owner.run_id != self.run_id and not owner._is_complete(spark)
        if ownership and (is_superseded or exists(spark, owner._set_aside)):
            make_folder(spark, owner._set_aside)
            for name in ("raw", "clean"):
                if exists(spark, f"{self.stages}/{name}"):
                    move_if_absent(
                        spark, f"{self.stages}/{name}", owner.stage(spark, name)
                    )
        ownership_doc.write(
            {} if exists(spark, self._set_aside) else {"run_id": self.run_id}, revision
        )

    def _source_fingerprint(self, spark: SparkSession) -> int | None:
        """Hash the source files' paths, sizes and modification times without reading content."""
        files_df = spark.read.load(self.source, "binaryFile", recursiveFileLookup=True)
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def run(self, spark: SparkSession) -> dict[str, Any]:
        """Run the unfinished steps in order, stopping on failure, and return all steps' metrics."""
        warehouse = connect(spark, self.warehouse)

        def extract() -> dict[str, int]:
            journal.note("extraction", source=self._source_fingerprint(spark))
            if self.source_format == "parquet":
                write_result = write_table(spark.read.parquet(self.source), raw_path)
                return {"nb_lignes_rejetees": 0, "nb_lignes_brutes": write_result.count}
            multiline = self.source_format == "multiline-csv"
            return write_raw_stage(
                spark, self.source, raw_path, self.quarantine, self.strict, multiline
            ).metrics

        def transform() -> dict[str, int]:
            stage = write_clean_stage(
                spark, raw_path, clean_path, self.strict, self.time_format
            )
            return stage.metrics

        def load() -> dict[str, Any]:
            # The journal records at most one prepared load, and only that load is ever committed.
            if "load" not in journal.step("chargement"):
                prepared_load = prepare_load(spark, clean_path, warehouse, self.table)
                journal.note("chargement", load=asdict(prepared_load))
            recorded_load = PreparedLoad(**journal.step("chargement")["load"])
            return commit_load(recorded_load, warehouse, self.table)

        def report() -> dict[str, Any]:
            return publish_report(
                spark.read.parquet(raw_path), self.report, self.run_time
            )

        with self.journal(spark) as journal:
            was_complete = self._is_complete(spark)
            if not was_complete:
                self._claim_stages(spark)
            elif journal.step("extraction")["source"] == self._source_fingerprint(
                spark
            ):
                logger.warning(
                    "run %s was already complete; nothing is done", self.run_id
                )
            else:
                raise DataError(
                    f"run {self.run_id} has finished on other input: name a new run"
                )
            raw_path = self.stage(spark, "raw")
            clean_path = self.stage(spark, "clean")
            return (
                journal.run_step("extraction", extract)
                | journal.run_step("transformation", transform)
                | journal.run_step("chargement", load)
                | journal.run_step("rapport", report)
                | {"deja_termine": was_complete}
            )


def _build_history_run(
    spark: SparkSession, scratch: Scratch, source: str, source_format: SourceFormat
) -> DailyRun:
    """Build a run that loads the archived history into a new catalog warehouse."""
    return DailyRun(
        source=source,
        source_format=source_format,
        stages=scratch.path("stages"),
        report=scratch.path("report.json"),
        warehouse=connect(
            spark, create_catalog_database(spark, scratch.path("warehouse"))
        ),
        run_time=HISTORY_RUN_TIME,
    )


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the archived CSV files and return a row count reconciliation.

    The result is a single row with the rejected, raw, clean and loaded row counts, followed by the
    metrics of the published report.
    """
    scratch = Scratch(spark, "daily-run")
    restore_files(read_table(spark, data_dir, CSV_LINES), scratch.path("deliveries"))
    daily_run = _build_history_run(spark, scratch, scratch.path("deliveries"), "csv")
    metrics = daily_run.run(spark)
    return read_report(spark, daily_run.report).select(
        lit(metrics["nb_lignes_rejetees"]).cast("long").alias("nb_lignes_rejetees"),
        "nb_lignes_brutes",
        "nb_lignes_propres",
        "nb_anomalies",
        daily_run.warehouse.read(daily_run.table)
        .agg(count("*"))
        .scalar()
        .alias("nb_lignes_chargees"),
        "volume_total_fcfa",
        "taux_succes_pct",
        "montant_moyen_fcfa",
    )


class _FailAfterWriteWarehouse(CatalogWarehouse):
    """A warehouse that simulates a lost connection just after commit, to test recovery."""

    def commit(self, load_name: str, table: str) -> None:
        super().commit(load_name, table)
        raise DrillInterruption("stopped before the load counted as finished")


def audit_run(spark: SparkSession, daily_run: DailyRun) -> DataFrame:
    """Return each step's attempts and current output row count and volume for the latest run."""
    steps = daily_run.journal(spark).steps()
    outputs = {
        "extraction": (
            spark.read.parquet(daily_run.stage(spark, "raw")),
            "montant_fcfa",
        ),
        "transformation": (
            spark.read.parquet(daily_run.stage(spark, "clean")),
            "montant_fcfa",
        ),
        "chargement": (
            connect(spark, daily_run.warehouse).read(daily_run.table),
            "montant_fcfa",
        ),
        "rapport": (read_report(spark, daily_run.report), "volume_total_fcfa"),
    }
    step_totals = [
        df.agg(
            lit(step_name).alias("etape"),
            lit(steps[step_name]["attempts"]).alias("nb_tentatives"),
            count("*").alias("nb_lignes"),
            total(amount_col).alias("volume_fcfa"),
        )
        for step_name, (df, amount_col) in outputs.items()
    ]
    return reduce(DataFrame.unionByName, step_totals)


def daily_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: inject a failure in the load step, restart the run and audit its outputs.

    Returns one row per step. Only the load should show a second attempt, and the warehouse should
    have the same row count and volume as the clean stage.
    """
    scratch = Scratch(spark, "daily-restart")
    daily_run = _build_history_run(spark, scratch, table_path(data_dir, RAW), "parquet")
    with suppress(DrillInterruption):
        replace(
            daily_run,
            warehouse=_FailAfterWriteWarehouse(spark, daily_run.warehouse.database),
        ).run(spark)
    daily_run.run(spark)
    return audit_run(spark, daily_run)


def warehouse_shared_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a standalone load, then a daily run, to one table; aggregate by source and operator.

    The table keeps the schema created by the first load. Rows from the CSV files are identified by
    their null arrival timestamp.
    """
    scratch = Scratch(spark, "shared-load")
    daily_run = _build_history_run(spark, scratch, scratch.path("deliveries"), "csv")
    write_clean_stage(spark, table_path(data_dir, RAW), scratch.path("clean"))
    load_clean_stage(spark, scratch.path("clean"), daily_run.warehouse)
    restore_files(read_table(spark, data_dir, CSV_LINES), daily_run.source)
    daily_run.run(spark)
    loaded_df = daily_run.warehouse.read(daily_run.table)
    origin = when(col("recu_le").isNull(), CSV_LINES).otherwise(RAW)
    return loaded_df.groupBy(origin.alias("origine"), "operateur").agg(
        count("*").alias("nb_lignes"),
        total("montant_fcfa").alias("volume_fcfa"),
        total("frais_fcfa").alias("frais_total_fcfa"),
        count_distinct("id_expediteur").alias("nb_expediteurs"),
        lit(len(loaded_df.columns)).alias("nb_colonnes"),
    )
