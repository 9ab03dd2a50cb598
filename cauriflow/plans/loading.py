"""Load the clean stage into the flat warehouse table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit
from pyspark.sql.types import StructType

from cauriflow.functions.columns import quoted
from cauriflow.plans.cleaning import write_clean_stage
from cauriflow.plans.metrics import record_metrics
from cauriflow.schemas import RAW
from cauriflow.sources.parquet import table_path
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.warehouse import Warehouse, connect, create_catalog_database

logger = logging.getLogger(__name__)

FLAT_TABLE = "transactions_mobile_money"


@dataclass(frozen=True)
class PreparedLoad:
    """A staged, uncommitted load, with its row count and the columns dropped to fit the schema."""

    name: str
    count: int
    left_out: list[str]


def align_to_table_schema(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, list[str]]:
    """Return `df` conformed to `schema`, and the names of the extra columns that were dropped.

    Columns are matched by name, ignoring case. Missing columns and failed casts become null.
    """
    source_columns = {name.lower(): name for name in df.columns}
    aligned_columns = []
    for field in schema:
        name = source_columns.pop(field.name.lower(), None)
        value = lit(None) if name is None else col(quoted(name))
        aligned_columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*aligned_columns), list(source_columns.values())


def prepare_load(
    spark: SparkSession, clean_path: str, warehouse: Warehouse, table: str = FLAT_TABLE
) -> PreparedLoad:
    """Stage the clean data in the warehouse, aligned to the table's schema if the table exists."""
    df = spark.read.parquet(clean_path)
    dropped_columns = []
    if warehouse.has(table):
        df, dropped_columns = align_to_table_schema(df, warehouse.read(table).schema)
    if dropped_columns:
        logger.warning(
            "%s lacks the delivered columns %s", table, ", ".join(dropped_columns)
        )
    if not warehouse.observes_writes():
        return PreparedLoad(warehouse.prepare(df, table), df.count(), dropped_columns)
    observation = Observation()
    load_name = warehouse.prepare(
        df.observe(observation, F.count("*").alias("count")), table
    )
    return PreparedLoad(load_name, observation.get["count"], dropped_columns)


def commit_load(
    load: PreparedLoad, warehouse: Warehouse, table: str = FLAT_TABLE
) -> dict:
    """Idempotently commit a prepared load to the table and return its metrics."""
    warehouse.commit(load.name, table)
    logger.info("loaded %d rows into %s", load.count, table)
    return {"nb_lignes_chargees": load.count, "colonnes_non_chargees": load.left_out}


def load_clean_stage(
    spark: SparkSession,
    clean_path: str,
    warehouse: Warehouse | str | None = None,
    table: str = FLAT_TABLE,
) -> dict:
    """Append the clean stage to a warehouse table, preserving its existing rows and schema.

    The table is created if missing. The load is append-only, so running it twice duplicates rows.
    """
    target = connect(spark, warehouse)
    return commit_load(prepare_load(spark, clean_path, target, table), target, table)


def control_totals(loaded_df: DataFrame) -> DataFrame:
    """Compute control totals per operator to verify loaded amounts, timestamps and long strings."""
    return loaded_df.groupBy("operateur").agg(
        F.count("*").alias("nb_lignes"),
        F.sum("montant_fcfa").alias("volume_fcfa"),
        F.sum("frais_fcfa").alias("frais_total_fcfa"),
        F.min("date_heure").alias("premiere_date"),
        F.max("date_heure").alias("derniere_date"),
        coalesce(F.sum(length("motif")), lit(0)).alias("nb_caracteres_motif"),
    )


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean stage into a new catalog warehouse and return the table's control totals.

    Reconciling these per-operator totals with the source shows whether the load lost rows or
    corrupted amounts, timestamps or long strings.
    """
    scratch = Scratch(spark, "load")
    warehouse = connect(
        spark, create_catalog_database(spark, scratch.path("warehouse"))
    )
    clean_path = scratch.path("clean")
    stage = write_clean_stage(spark, table_path(data_dir, RAW), clean_path)
    load_metrics = load_clean_stage(spark, clean_path, warehouse)
    record_metrics(spark, clean_path, stage.metrics | load_metrics)
    return control_totals(warehouse.read(FLAT_TABLE))
