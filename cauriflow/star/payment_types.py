"""Backfill a payment type dimension into an existing star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cauriflow.errors import DataError
from cauriflow.functions.measures import has_id
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.operators.keys import assign_surrogate_keys, get_max_key
from cauriflow.operators.ranking import max_stored_row_per_key
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import FACTS
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import TableSet, Update
from cauriflow.star.model import FACT_COLUMNS, fact_partition

TYPES = "dim_type"
UNKNOWN_TYPE = "Inconnu"


def _extend_type_dimension(update: Update, type_names: DataFrame) -> None:
    existing_types = update.read_or_empty(TYPES, "nom_type string, id_type bigint")
    unknown_type = update.spark.range(1, numPartitions=1).select(lit(UNKNOWN_TYPE))
    new_names = (
        type_names.union(unknown_type)
        .distinct()
        .join(existing_types, "nom_type", "left_anti")
    )
    new_types = assign_surrogate_keys(
        new_names, "nom_type", "id_type", get_max_key(existing_types, "id_type")
    )
    update.replace(TYPES, existing_types.unionByName(new_types).hint("rebalance"))


def backfill_types(tables: TableSet, transactions: DataFrame) -> None:
    """Backfill `id_type` on each stored fact from its latest version with a non-null type.

    Unmatched facts keep their existing type or default to `Inconnu`. The dimension and facts are
    published atomically, and only if the fact count is unchanged. Surrogate keys never change.
    """
    typed_rows = clean(transactions).withColumnRenamed("type_transaction", "nom_type")
    typed_rows = typed_rows.select("id_transaction", "recu_le", "nom_type").dropna(
        subset=["nom_type"]
    )
    with Scratch(tables.spark, "payment-types") as scratch, tables.update() as update:
        _extend_type_dimension(update, typed_rows.select("nom_type"))
        types = measure(update.read(TYPES))
        unknown_key = types.rows.where(col("nom_type") == UNKNOWN_TYPE).first().id_type
        versions = typed_rows.where(has_id())
        latest_versions = max_stored_row_per_key(
            versions, ["id_transaction"], ["recu_le", "nom_type"]
        )
        type_keys = lookup_join(latest_versions, types, "nom_type").selectExpr(
            "id_transaction", "id_type AS new"
        )

        facts = update.read(FACTS)
        fallback_columns = ["id_type"] if "id_type" in facts.columns else []
        backfilled = lookup_join(facts, scratch.keep(type_keys), "id_transaction")
        backfilled = backfilled.withColumn(
            "id_type", coalesce("new", *fallback_columns, lit(unknown_key))
        )
        update.replace(FACTS, backfilled.drop("new"), fact_partition())
        if (count_before := facts.count()) != (
            count_after := update.read(FACTS).count()
        ):
            raise DataError(
                f"adding the type turned {count_before} facts into {count_after}"
            )


def payment_type_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill payment types on a copy of the fact table and return it with the type key and name.

    Facts with no type in any version default to `Inconnu`, so reports by type include every fact.
    """
    tables = TableSet(spark, Scratch(spark, "type-backfill").path("star"))
    with tables.update() as update:
        update.replace(FACTS, read_table(spark, data_dir, FACTS), fact_partition())
    backfill_types(tables, read_raw(spark, data_dir))
    labelled = lookup_join(tables.read(FACTS), measure(tables.read(TYPES)), "id_type")
    return labelled.select(*FACT_COLUMNS, "id_type", "nom_type")
