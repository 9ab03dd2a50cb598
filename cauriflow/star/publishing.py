"""Star schema exports: SQL report results, a denormalized snapshot and warehouse tables."""

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cauriflow.concurrency import run_concurrently
from cauriflow.functions.measures import total
from cauriflow.functions.times import month_label
from cauriflow.schemas import FACTS
from cauriflow.sources.parquet import (
    read_with_schema_of,
    read_table,
    table_path,
    write_partitions,
    write_table,
)
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.warehouse import Warehouse, connect, create_catalog_database
from cauriflow.star.model import DIMENSIONS, FACT_COLUMNS, STAR_TABLES, Star

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_NAME = re.compile(r"^\s*--\s*name:\s*(\w+)\s*$", re.MULTILINE)


def read_standard_script() -> str:
    """Read the bundled SQL script that defines the five standard reports."""
    return (
        files(__package__)
        .joinpath("scripts", "standard_reports.sql")
        .read_text("utf-8")
    )


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a SQL script into statements keyed by `-- name:` comment, or by position if unnamed."""
    segments = _STATEMENT.findall(script)
    statements = [
        text for text in segments if re.sub(_COMMENT, "", text, flags=re.DOTALL).strip()
    ]
    statements_by_name = {}
    for position, statement in enumerate(statements, start=1):
        name_match = _NAME.search(statement)
        name = name_match[1] if name_match else f"statement_{position}"
        if name in statements_by_name:
            raise ValueError(f"two statements are named {name}")
        statements_by_name[name] = statement
    return statements_by_name


def publish_sql_reports(
    spark: SparkSession, star: Star, script: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run a SQL script against the star schema and overwrite one Parquet directory per query.

    All queries are analysed before any write, so an analysis error leaves existing output intact.
    """
    star.register_views()
    results = {
        name: spark.sql(query) for name, query in parse_named_statements(script).items()
    }

    def write_report(name: str) -> DataFrame:
        return write_table(results[name], f"{output_dir}/{name}").rows

    return run_concurrently(spark, write_report, results)


def load_star(star: Star, warehouse: Warehouse) -> None:
    """Replace the star schema's warehouse tables together, keeping facts and dimensions consistent."""
    dimensions = {
        dimension.table: star.read(dimension.table) for dimension in DIMENSIONS.values()
    }
    warehouse.replace(dimensions | {FACTS: star.facts.select(*FACT_COLUMNS)})


def export_snapshot(star: Star, output_path: str) -> DataFrame:
    """Overwrite and return a denormalized snapshot of all facts, partitioned by month."""
    snapshot = star.labelled_facts().select(
        "id_transaction",
        "montant_fcfa",
        "statut",
        "nom_operateur",
        "jour",
        month_label("jour").alias("annee_mois"),
        "nom_zone",
        "region",
    )
    write_partitions(snapshot, output_path, "annee_mois")
    return read_with_schema_of(snapshot, output_path).select(*snapshot.columns)


def star_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard SQL reports and return the row and transaction counts of each.

    The five reports are defined in a SQL file that analysts edit directly. Counts are read back
    from the published output.
    """
    output_dir = Scratch(spark, "sql-reports").path("reports")
    star = Star.in_folder(spark, data_dir)
    published = publish_sql_reports(spark, star, read_standard_script(), output_dir)

    def summarize_report(name: str, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("total_transactions", "nb_transactions").agg(
            lit(name).alias("rapport"),
            count("*").alias("nb_lignes"),
            total("nb_transactions").alias("nb_transactions"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_report(*report) for report in published.items()),
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema in a catalog warehouse and export a denormalized snapshot from it.

    The snapshot has one row per fact with labels in place of keys, for tools that cannot join.
    Null or unmatched keys yield null labels.
    """
    scratch = Scratch(spark, "warehouse-export")
    warehouse = connect(
        spark, create_catalog_database(spark, scratch.path("warehouse"))
    )
    for name in STAR_TABLES:
        warehouse.attach(
            name, table_path(data_dir, name), read_table(spark, data_dir, name).schema
        )
    return export_snapshot(Star.in_warehouse(warehouse), scratch.path("snapshot"))
