"""Read and write Parquet tables and stages."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cauriflow.functions.columns import alias_columns
from cauriflow.schemas import RAW, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the declared columns of the raw transactions, for analysis."""
    return read_table(spark, data_dir, RAW)


def read_raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions with any extra columns, for jobs that must pass them through."""
    return spark.read.parquet(table_path(data_dir, RAW))


def read_with_schema_of(rows: DataFrame, *paths: str) -> DataFrame:
    """Read Parquet folders with the schema of `rows`. Works even if they contain no data files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(*paths)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    return spark.createDataFrame([], schema).where(lit(False))


@dataclass(frozen=True)
class WriteResult:
    """A table read back from storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def write_table(rows: DataFrame, path: str, /, **metrics: Column) -> WriteResult:
    """Overwrite a table, computing the aggregates in `metrics` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *alias_columns({"count": F.count("*")} | metrics)
    )
    observed_df.write.mode("overwrite").parquet(path)
    metric_values = observation.get
    return WriteResult(
        read_with_schema_of(rows, path), metric_values["count"], metric_values
    )


def write_partitions(
    rows: DataFrame, path: str, column: str, keep_others: bool = False
) -> None:
    """Overwrite a table partitioned by `column`, or only the partitions in `rows` if `keep_others`.

    Rebalancing writes one file per small partition and splits a large one across several tasks.
    """
    (
        rows.hint("rebalance", column)
        .write.partitionBy(column)
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .mode("overwrite")
        .parquet(path)
    )
