"""Warehouse backends: a SQL database, a Spark catalog database, or a folder of Parquet tables.

An address is `postgresql://user:password@host/database`, any JDBC URL, `catalog:<database>` or
`parquet:<folder>`.

Tables are loaded in two phases. `prepare` does the expensive write to a staging area that readers
do not query. `commit` then moves the rows into the table. It is idempotent, so it can be retried
after any failure without duplicating rows.
"""

import json
import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile
from pyspark.sql.types import StructType

from cauriflow.errors import SettingError
from cauriflow.functions.columns import quoted
from cauriflow.sources.files import exists, move_data_files
from cauriflow.sources.parquet import table_path

ADDRESS_ENV_VAR = "CAURIFLOW_WAREHOUSE"
DEFAULT_CONNECTIONS = 16


class Warehouse(ABC):
    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a whole table. JDBC reads are range-partitioned on the integer column `split_on`."""

    @abstractmethod
    def prepare(self, df: DataFrame, table: str) -> str:
        """Stage rows for a table, which need not exist yet, and return the staging location."""

    @abstractmethod
    def commit(self, staging_location: str, table: str) -> None:
        """Move any staged rows that have not yet been committed into the table."""

    @abstractmethod
    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite tables without exposing old rows of one alongside new rows of another."""

    def observes_writes(self) -> bool:
        """Return whether an `Observation` captures the rows `prepare` writes (never over JDBC)."""
        return False

    def append(self, df: DataFrame, table: str) -> None:
        self.commit(self.prepare(df, table), table)


class _ParquetWarehouse(Warehouse):
    """A warehouse that stores each table as a folder, so a commit only renames files."""

    spark: SparkSession

    @abstractmethod
    def _folder(self, table: str) -> str: ...

    @abstractmethod
    def _overwrite(self, df: DataFrame, table: str) -> None: ...

    def observes_writes(self) -> bool:
        return True

    def prepare(self, df: DataFrame, table: str) -> str:
        staging_dir = (
            f"{self._folder(table).rpartition('/')[0]}/_chargements/{uuid.uuid4().hex}"
        )
        df.write.parquet(staging_dir)
        return staging_dir

    def commit(self, staging_location: str, table: str) -> None:
        move_data_files(self.spark, staging_location, self._folder(table))

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Stage all tables, then truncate and reload them. Readers may briefly see empty tables."""
        staging_dirs = {
            table: self.prepare(df, table) for table, df in table_dfs.items()
        }
        for table, df in table_dfs.items():
            self._overwrite(df.limit(0), table)
        for table, staging_dir in staging_dirs.items():
            self.commit(staging_dir, table)


@dataclass(frozen=True)
class FolderWarehouse(_ParquetWarehouse):
    """A folder with one `NAME.parquet` per table, also usable as a job's data directory."""

    spark: SparkSession
    folder: str

    def _folder(self, table: str) -> str:
        return table_path(self.folder, table)

    def _overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self._folder(table))

    def has(self, table: str) -> bool:
        return exists(self.spark, self._folder(table))

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self._folder(table), mergeSchema=True)


@dataclass(frozen=True)
class CatalogWarehouse(_ParquetWarehouse):
    """A Spark catalog database. Its tables persist across sessions only with a metastore."""

    spark: SparkSession
    database: str

    def _name(self, table: str) -> str:
        return ".".join(map(quoted, [*self.database.split("."), table]))

    def _folder(self, table: str) -> str:
        (raw_json,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name(table)} AS JSON"
        ).first()
        metadata = json.loads(raw_json)
        is_partitioned_or_bucketed = (
            "partition_columns" in metadata or "num_buckets" in metadata
        )
        if (
            metadata.get("provider", "").lower() != "parquet"
            or is_partitioned_or_bucketed
        ):
            raise SettingError(
                f"{table} must be a Parquet table without partitions or buckets"
            )
        return metadata["location"]

    def _overwrite(self, df: DataFrame, table: str) -> None:
        df.write.format("parquet").mode("overwrite").saveAsTable(self._name(table))

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        return self.spark.table(self._name(table))

    def prepare(self, df: DataFrame, table: str) -> str:
        """Stage rows, first creating the table or adding new columns to its schema as needed."""
        if not self.has(table):
            self.spark.catalog.createTable(
                self._name(table), None, "parquet", df.schema
            )
        existing = {name.lower() for name in self.read(table).columns}
        if new_fields := StructType(
            [col for col in df.schema if col.name.lower() not in existing]
        ):
            columns_ddl = new_fields.toNullable().toDDL()
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD COLUMNS ({columns_ddl})"
            )
        return super().prepare(df, table)

    def commit(self, staging_location: str, table: str) -> None:
        super().commit(staging_location, table)
        self.spark.catalog.refreshTable(self._name(table))

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        self.spark.catalog.createTable(self._name(table), path, "parquet", schema)


@dataclass(frozen=True)
class JdbcWarehouse(Warehouse):
    """A SQL database accessed over JDBC.

    `connections` limits the parallel connections; `options` are passed to Spark's JDBC source.

    Each load is written to its own staging table, which is copied into the target and dropped in
    one transaction. Existing tables are never altered, so new columns must be added beforehand.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_rows: int = 5_000
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @property
    def _properties(self) -> dict[str, str]:
        return {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
        } | self.options

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @property
    def _source(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _source_options(self, table: str):
        properties = self.spark._jvm.PythonUtils.toScalaMap(self._properties)
        return self._source.JdbcOptionsInWrite(self.url, table, properties)

    @contextmanager
    def _transaction(self, table: str) -> Iterator:
        connection = self._dialect.createConnectionFactory(
            self._source_options(table)
        ).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _execute(self, table: str, statements: list[str]) -> None:
        with self._transaction(table) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def _moving(self, staging_table: str, table: str) -> list[str]:
        columns = ", ".join(
            map(self._dialect.quoteIdentifier, self.read(staging_table).columns)
        )
        insert_sql = (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
        )
        return [insert_sql, f"DROP TABLE {staging_table}"]

    def has(self, table: str) -> bool:
        with self._transaction(table) as connection:
            return self._source.JdbcUtils.tableExists(
                connection, self._source_options(table)
            )

    def prepare(self, df: DataFrame, table: str) -> str:
        staging_table = f"{table}_{uuid.uuid4().hex[:16]}"
        df.write.jdbc(self.url, staging_table, "errorifexists", self._properties)
        df.limit(0).write.jdbc(self.url, table, "append", self._properties)
        return staging_table

    def commit(self, staging_location: str, table: str) -> None:
        if self.has(staging_location):
            self._execute(table, self._moving(staging_location, table))

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite all tables in one transaction, preserving their indexes and grants."""
        statements = [f"DELETE FROM {table}" for table in reversed(table_dfs)]
        for table, df in table_dfs.items():
            statements += self._moving(self.prepare(df, table), table)
        self._execute(next(iter(table_dfs)), statements)

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        ranges = (
            self._ranges(table, split_on) if split_on and self.connections > 1 else None
        )
        return self.spark.read.jdbc(
            self.url, table, predicates=ranges, properties=self._properties
        )

    def _ranges(self, table: str, split_on: str) -> list[str] | None:
        """Build disjoint range predicates that cover the table with roughly equal row counts.

        The row count per value is pushed down to the database. With equal-width ranges, a single
        outlier key would skew nearly all rows onto one connection.
        """
        column = self._dialect.quoteIdentifier(split_on)
        count_sql = (
            f"SELECT {column} AS v, COUNT(*) AS n FROM {table} GROUP BY {column}"
        )
        counts_df = self.read(f"({count_sql}) counts")
        fractions = [i / self.connections for i in range(1, self.connections)]
        (quantiles,) = counts_df.agg(
            percentile("v", fractions, F.col("n").cast("long"))
        ).first()
        if quantiles is None:
            return None
        bounds = sorted({int(quantile) for quantile in quantiles})
        inner = (
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{column} IS NULL OR {column} <= {bounds[0]}",
            *inner,
            f"{column} > {bounds[-1]}",
        ]


def _build_postgresql_warehouse(
    spark: SparkSession, target: str, connections: int
) -> JdbcWarehouse:
    """Build a PostgreSQL warehouse, moving URL credentials into properties as JDBC requires."""
    try:
        parts = urlsplit(target)
    except ValueError:
        raise SettingError("the postgresql address is malformed") from None
    host = parts.netloc.rpartition("@")[2]
    query = f"?{parts.query}" if parts.query else ""
    if not host:
        raise SettingError("the postgresql address names no host")
    credentials = {"user": parts.username, "password": parts.password}
    options = {name: unquote(value) for name, value in credentials.items() if value}
    url = f"jdbc:postgresql://{host}{parts.path or '/'}{query}"
    return JdbcWarehouse(spark, url, connections, options=options)


def connect(
    spark: SparkSession,
    address: Warehouse | str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> Warehouse:
    """Return the warehouse at `address`, which defaults to the value of `CAURIFLOW_WAREHOUSE`.

    No data is read or written yet. Error messages omit the address, as it may contain a password.
    """
    if not isinstance(address, str | None):
        return address
    address = (
        os.environ.get(ADDRESS_ENV_VAR, "") if address is None else address
    ).strip()
    if not address:
        raise SettingError(
            f"the warehouse address is empty: pass one or set {ADDRESS_ENV_VAR}"
        )
    if connections < 1:
        raise SettingError("a database needs at least one connection")
    scheme, _, target = address.partition(":")
    if scheme.partition("+")[0] in ("postgresql", "postgres"):
        return _build_postgresql_warehouse(spark, target, connections)
    if target and scheme == "jdbc":
        return JdbcWarehouse(spark, address, connections)
    if target and scheme == "catalog":
        return CatalogWarehouse(spark, target)
    if target and scheme == "parquet":
        return FolderWarehouse(spark, target)
    raise SettingError(
        "a warehouse address starts with postgresql://, jdbc:, catalog: or parquet:"
    )


def create_catalog_database(spark: SparkSession, folder: str) -> str:
    """Create a new, empty catalog database stored in `folder` and return its address."""
    database = f"entrepot_{uuid.uuid4().hex}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return f"catalog:{database}"
