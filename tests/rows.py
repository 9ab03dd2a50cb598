"""Helpers for building small test tables from Python rows. All payments are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cauriflow.schemas import RAW, SUCCESS, TABLE_SCHEMAS, TRANSFER
from cauriflow.sources.parquet import table_path

START = datetime(2024, 1, 8, 10)


def payment(id_transaction: str | None = "T1", at: datetime = START, **changes) -> dict:
    """Build a valid raw row received one minute after `at`, with `changes` as column overrides."""
    return {
        "id_transaction": id_transaction,
        "date_heure": f"{at:%Y-%m-%d %H:%M:%S}",
        "operateur": "Alpha",
        "montant_fcfa": 1_000,
        "frais_fcfa": 10.0,
        "zone_expediteur": "Nordville",
        "zone_beneficiaire": "Sudville",
        "id_agent": "A1",
        "statut": SUCCESS,
        "type_transaction": TRANSFER,
        "id_expediteur": 1,
        "id_beneficiaire": 2,
        "motif": None,
        "recu_le": at + timedelta(minutes=1),
    } | changes


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name_or_ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples, given a known table name or a DDL schema."""
    schema = StructType.fromDDL(TABLE_SCHEMAS.get(name_or_ddl, name_or_ddl))
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def raw_table(spark: SparkSession, *payments: dict) -> DataFrame:
    return table(spark, RAW, list(payments))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented on every row read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def count_read(row: Row) -> Row:
        reads.add(1)
        return row

    return (
        df.sparkSession.createDataFrame(df.rdd.coalesce(1).map(count_read), df.schema),
        reads,
    )


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every known table to `data_dir` as Parquet. Tables not in `tables` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        arrow_table = _to_arrow_table(StructType.fromDDL(ddl), tables.get(name, []))
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, optionally selecting only `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Collect rows into a multiset that ignores order but preserves duplicate counts."""
    return Counter(rows if isinstance(rows, list) else collect_tuples(rows, *columns))


def treat_tables_as_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable lookup broadcasts and lower the hot-key and file-split thresholds."""
    monkeypatch.setattr("cauriflow.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("cauriflow.operators.skew.HOT_KEY_ROWS", 25)
    monkeypatch.setattr("cauriflow.operators.skew.MAX_HOT_KEYS", 3)
    monkeypatch.setattr("cauriflow.sources.csv_lines.LINES_PER_RESTORED_FILE", 40)
