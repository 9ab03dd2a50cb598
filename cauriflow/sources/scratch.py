"""Scratch directories on storage that is shared by all executors and survives executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cauriflow.errors import SettingError
from cauriflow.operators.joins import Measured, size_in_memory
from cauriflow.sources.files import resolve_hadoop_path
from cauriflow.sources.parquet import read_with_schema_of, write_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cauriflow-"))
    return sc.getCheckpointDir()


class Scratch:
    """A scratch directory for a single job run, under the cluster's checkpoint directory.

    When used as a context manager, the directory is deleted on exit. A job whose result is read
    from the directory leaves it in place, to expire with the cluster's other checkpoints.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._numbers = itertools.count(1)
        self._paths: dict[Measured, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *failure) -> None:
        self._remove(self._root)

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, scratch_path)
        fs.delete(hadoop_path, True)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def _new_path(self) -> str:
        return self.path(f"kept-{next(self._numbers)}")

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows and read them back, to truncate lineage and survive executor loss."""
        path = self._new_path()
        rows.write.parquet(path)
        return read_with_schema_of(rows, path)

    def keep(self, rows: DataFrame, /, **metrics: Column) -> Measured:
        """Materialize rows, computing their count, size and extra `metrics` in the same pass."""
        path = self._new_path()
        result = write_table(rows, path, size_bytes=size_in_memory(rows), **metrics)
        table = Measured(
            result.rows, result.count, result.metrics["size_bytes"], result.metrics
        )
        self._paths[table] = path
        return table

    def read_together(self, tables: Sequence[Measured]) -> DataFrame:
        """Read same-schema tables returned by `keep` in one scan, avoiding a long union chain."""
        return read_with_schema_of(
            tables[0].rows, *(self._paths[table] for table in tables)
        )

    def release(self, table: Measured) -> None:
        """Delete the files of a table returned by `keep`. This is a no-op for any other table."""
        if table in self._paths:
            self._remove(self._paths.pop(table))
