"""Parquet tables that are updated incrementally and committed together atomically.

An update writes new folders alongside the old ones, then publishes a small manifest listing the
current folders. Until then readers see the previous snapshot, so a failed job changes nothing.
Large tables are split into partitions (`slices`), such as months, and an update rewrites only the
affected ones. Superseded folders are never deleted here; `TableSet.superseded_folders` lists them.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import chain, takewhile
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from cauriflow.errors import DataError
from cauriflow.sources.files import VersionedDocument, list_names
from cauriflow.sources.parquet import empty_table

MAX_PARTITIONS = 100_000
FOLDERS_PER_MERGE = 8

_PARTITION_COLUMN = "slice"
_NULL_PARTITION = "none"
_SINGLE_PARTITION = "all"
_GENERATION_MARKER = "-merged-"


def _partition_name(partition_by: Column) -> Column:
    return coalesce(partition_by.cast("string"), lit(_NULL_PARTITION))


def _parse_generation(folder: str) -> int:
    """Return a folder's generation: the number of times its rows have been compacted."""
    return int(folder.split("/")[1].partition(_GENERATION_MARKER)[2] or 0)


def _latest_generation_folders(folders: list[str]) -> list[str]:
    latest = _parse_generation(folders[-1])
    return list(
        takewhile(lambda folder: _parse_generation(folder) == latest, reversed(folders))
    )


def get_partition_names(rows: DataFrame, partition_by: Column) -> set[str]:
    """Return the names of the partitions that the rows belong to."""
    names = (
        rows.select(_partition_name(partition_by)).distinct().take(MAX_PARTITIONS + 1)
    )
    if len(names) > MAX_PARTITIONS:
        raise ValueError(
            f"more than {MAX_PARTITIONS} slices: slice the table by something coarser"
        )
    return {name for (name,) in names}


class Snapshot:
    """A consistent snapshot of a table set. `notes` holds job metadata committed with it."""

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        self.spark = spark
        self._root = root
        self._tables = state.setdefault("tables", {})
        self.notes = state.setdefault("notes", {})

    def has(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return the folder paths for each partition of a table."""
        partitions = self._tables[name]["slices"]
        return {
            key: [f"{self._root}/{folder}" for folder in partitions[key]]
            for key in partitions
        }

    def read(self, name: str, slices: Collection[str] | None = None) -> DataFrame:
        """Read a whole table, or only the partitions named in `slices`."""
        if not self.has(name):
            raise DataError(f"no table {name} has been published in {self._root}")
        paths = [
            path
            for key, folders in self.folders(name).items()
            if slices is None or key in slices
            for path in folders
        ]
        return self._read_folders(name, paths)

    def _read_folders(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_or_empty(
        self, name: str, schema: StructType | str, slices: Collection[str] | None = None
    ) -> DataFrame:
        return (
            self.read(name, slices)
            if self.has(name)
            else empty_table(self.spark, schema)
        )


class Update(Snapshot):
    """Uncommitted changes to a table set. Reads through the update see its own writes."""

    def _store(
        self, name: str, rows: DataFrame, partition_by: Column | str, rebalance: bool
    ) -> dict[str, str]:
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self._root}/{folder}"
        if isinstance(partition_by, str):
            rows.write.parquet(path)
            return {partition_by: folder}
        keyed_df = rows.withColumn(_PARTITION_COLUMN, _partition_name(partition_by))
        output_df = (
            keyed_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else keyed_df
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        prefix = f"{_PARTITION_COLUMN}="
        subdirs = [
            subdir
            for subdir in list_names(self.spark, path)
            if subdir.startswith(prefix)
        ]
        return {
            unquote(subdir.removeprefix(prefix)): f"{folder}/{subdir}"
            for subdir in subdirs
        }

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column | str = _SINGLE_PARTITION,
        rebalance: bool = True,
    ) -> DataFrame:
        """Append rows, either partitioned by an expression or all to one named partition.

        New columns are added to the table schema and are null in existing rows. Rows are rebalanced
        by partition to produce large files; disable `rebalance` if they are already distributed.
        Return the appended rows, read back from storage.
        """
        written = self._store(name, rows, partition_by, rebalance)
        table = self._tables.setdefault(
            name, {"schema": StructType().jsonValue(), "slices": {}}
        )
        fields = table["schema"]["fields"]
        existing_cols = {field["name"] for field in fields}
        fields.extend(
            field.jsonValue()
            for field in rows.schema
            if field.name not in existing_cols
        )
        for key, folder in written.items():
            table["slices"].setdefault(key, []).append(folder)
        return self._read_folders(
            name, [f"{self._root}/{folder}" for folder in written.values()]
        )

    def merge_appended(self) -> None:
        """Compact a partition's latest folders whenever `FOLDERS_PER_MERGE` share a generation.

        This tiered compaction keeps both the folder count per partition and the write amplification
        logarithmic in the number of appends.
        """
        for name, table in self._tables.items():
            for folders in table["slices"].values():
                while (
                    len(batch := _latest_generation_folders(folders))
                    >= FOLDERS_PER_MERGE
                ):
                    rows = self._read_folders(
                        name, [f"{self._root}/{folder}" for folder in batch]
                    )
                    merged = f"{name}/{uuid.uuid4().hex}{_GENERATION_MARKER}{_parse_generation(batch[0]) + 1}"
                    rows.hint("rebalance").write.parquet(f"{self._root}/{merged}")
                    folders[-len(batch) :] = [merged]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column | str = _SINGLE_PARTITION,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table with `rows`."""
        self.forget(name)
        self.append(name, rows, partition_by, rebalance)

    def forget(self, *names: str) -> None:
        """Drop tables from the next snapshot without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def replace_slices(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column | str,
        slices: Collection[str],
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions named in `slices` with `rows`, leaving the others untouched."""
        if self.has(name):
            for key in slices:
                self._tables[name]["slices"].pop(key, None)
        self.append(name, rows, partition_by, rebalance)


class TableSet:
    """A group of tables stored under one root folder and tracked by a shared manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._record = VersionedDocument(spark, f"{root}/_published")

    def current(self) -> Snapshot:
        return Snapshot(self.spark, self._root, self._record.read()[1])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that appends have spread over more than `max_folders` folders."""
        with self.update() as update:
            for name in update.names():
                for key, folders in update.folders(name).items():
                    if len(folders) > max_folders:
                        rows = update.read(name, [key]).hint("rebalance")
                        update.replace_slices(name, rows, key, [key])

    def superseded_folders(self) -> list[str]:
        """List the folders of published tables that the current snapshot does not reference.

        They are safe to delete once no older snapshot is being read and no update is running.
        """
        snapshot, unused = self.current(), []
        for name in snapshot.names():
            prefix = f"{self._root}/{name}/"
            paths = chain.from_iterable(snapshot.folders(name).values())
            used = {path.removeprefix(prefix).split("/")[0] for path in paths}
            unused += [
                prefix + item
                for item in list_names(self.spark, prefix)
                if item not in used
            ]
        return unused

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Yield an update that is committed atomically, and only if the block exits normally."""
        revision, state = self._record.read()
        update = Update(self.spark, self._root, state)
        yield update
        update.merge_appended()
        self._record.write(state, after=revision)
